"""The 8-column trip table kept current by replacing pickup-time intervals.

Each run selects the raw yellow and green trips picked up in an inclusive
interval (a bare end date means its midnight), deletes the table's rows in
that interval and inserts the selection, as one refresh.  The table is stored
partitioned by pickup month, and a run rewrites only the months its interval
overlaps.  Trip ids are fresh random UUIDs, so a rerun gives new ids.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from tripkit.functions.columns import month_start
from tripkit.operators.merge import read_table, replace_where

TRIP_COLUMNS = [
    "trip_id", "taxi_type", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", "fare_amount", "total_amount",
]
MONTH_COL = "pickup_month"

TABLE_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("taxi_type", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField(MONTH_COL, StringType()),
    ]
)


def as_bound(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Interval bound as a timestamp; a bare date is its midnight."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(value)


def months_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Every ``yyyy-MM`` an inclusive interval overlaps."""
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = y + (m == 12), m % 12 + 1
    return out


def _between(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return ts.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def trip_rows(raw: DataFrame, taxi_type: str, *more: str) -> DataFrame:
    """Every raw row of one service in the 8-column layout under a fresh trip id, and the columns ``more``."""
    prefix = "tpep" if taxi_type == "yellow" else "lpep"
    return raw.select(
        F.expr("uuid()").alias("trip_id"),
        F.lit(taxi_type).alias("taxi_type"),
        F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
        *(F.col(c).cast("double").alias(c) for c in TRIP_COLUMNS[4:]),
        *more,
    )


def interval_trips(sources: dict[str, DataFrame], start, end) -> DataFrame:
    """Raw rows of each service picked up in [start, end], as the 8-column layout.

    ``sources`` maps the lower-case taxi type to its raw table.  No dedup, zone
    join or filter on vendor or amounts.
    """
    start, end = as_bound(start), as_bound(end)
    parts = []
    for taxi_type, raw in sources.items():
        pickup = F.col("tpep_pickup_datetime" if taxi_type == "yellow" else "lpep_pickup_datetime")
        parts.append(trip_rows(raw.where(_between(pickup, start, end)), taxi_type))
    return reduce(DataFrame.unionByName, parts).withColumn(MONTH_COL, F.date_format("pickup_datetime", "yyyy-MM"))


def refresh_interval(spark: SparkSession, sources: dict[str, DataFrame], path: str, start, end) -> None:
    """Delete the table's rows with pickup in [start, end] and insert the fresh selection."""
    start, end = as_bound(start), as_bound(end)
    new_rows = interval_trips(sources, start, end)
    partitions = [{MONTH_COL: m} for m in months_between(start, end)]
    replace_where(spark, new_rows, path, _between(F.col("pickup_datetime"), start, end), [MONTH_COL], partitions)


def full_refresh(sources: dict[str, DataFrame], path: str, start, end) -> None:
    """Rebuild the table from nothing with the rows of one interval."""
    rows = interval_trips(sources, start, end)
    rows.hint("rebalance", MONTH_COL).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH_COL).parquet(path)


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TABLE_SCHEMA).select(*TRIP_COLUMNS)


def monthly_service_report(trips: DataFrame, *first: Column) -> DataFrame:
    """Count, mean distance, mean fare and revenue per taxi type and pickup month, after the aggregates ``first``."""
    return trips.groupBy("taxi_type", month_start("pickup_datetime").alias("month")).agg(
        *first,
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
    ).orderBy("taxi_type", "month")
