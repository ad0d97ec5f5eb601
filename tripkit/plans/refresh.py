"""Incremental maintenance of stored models: refresh touched months, merge by key.

The monthly zone revenue table is stored partitioned by (year, month).  When
new trip files arrive, only the months they touch are recomputed (from raw
rows filtered to those months, which the Parquet scan prunes) and written
back with dynamic partition overwrite; every other month keeps its files.

The trip fact table is stored partitioned by (service_type, pickup_month).
A trip id is derived from the pickup time, so a key never moves between
partitions, and merging a slice rewrites only the partitions it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripkit.functions.columns import calendar_month_bounds
from tripkit.operators.merge import read_table, replace_where, upsert
from tripkit.plans import core, staging

MONTH_KEYS = ["year", "month"]
FACT_KEYS = ["service_type", "tripid"]
FACT_PARTITIONS = ["service_type", "pickup_month"]


def months_touched(rows: DataFrame, pickup: str) -> list[tuple[int, int]]:
    """Calendar months (year, month) of the pickups in a batch of new rows (a short list)."""
    found = rows.select(F.year(pickup).alias("year"), F.month(pickup).alias("month")).where(
        F.col("year").isNotNull()
    ).distinct().collect()
    return sorted((r.year, r.month) for r in found)


def in_months(ts: str, months: list[tuple[int, int]]) -> Column:
    """Pickup-time predicate for a set of months, as ranges the Parquet scan can use."""
    preds = []
    for y, m in months:
        start, end = calendar_month_bounds(y, m)
        preds.append((F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz")))
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def store_monthly_zone_revenue(monthly: DataFrame, path: str) -> None:
    """Store the monthly zone revenue table whole, partitioned by year and month."""
    monthly.hint("rebalance", *MONTH_KEYS).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*MONTH_KEYS).parquet(path)


def read_monthly_zone_revenue(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_table(spark, path, schema).select(*schema.fieldNames())


def refresh_zone_revenue_months(
    green: DataFrame, yellow: DataFrame, zones_raw: DataFrame, months: list[tuple[int, int]], path: str
) -> None:
    """Recompute the given months of the stored monthly zone revenue from the full raw inputs.

    Staging keys include the pickup time, so filtering raw rows to the touched
    months before dedup gives exactly those months' facts.  A month without trips is left empty.
    """
    g = green.where(in_months("lpep_pickup_datetime", months))
    y = yellow.where(in_months("tpep_pickup_datetime", months))
    facts = core.trip_facts(staging.stage_green(g), staging.stage_yellow(y), core.zone_dimension(zones_raw))
    parts = [dict(zip(MONTH_KEYS, month)) for month in months]
    replace_where(green.sparkSession, core.monthly_zone_revenue(facts), path, F.lit(True), MONTH_KEYS, parts)


def _with_pickup_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))


def store_facts(facts: DataFrame, path: str) -> None:
    """Store trip facts partitioned by service and pickup month, replacing the table."""
    (_with_pickup_month(facts).hint("rebalance", *FACT_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy(*FACT_PARTITIONS).parquet(path))


def merge_facts(spark: SparkSession, slice_facts: DataFrame, path: str) -> None:
    """Merge newly built facts by (service_type, tripid): matches replaced, new keys inserted."""
    upsert(spark, _with_pickup_month(slice_facts), path, FACT_KEYS, FACT_PARTITIONS)


def read_facts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType([*schema.fields, StructField("pickup_month", StringType())])
    return read_table(spark, path, full).drop("pickup_month")

