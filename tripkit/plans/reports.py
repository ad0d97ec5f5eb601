"""Reports over raw trips and over the modeled tables.

Calendar filters are written as half-open ranges on the raw timestamp, which
Parquet scans can use to skip row groups (``year(ts) = y`` could not be
pushed down).  Zone names are attached after aggregating, through a
size-checked broadcast of the small lookup.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.functions.columns import calendar_month_bounds, duration_hours
from tripkit.operators.joins import zero_filled_counts
from tripkit.operators.ranking import bottom_k, top_k


def _in_month(ts: str, year: int, month: int):
    start, end = calendar_month_bounds(year, month)
    return (F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz"))


def _on_day(ts: str, day: dt.date):
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return (F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz"))


def short_trip_count(green: DataFrame, year: int, month: int, miles: float = 1.0) -> DataFrame:
    """Trips of at most ``miles`` picked up in a month (raw rows, repeats counted)."""
    rows = green.where(_in_month("lpep_pickup_datetime", year, month) & (F.col("trip_distance") <= miles))
    return rows.agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip_day(green: DataFrame, year: int, month: int, below: float = 100.0) -> DataFrame:
    """The pickup date whose longest trip under ``below`` miles is the longest."""
    rows = green.where(_in_month("lpep_pickup_datetime", year, month) & (F.col("trip_distance") < below))
    per_day = rows.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_trip_distance")
    ).where(F.col("max_trip_distance").isNotNull())
    return top_k(per_day, "max_trip_distance", 1, ["pickup_date"])


def zone_revenue_on_day(green: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    """Revenue and trips per pickup zone id on one day, largest revenue first.

    Zones sharing a name stay apart (grouped by id).  Trips are aggregated per
    raw pickup id before the names are joined.
    """
    rows = green.where(_on_day("lpep_pickup_datetime", day))
    per_id = rows.groupBy("PULocationID").agg(
        F.sum("total_amount").alias("total_amount_sum"),
        F.count(F.lit(1)).alias("trip_count"),
    )
    names = zones.select("LocationID", "Zone")
    joined = per_id.join(names, F.col("PULocationID") == F.col("LocationID"), "inner")
    out = joined.groupBy(F.col("LocationID").alias("locationid"), F.col("Zone").alias("zone")).agg(
        F.sum("total_amount_sum").alias("total_amount_sum"),
        F.sum("trip_count").cast("long").alias("trip_count"),
    )
    return out.orderBy(F.desc_nulls_last("total_amount_sum"), "locationid")


def max_tip_by_dropoff(green: DataFrame, zones: DataFrame, pickup_zone_of: int, year: int, month: int) -> DataFrame:
    """From every pickup id named like zone ``pickup_zone_of``, the largest tip per dropoff zone.

    The pickup zone is resolved by a join of the lookup with itself (no value
    is collected to the driver), so all ids carrying that exact name count.
    """
    small = zones.select("LocationID", "Zone")
    target = small.where(F.col("LocationID") == pickup_zone_of).select(F.col("Zone").alias("_target"))
    pickup_ids = small.join(target, F.col("Zone") == F.col("_target"), "inner").select(F.col("LocationID").alias("_pu_id"))
    rows = green.where(_in_month("lpep_pickup_datetime", year, month))
    from_zone = rows.join(pickup_ids, F.col("PULocationID") == F.col("_pu_id"), "left_semi")
    per_do = from_zone.groupBy("DOLocationID").agg(
        F.max("tip_amount").alias("max_tip"),
        F.count(F.lit(1)).alias("trip_count"),
    )
    joined = per_do.join(small, F.col("DOLocationID") == F.col("LocationID"), "inner")
    out = joined.groupBy(F.col("LocationID").alias("dropoff_locationid"), F.col("Zone").alias("dropoff_zone")).agg(
        F.max("max_tip").alias("max_tip"),
        F.sum("trip_count").cast("long").alias("trip_count"),
    )
    return out.orderBy(F.desc_nulls_last("max_tip"), "dropoff_locationid")


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    """Rows whose fare is exactly zero (negative zero included)."""
    return yellow.agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fare_count"))


def trips_on_day(yellow: DataFrame, day: dt.date) -> DataFrame:
    """Pickups on one calendar date."""
    return yellow.where(_on_day("tpep_pickup_datetime", day)).agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip_hours(yellow: DataFrame) -> DataFrame:
    """Longest trip duration in hours (whole epoch seconds, fractions dropped)."""
    hours = duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return yellow.agg(F.max(hours).alias("max_duration_hours"))


def least_used_zones(yellow: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the fewest pickups; zones without pickups count as 0.

    Pickups are counted per id before the join (only one row per id meets the
    lookup); ids missing from the lookup drop out of the left join.
    """
    counts = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickup_count"))
    dim = zones.select(F.col("LocationID").alias("locationid"), F.col("Zone").alias("zone"))
    filled = zero_filled_counts(dim, counts, F.col("locationid") == F.col("PULocationID"), "pickup_count")
    return bottom_k(filled.select("locationid", "zone", "pickup_count"), "pickup_count", k, ["locationid"])


def top_revenue_zone(monthly: DataFrame, zones_dim: DataFrame, service: str, year: int) -> DataFrame:
    """Zone name with the most revenue of one service and year (ids sharing a name merge)."""
    rows = monthly.where((F.col("service_type") == service) & (F.col("year") == year))
    joined = rows.join(zones_dim.select("locationid", "zone"), F.col("revenue_zone") == F.col("locationid"), "inner")
    per_name = joined.groupBy("zone").agg(F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"))
    return top_k(per_name, "revenue", 1, ["zone"])


def service_month_count(facts: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Fact rows of one service picked up in one month."""
    rows = facts.where((F.col("service_type") == service) & _in_month("pickup_datetime", year, month))
    return rows.agg(F.count(F.lit(1)).alias("trip_count"))


def dispatched_count(raw_fhv: DataFrame) -> DataFrame:
    """Raw for-hire rows that carry a dispatching base (blank text counts)."""
    return raw_fhv.agg(F.count("dispatching_base_num").alias("record_count"))


def distinct_counts_each(yellow: DataFrame) -> DataFrame:
    """Distinct pickup and distinct dropoff ids, counted independently in one pass."""
    return yellow.agg(
        F.count_distinct("PULocationID").alias("distinct_pu"),
        F.count_distinct("DOLocationID").alias("distinct_do"),
    )


def vendors_in_range(by_day: DataFrame, first: dt.date, last: dt.date, day_col: str = "dropoff_date") -> DataFrame:
    """Distinct vendors (NULL is a value) dropped off from ``first`` to ``last`` inclusive.

    On a table partitioned by ``day_col`` the range is a partition filter, so
    only the partitions in range are listed and read.
    """
    rows = by_day.where(F.col(day_col).between(F.lit(first), F.lit(last)))
    return rows.select("VendorID").distinct()


def monthly_trip_volume(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw trips per service and pickup month, with the change from the service's previous month.

    Rows are counted per (service, month) first; the window that finds the
    previous month then runs over one row per month, not over trips.  A month
    with no trips has no row, and the next month's change is against the last
    month that had trips.
    """
    parts = []
    for service, df in raw.items():
        pickup = F.col(schemas.PICKUP[service])
        parts.append(df.where(pickup.isNotNull()).groupBy(
            F.lit(service).alias("service"),
            F.year(pickup).alias("year"),
            F.month(pickup).alias("month"),
        ).agg(F.count(F.lit(1)).alias("trips")))
    counts = reduce(DataFrame.unionByName, parts)
    prev = F.lag("trips").over(Window.partitionBy("service").orderBy("year", "month"))
    return counts.select(
        "service", "year", "month", "trips",
        prev.alias("previous_month_trips"),
        F.round((F.col("trips") - prev) / prev * 100, 2).alias("change_pct"),
    ).orderBy("service", "year", "month")


def fhv_monthly_base_trips(raw_fhv: DataFrame) -> DataFrame:
    """For-hire trips per pickup month and normalized base number, with its raw spellings.

    Base numbers arrive in lower case or with trailing spaces; normalizing
    (trimmed, upper case) shows how much those variants split one base.  The
    grouped counts are combined map-side, so a base dispatching a large share
    of trips is pre-aggregated per task.
    """
    raw_base = F.col("dispatching_base_num")
    rows = raw_fhv.where(raw_base.isNotNull() & F.col("pickup_datetime").isNotNull())
    return rows.groupBy(
        F.year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
        F.upper(F.trim(raw_base)).alias("base"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(raw_base).alias("spellings"),
    ).orderBy("year", "month", "base")


def borough_flow_matrix(facts: DataFrame) -> DataFrame:
    """Trips and revenue per service, pickup month and (pickup borough, dropoff borough).

    The origin-destination view of the trip facts; a few hundred rows per month
    whatever the trip volume, since the grouped sums are combined map-side.
    """
    return facts.groupBy(
        "service_type",
        F.year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
        "pickup_borough",
        "dropoff_borough",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
    ).orderBy("service_type", "year", "month", "pickup_borough", "dropoff_borough")


def tip_share_by_payment(facts: DataFrame) -> DataFrame:
    """Tips as a share of fares per service, pickup month and payment type, for trips with a positive fare.

    Card and cash stay apart because cash tips are rarely recorded.  Sums are
    combined map-side; the share is the ratio of the two sums.
    """
    paid = facts.where(F.col("fare_amount") > 0)
    sums = paid.groupBy(
        "service_type",
        F.year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
        "payment_type_description",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").cast("decimal(28,2)").alias("total_tips"),
        F.sum("fare_amount").cast("decimal(28,2)").alias("total_fares"),
    )
    return sums.withColumn(
        "tip_share", F.col("total_tips").cast("double") / F.col("total_fares").cast("double")
    ).orderBy("service_type", "year", "month", "payment_type_description")


def zone_pickup_hours(facts: DataFrame) -> DataFrame:
    """Trips per service, pickup zone and hour of day (0-23), to see when each zone is busy.

    Grouped by zone id with its name (the name depends only on the id); the
    grouped counts are combined map-side, so a busy zone is pre-aggregated per
    task.
    """
    return facts.groupBy(
        "service_type",
        "pickup_locationid",
        "pickup_zone",
        F.hour("pickup_datetime").alias("pickup_hour"),
    ).agg(F.count(F.lit(1)).alias("trips")).orderBy("service_type", "pickup_locationid", "pickup_hour")
