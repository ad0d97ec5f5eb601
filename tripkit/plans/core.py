"""Core models of the star schema: the zone dimension, trip facts and aggregates.

Trip facts point twice (pickup, dropoff) at the zone dimension.  The dimension
is small and fixed in size, so it is broadcast after a size check and the
fact side is never shuffled for the enrichment.  Aggregates group before any
join, so only one row per group meets a dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.columns import duration_seconds, growth_pct, quarter_label
from tripkit.operators.joins import join_both_ends
from tripkit.operators.percentiles import approx_percentiles, exact_percentiles, percentile_on_rows

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "congestion_surcharge",
]

FHV_FACT_COLUMNS = [
    "tripid", "dispatching_base_num", "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "sr_flag", "affiliated_base_number", "year", "month",
]

FARE_FRACTIONS = {"p97": 0.97, "p95": 0.95, "p90": 0.90}
PAID = ["Cash", "Credit card"]
_ENDS = {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"}
_NAMES = {"borough": "borough", "zone": "zone"}


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Every zone, with the service zone 'Boro' renamed 'Green' (exact substring)."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def usable_zones(zones_dim: DataFrame) -> DataFrame:
    """Zones a trip may point at: borough present and not 'Unknown' ('N/A' is usable)."""
    return zones_dim.where(F.col("borough") != "Unknown")


def trip_facts(staged_green: DataFrame, staged_yellow: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Green and yellow trips together, with borough and zone at both ends.

    A trip whose pickup or dropoff id is NULL or not a usable zone is dropped.
    (service_type, tripid) identifies a row, since the two services may share ids.  Facts
    have those of ``FACT_COLUMNS`` that both staged services provide.
    """
    shared = [c for c in staged_green.columns if c in staged_yellow.columns]
    trips = staged_green.select(*shared, F.lit("Green").alias("service_type")).unionByName(
        staged_yellow.select(*shared, F.lit("Yellow").alias("service_type"))
    )
    enriched = join_both_ends(trips, usable_zones(zones_dim), "locationid", _ENDS, _NAMES)
    return enriched.select(*[c for c in FACT_COLUMNS if c in enriched.columns])


def fhv_trip_facts(staged_fhv: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """For-hire trips with zone names at both ends and pickup year and month."""
    enriched = join_both_ends(staged_fhv, usable_zones(zones_dim), "locationid", _ENDS, _NAMES)
    return enriched.select(
        *[c for c in FHV_FACT_COLUMNS if c not in ("year", "month")],
        F.year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
    )


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone id, service and calendar month of pickup."""
    return facts.groupBy(
        F.col("pickup_locationid").alias("revenue_zone"),
        F.col("service_type"),
        F.year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_revenue"),
    )


def quarterly_revenue_growth(facts: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Revenue per service and quarter with growth against the same quarter a year before.

    The year filter comes first (as a pickup-time range, which prunes the scan),
    so the first year has no prior year.  The prior year's revenue is read with
    a window over the aggregated rows (one per service, year and quarter), so
    the trips are scanned and aggregated once.
    """
    lo, hi = min(years), max(years)
    in_years = facts.where(
        (F.col("pickup_datetime") >= F.lit(f"{lo}-01-01").cast("timestamp_ntz"))
        & (F.col("pickup_datetime") < F.lit(f"{hi + 1}-01-01").cast("timestamp_ntz"))
        & F.year("pickup_datetime").isin(list(years))
    )
    quarterly = in_years.groupBy(
        "service_type",
        F.year("pickup_datetime").alias("year"),
        F.quarter("pickup_datetime").alias("quarter"),
    ).agg(F.sum("total_amount").cast("decimal(28,2)").alias("quarterly_revenue"))
    # The frame holds exactly the row of year - 1 (none when that year is
    # missing), unlike lag, which would take whatever year came before.
    one_year_back = Window.partitionBy("service_type", "quarter").orderBy("year").rangeBetween(-1, -1)
    with_prev = quarterly.withColumn("prev_year_revenue", F.max("quarterly_revenue").over(one_year_back))
    return with_prev.select(
        "service_type", "year", "quarter",
        quarter_label("year", "quarter").alias("year_quarter"),
        "quarterly_revenue",
        "prev_year_revenue",
        growth_pct("quarterly_revenue", "prev_year_revenue").alias("yoy_growth_pct"),
    ).orderBy("service_type", "year", "quarter")


def paid_trips(facts: DataFrame) -> DataFrame:
    return facts.where(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin(PAID)
    )


def _fare_keys():
    return ["service_type", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")]


def monthly_fare_percentiles(facts: DataFrame) -> DataFrame:
    """Exact p97, p95, p90 of fare per service and month, for paid trips."""
    return exact_percentiles(paid_trips(facts), _fare_keys(), "fare_amount", FARE_FRACTIONS)


def trip_fare_standing(facts: DataFrame) -> DataFrame:
    """Every paid trip with the p97, p95 and p90 fares of its service and month, rounded to
    six places, and whether its own fare is above the p95."""
    keys = ["service_type", "_year", "_month"]
    paid = paid_trips(facts).withColumns({"_year": F.year("pickup_datetime"), "_month": F.month("pickup_datetime")})
    ranked = percentile_on_rows(paid, keys, "fare_amount", FARE_FRACTIONS)
    ranked = ranked.withColumns({name: F.round(name, 6) for name in FARE_FRACTIONS})
    return ranked.select(
        "service_type", "vendorid", "pickup_datetime", "pickup_zone", "dropoff_zone", "fare_amount", *FARE_FRACTIONS,
        (F.col("fare_amount").cast("double") > F.col("p95")).alias("above_p95"),
    )


def approx_monthly_fare_percentiles(facts: DataFrame) -> DataFrame:
    """Sketch-based p97, p95, p90 of fare per service and month, for very large tables."""
    return approx_percentiles(paid_trips(facts), _fare_keys(), "fare_amount", FARE_FRACTIONS)


def _route_durations(fhv_facts: DataFrame) -> DataFrame:
    timed = fhv_facts.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    return timed.select(
        *_ROUTE_KEYS,
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration"),
    )


# Zone names depend only on their ids, so grouping by them adds no groups and
# saves joining the names back after the aggregate.
_ROUTE_KEYS = ["year", "month", "pickup_locationid", "pickup_zone", "dropoff_locationid", "dropoff_zone"]


def route_travel_time_p90(fhv_facts: DataFrame) -> DataFrame:
    """Exact p90 of for-hire trip seconds per month and (pickup, dropoff) pair, with names.

    Whole seconds truncated toward zero; negative durations stay.
    """
    return exact_percentiles(_route_durations(fhv_facts), _ROUTE_KEYS, "trip_duration", {"p90_trip_duration": 0.9})


def approx_route_travel_time_p90(fhv_facts: DataFrame) -> DataFrame:
    """Sketch-based p90 of for-hire trip seconds per month and zone pair."""
    return approx_percentiles(_route_durations(fhv_facts), _ROUTE_KEYS, "trip_duration", {"p90_trip_duration": 0.9})
