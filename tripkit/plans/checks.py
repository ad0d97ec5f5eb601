"""Declared tests of the models, run as Spark aggregates and reported as rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.operators.quality import accepted_values, check_primary_key, not_null, positive, run_checks, unique

STAGING_MODELS = ("stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata")

# Raw tables and the trip key each is meant to have.
RAW_TRIP_KEYS = {
    "green_trips": ("VendorID", "lpep_pickup_datetime"),
    "yellow_trips": ("VendorID", "tpep_pickup_datetime"),
    "fhv_trips": ("dispatching_base_num", "pickup_datetime"),
}

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def staging_tripid_checks(staged: dict[str, DataFrame]) -> DataFrame:
    """Warn-only not_null and unique tests on each staging model's tripid."""
    reports = [
        run_checks(df.select("tripid"), model, [not_null("tripid"), unique("tripid")])
        for model, df in staged.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def interval_table_checks(trips: DataFrame, model: str = "staging.trips") -> DataFrame:
    """Error-level column checks of the interval-maintained trip table; rows stay."""
    return run_checks(
        trips,
        model,
        [
            not_null("pickup_datetime", severity="error"),
            not_null("dropoff_datetime", severity="error"),
            positive("fare_amount", severity="error"),
        ],
    )


def payment_type_accepted_check(facts: DataFrame, model: str = "fct_trips") -> DataFrame:
    """Fact rows whose payment code is outside the accepted list (NULL passes)."""
    return run_checks(facts.select("payment_type"), model, [accepted_values("payment_type", ACCEPTED_PAYMENT_TYPES)])


def raw_trip_key_check(raw: dict[str, DataFrame]) -> DataFrame:
    """The intended trip key of each raw table against its data: NULL parts and repeats."""
    reports = [
        check_primary_key(df.select(*RAW_TRIP_KEYS[name]), name, RAW_TRIP_KEYS[name], severity="warn")
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def window_sink_key_check(windows: DataFrame, model: str = "pickup_windows") -> DataFrame:
    """The declared key (window_start, PULocationID) of the pickup window table."""
    return check_primary_key(windows, model, ["window_start", "PULocationID"], severity="error")


def trip_loss_by_stage(services: dict[str, tuple[DataFrame, str, str, DataFrame]], usable: DataFrame) -> DataFrame:
    """Per service and pickup month, how many raw trips each step drops on the way to the facts.

    ``services`` maps a name to its raw trips, their pickup and key columns, and its staged
    trips; ``usable`` holds the zones that facts may point at.  Every raw trip is counted
    once: without a key, as a repeat of a key, without a usable zone at an end, or as a fact.
    """
    month = lambda ts: [F.year(ts).alias("year"), F.month(ts).alias("month")]
    zero = F.lit(0).cast("long")
    counts = []
    for service, (raw, pickup, key, staged) in services.items():
        name = F.lit(service).alias("service")
        counts.append(raw.groupBy(name, *month(pickup)).agg(
            F.count("*").alias("raw"), F.count_if(F.col(key).isNull()).alias("unkeyed")
        ).withColumns({"staged": zero, "facts": zero}))
        placed = staged
        for end in ("pickup", "dropoff"):
            zones = usable.select(F.col("locationid").alias(f"{end}_locationid"), F.lit(True).alias(f"{end}_usable"))
            placed = placed.join(zones, f"{end}_locationid", "left")
        counts.append(placed.groupBy(name, *month("pickup_datetime")).agg(
            F.count("*").alias("staged"), F.count_if(F.col("pickup_usable") & F.col("dropoff_usable")).alias("facts")
        ).withColumns({"raw": zero, "unkeyed": zero}))
    total = reduce(DataFrame.unionByName, counts).groupBy("service", "year", "month").agg(
        *[F.sum(c).alias(c) for c in ("raw", "unkeyed", "staged", "facts")]
    )
    return total.select(
        "service", "year", "month",
        F.col("raw").alias("raw_trips"),
        F.col("unkeyed").alias("missing_key"),
        (F.col("raw") - F.col("unkeyed") - F.col("staged")).alias("repeated_key"),
        (F.col("staged") - F.col("facts")).alias("unusable_zone"),
        F.col("facts").alias("fact_trips"),
    )


# Pickups outside this span are stray dates in files of 2019 and 2020.
SPAN_START, SPAN_END = "2019-01-01", "2021-01-01"
LONG_TRIP_HOURS = 24


def raw_trip_anomalies(raw: dict[str, DataFrame], zones: DataFrame, span=(SPAN_START, SPAN_END)) -> DataFrame:
    """Per raw table, counts of the dirty rows cleaning has to decide about.

    Rows are first grouped by all their columns, so exact copies collapse
    map-side (a row repeated many times costs one row per task) and every
    count below is a sum of multiplicities over distinct rows: missing key
    parts, dropoffs before pickups, trips over a day, pickups outside the span,
    non-positive fares and zero distances (taxi tables only), pickup ids
    missing from the zone lookup (a broadcast left join on the unique zone id,
    which adds no rows) and repeated rows.
    """
    ids = zones.select(F.col("LocationID").cast("double").alias("_zone_id"), F.lit(True).alias("_known"))
    n = F.col("_n")

    def total(cond=None):
        return F.coalesce(F.sum(n if cond is None else F.when(cond, n)), F.lit(0)).cast("long")

    reports = []
    for name, df in raw.items():
        service = name.replace("_trips", "")
        pickup, dropoff = F.col(schemas.PICKUP[service]), F.col(schemas.DROPOFF[service])
        key = "dispatching_base_num" if service == "fhv" else "VendorID"
        pu = "PUlocationID" if service == "fhv" else "PULocationID"
        taxi = service != "fhv"
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        with_zone = distinct_rows.join(ids, F.col(pu).cast("double") == F.col("_zone_id"), "left")
        outside = (pickup < F.lit(span[0]).cast("timestamp_ntz")) | (pickup >= F.lit(span[1]).cast("timestamp_ntz"))
        counts = with_zone.agg(
            total().alias("rows"),
            total(F.col(key).isNull()).alias("missing_key"),
            total(dropoff < pickup).alias("dropoff_before_pickup"),
            total(dropoff > pickup + F.expr(f"INTERVAL {LONG_TRIP_HOURS} HOURS")).alias("over_a_day"),
            total(outside).alias("pickup_outside_span"),
            (total(F.col("fare_amount") <= 0) if taxi else F.lit(None).cast("long")).alias("nonpositive_fare"),
            (total(F.col("trip_distance") == 0) if taxi else F.lit(None).cast("long")).alias("zero_distance"),
            total(F.col(pu).isNotNull() & F.col("_known").isNull()).alias("pickup_zone_missing"),
            F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        )
        reports.append(counts.select(F.lit(name).alias("model"), "*"))
    return reduce(DataFrame.unionByName, reports)
