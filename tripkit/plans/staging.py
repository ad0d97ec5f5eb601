"""Staging models: raw trips of each service cleaned, deduplicated and typed.

Each service keeps one row per trip key (vendor or base, pickup time).  The
raw row that survives is chosen by ``keep_one_per_key`` before any typing, so
it is a whole raw row; typing then rounds codes to integers, money to
two-place decimals and describes payment codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.columns import as_money, canonical_time, payment_description, round_to_int, trip_key
from tripkit.operators.dedup import keep_one_per_key

STAGED_TAXI_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "congestion_surcharge", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

STAGED_FHV_COLUMNS = [
    "tripid", "dispatching_base_num", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "sr_flag", "affiliated_base_number",
]


#: Raw columns that decide first which row of a repeated key survives: those most used in reports.
LEADING = ["PULocationID", "DOLocationID", "total_amount", "fare_amount", "trip_distance", "payment_type", "tip_amount"]


def leading_columns(raw: DataFrame, prefix: str, last: str) -> DataFrame:
    """Raw taxi trips cut down to their key and the leading columns up to ``last``.

    Staged, they have the same rows and values as the whole table, and scans and shuffles
    carry only these columns."""
    return raw.select("VendorID", f"{prefix}_pickup_datetime", *LEADING[: LEADING.index(last) + 1])


def _months_together(raw: DataFrame, pickup: str) -> DataFrame:
    """Each month's trips in few tasks, for a table stored by month.  Raw rows are a fraction of
    the size of staged or enriched ones, so they are moved before."""
    return raw.withColumn("_month", F.date_format(pickup, "yyyy-MM")).hint("rebalance", "_month")


def _stage_taxi(raw: DataFrame, prefix: str, has_trip_type: bool, by_month: bool) -> DataFrame:
    """Staged trips; columns whose raw column is absent are left out."""
    pickup = f"{prefix}_pickup_datetime"
    with_vendor = raw.where(F.col("VendorID").isNotNull())
    deduped = keep_one_per_key(with_vendor, {"_vendor_key": round_to_int("VendorID"), pickup: F.col(pickup)}, LEADING)
    if by_month:
        deduped = _months_together(deduped, pickup)
    staged = {
        "tripid": trip_key(F.col("_vendor_key"), canonical_time(pickup)),
        "vendorid": F.col("_vendor_key"),
        "pickup_datetime": F.col(pickup),
    }
    if not has_trip_type:
        staged |= {"trip_type": F.lit(1), "ehail_fee": F.lit(0).cast("decimal(18,2)")}
    codes = {"ratecodeid": "RatecodeID", "pickup_locationid": "PULocationID", "dropoff_locationid": "DOLocationID",
             "passenger_count": "passenger_count", "trip_type": "trip_type"}
    staged |= {name: round_to_int(source) for name, source in codes.items() if source in raw.columns}
    amounts = ["trip_distance", "congestion_surcharge", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "ehail_fee", "improvement_surcharge", "total_amount"]
    staged |= {name: as_money(name) for name in amounts if name in raw.columns}
    copied = {"dropoff_datetime": f"{prefix}_dropoff_datetime", "store_and_fwd_flag": "store_and_fwd_flag"}
    staged |= {name: F.col(source) for name, source in copied.items() if source in raw.columns}
    if "payment_type" in raw.columns:
        code = round_to_int("payment_type")
        staged |= {"payment_type": F.coalesce(code, F.lit(0)), "payment_type_description": payment_description(code)}
    return deduped.select(*[staged[c].alias(c) for c in STAGED_TAXI_COLUMNS if c in staged])


def stage_green(raw_green: DataFrame, by_month: bool = False) -> DataFrame:
    """Green staging: drop rows without vendor, one row per (vendor, pickup), typed."""
    return _stage_taxi(raw_green, "lpep", has_trip_type=True, by_month=by_month)


def stage_yellow(raw_yellow: DataFrame, by_month: bool = False) -> DataFrame:
    """Yellow staging: as green, with trip type 1 (street hail) and no e-hail fee."""
    return _stage_taxi(raw_yellow, "tpep", has_trip_type=False, by_month=by_month)


def stage_fhv(raw_fhv: DataFrame, by_month: bool = False) -> DataFrame:
    """For-hire staging: drop rows without base, one row per (base, pickup), ids typed.

    Bases compare as exact text; case and trailing spaces are kept.
    """
    with_base = raw_fhv.where(F.col("dispatching_base_num").isNotNull())
    deduped = keep_one_per_key(with_base, ["dispatching_base_num", "pickup_datetime"])
    if by_month:
        deduped = _months_together(deduped, "pickup_datetime")
    return deduped.select(
        trip_key(F.col("dispatching_base_num"), canonical_time("pickup_datetime")).alias("tripid"),
        F.col("dispatching_base_num"),
        round_to_int("PUlocationID").alias("pickup_locationid"),
        round_to_int("DOlocationID").alias("dropoff_locationid"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        round_to_int("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def limit_for_test_run(staged: DataFrame, enabled: bool, rows: int = 100) -> DataFrame:
    """Cap a staged model for quick test runs (applied after dedup); off returns it whole."""
    return staged.limit(rows) if enabled else staged
