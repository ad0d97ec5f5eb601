"""Monthly summaries that are stored once and merged into quarters and years.

Percentiles and distinct counts of a year can't be worked out from those of its months.  A
month's sketch can be merged with others, though, and its size doesn't grow with the trips.  So
a new or corrected month costs a scan of its own trips, and no period needs trips read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.merge import replace_where
from tripkit.plans import core

MONTH = "pickup_month"
#: Months of each kind of period.
PERIODS = {"month": 1, "quarter": 3, "year": 12}

#: Items on the lowest level of a fare sketch: ranks are off by about 0.3% of the trips.
FARE_ITEMS = 1000
FARE_SUMMARY = f"service_type string, trips long, fares binary, {MONTH} string"

#: Binary logarithm of the vehicles that a sketch keeps: larger counts are off by about 0.8%.
VEHICLES_KEPT_LOG2 = 14
VEHICLE_SUMMARY = f"vehicles binary, {MONTH} string"


def summarize_fares(facts: DataFrame) -> DataFrame:
    """Number of paid trips and a quantile sketch of their fares, per service and month."""
    return core.paid_trips(facts).groupBy("service_type", F.date_format("pickup_datetime", "yyyy-MM").alias(MONTH)).agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double(F.col("fare_amount").cast("double"), FARE_ITEMS).alias("fares")
    )


def summarize_vehicles(trips: DataFrame) -> DataFrame:
    """A sketch of the different vehicles per month; vendors number their vehicles on their own."""
    known = trips.where(F.col("VendorID").isNotNull())
    vehicle = F.concat_ws(":", "VendorID", "vehicle_id")
    return known.groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias(MONTH)).agg(
        F.theta_sketch_agg(vehicle, VEHICLES_KEPT_LOG2).alias("vehicles")
    )


class MonthlySummaries:
    """A stored table of summaries, one folder per month.

    ``summarize`` makes summaries with the columns of ``schema`` from rows with a ``pickup_datetime``.
    """

    def __init__(self, spark: SparkSession, path: str, summarize: Callable[[DataFrame], DataFrame], schema: str):
        self.spark, self.path, self.summarize, self.schema = spark, path, summarize, schema

    def refresh(self, trips: DataFrame, months: Sequence[str] | None = None) -> None:
        """Summarize some months (``yyyy-MM``) of ``trips`` anew, or all.  Only their trips are
        read, and the summaries of other months keep their files."""
        if months is None:
            rows = self.summarize(trips).hint("rebalance", MONTH)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(self.path)
        elif months:
            first = [F.lit(f"{m}-01").cast("timestamp_ntz") for m in months]
            within = [(F.col("pickup_datetime") >= day) & (F.col("pickup_datetime") < day + F.expr("INTERVAL 1 MONTH")) for day in first]
            rows = self.summarize(trips.where(reduce(lambda a, b: a | b, within)))
            replace_where(self.spark, rows, self.path, F.lit(True), [MONTH], [{MONTH: m} for m in months])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def _by_period(summaries: DataFrame) -> DataFrame:
    """Each summary once per period that holds its month, with the first day of the next period."""
    day = F.to_date(F.concat(MONTH, F.lit("-01")))
    periods = []
    for kind, months in PERIODS.items():
        start = F.trunc(day, kind)
        periods.append(F.struct(F.lit(kind).alias("period"), start.alias("period_start"), F.add_months(start, months).alias("next_start")))
    return summaries.where(F.col(MONTH).isNotNull()).select("*", F.inline(F.array(*periods)))


def fare_percentiles_by_period(summaries: DataFrame) -> DataFrame:
    """Trips and approximate p97, p95 and p90 fares per service for every month, quarter and year."""
    merged = _by_period(summaries).groupBy("service_type", "period", "period_start").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares", FARE_ITEMS).alias("fares")
    )
    fares = [F.kll_sketch_get_quantile_double("fares", F.lit(p)).alias(name) for name, p in core.FARE_FRACTIONS.items()]
    return merged.select("service_type", "period", "period_start", "trips", *fares)


def active_vehicles_by_period(summaries: DataFrame) -> DataFrame:
    """Different vehicles in every month, quarter and year, and how many of them were also
    active in the period just before (0 if there is none)."""
    merged = _by_period(summaries).groupBy("period", "period_start", "next_start").agg(
        F.theta_union_agg("vehicles", VEHICLES_KEPT_LOG2).alias("vehicles")
    )
    before = merged.select("period", F.col("next_start").alias("period_start"), F.col("vehicles").alias("before"))
    both = F.theta_sketch_estimate(F.theta_intersection("vehicles", "before"))
    return merged.join(before, ["period", "period_start"], "left").select(
        "period", "period_start",
        F.theta_sketch_estimate("vehicles").alias("active_vehicles"),
        F.when(F.col("before").isNull(), F.lit(0)).otherwise(both).cast("long").alias("returning_vehicles"),
    )
