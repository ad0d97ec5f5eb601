"""A stored star schema that takes deliveries of new and resent trips.

Raw trips and every model derived from them are stored by month of pickup.  A trip's key
holds its pickup time, so a delivery can only change the months it has trips in.  Those months
are passed on from model to model: facts are rebuilt from the months' raw trips, monthly models
from the months' facts, and quarterly revenue, with growth a year later, from monthly revenue.
All other months keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripkit import schemas
from tripkit.fs import exists
from tripkit.operators.merge import read_table, replace_partitions
from tripkit.plans import checks, core, staging

MONTH = "pickup_month"
_STAGE = {"green": staging.stage_green, "yellow": staging.stage_yellow, "fhv": staging.stage_fhv}
STAGING_MODELS = {"green": "stg_green_tripdata", "yellow": "stg_yellow_tripdata", "fhv": "stg_fhv_tripdata"}


class StarSchema:
    """The models under ``root``.  The first delivery builds them, later ones bring them up to date.

    A delivery that failed halfway can be taken in again: trips that arrive twice count once.
    """

    def __init__(self, spark: SparkSession, root: str, zones_raw: DataFrame):
        self.spark, self.root = spark, root
        self.zones = core.zone_dimension(zones_raw)
        self._schemas: dict[str, StructType] = {}

    def raw(self, service: str, months: list[str] | None = None) -> DataFrame:
        """Raw trips delivered so far, of some months or all."""
        schema = StructType([*schemas.RAW[service].fields, StructField(MONTH, StringType())])
        path = f"{self.root}/raw/{service}"
        rows = read_table(self.spark, path, schema) if exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return (rows if months is None else rows.where(F.col(MONTH).isin(months))).drop(MONTH)

    def staged(self, service: str, months: list[str] | None = None) -> DataFrame:
        """Staged trips; those of some months come with each month in few tasks."""
        return _STAGE[service](self.raw(service, months), by_month=months is not None)

    def model(self, name: str, months: list[str] | None = None) -> DataFrame:
        """A stored model, of some months or all."""
        rows = read_table(self.spark, f"{self.root}/models/{name}", self._schemas[name])
        return (rows if months is None else rows.where(F.col(MONTH).isin(months))).drop(MONTH)

    def deliver(self, trips: dict[str, DataFrame]) -> None:
        """Add raw trips per service (``green``, ``yellow``, ``fhv``) and update every model."""
        touched: dict[str, list[str]] = {}
        for service, rows in trips.items():
            dated = rows.withColumn(MONTH, F.date_format(schemas.PICKUP[service], "yyyy-MM"))
            touched[service] = sorted(r[0] for r in dated.select(MONTH).where(f"{MONTH} is not null").distinct().collect())
            dated.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(f"{self.root}/raw/{service}")
        taxi = sorted({*touched.get("green", []), *touched.get("yellow", [])})
        fhv = touched.get("fhv", [])

        self._whole(self.zones, "dim_zones")
        facts = core.trip_facts(self.staged("green", taxi), self.staged("yellow", taxi), self.zones)
        self._months(facts, "fct_trips", taxi, F.date_format("pickup_datetime", "yyyy-MM"))
        self._months(core.fhv_trip_facts(self.staged("fhv", fhv), self.zones), "fct_fhv_trips", fhv, F.date_format("pickup_datetime", "yyyy-MM"))

        of_month = F.format_string("%04d-%02d", "year", "month")
        facts = self.model("fct_trips", taxi)
        self._months(core.monthly_zone_revenue(facts).hint("rebalance", "year", "month"), "fct_monthly_zone_revenue", taxi, of_month)
        self._months(core.monthly_fare_percentiles(facts).hint("rebalance", "year", "month"), "fct_taxi_trips_monthly_fare_p95", taxi, of_month)
        travel_time = core.route_travel_time_p90(self.model("fct_fhv_trips", fhv)).hint("rebalance", "year", "month")
        self._months(travel_time, "fct_fhv_monthly_zone_traveltime_p90", fhv, of_month)
        revenue = self.model("fct_monthly_zone_revenue").select(
            "service_type", F.make_date("year", "month", F.lit(1)).cast("timestamp_ntz").alias("pickup_datetime"), F.col("total_revenue").alias("total_amount")
        )
        self._whole(core.quarterly_revenue_growth(revenue), "fct_taxi_trips_quarterly_revenue")

    def _whole(self, rows: DataFrame, name: str) -> None:
        self._schemas[name] = rows.schema
        rows.write.mode("overwrite").parquet(f"{self.root}/models/{name}")

    def _months(self, rows: DataFrame, name: str, months: list[str], month) -> None:
        rows = rows.withColumn(MONTH, month)
        self._schemas[name] = rows.schema
        replace_partitions(self.spark, rows, f"{self.root}/models/{name}", [MONTH], [{MONTH: m} for m in months])

    def row_counts(self) -> dict[str, tuple[str, int]]:
        """Materialization and rows of every model; staging models are views on the raw trips."""
        counts = {name: ("view", self.staged(service).count()) for service, name in STAGING_MODELS.items()}
        return counts | {name: ("table", self.model(name).count()) for name in self._schemas}

    def trip_id_checks(self) -> DataFrame:
        """Not-null and unique tests of the staged trip ids, which only warn."""
        return checks.staging_tripid_checks({name: self.staged(service) for service, name in STAGING_MODELS.items()})
