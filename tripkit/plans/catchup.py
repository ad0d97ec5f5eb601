"""Raw tables, trip table and monthly report that catch up on month files, late or sent again.

A ledger names every file taken in, with its size and time, so a run reads only files that are
new or have changed.  All tables are stored by the month in the file's name, not by pickup: a
file may hold stray pickups of other months, and replacing it must replace those as well.  The
ledger is written last.  A run that stopped anywhere before is simply done again, and every
step replaces what it may have left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripkit import schemas
from tripkit.fs import exists
from tripkit.operators.merge import empty_partitions, read_table, write_partitions
from tripkit.plans import checks, incremental
from tripkit.session import use_utc
from tripkit.sources.files import file_month

MONTH = "file_month"
SERVICES = ("yellow", "green")
KEPT, REPLACED, ADDED = "kept", "replaced", "added"
_LEDGER = "file_name string, modified long, length long, taxi_type string, file_month string"
_TRIPS = StructType([*(f for f in incremental.TABLE_SCHEMA if f.name != incremental.MONTH_COL), StructField(MONTH, StringType())])
_REPORT = ("taxi_type string, month timestamp_ntz, action string, bad_fares bigint, total_trips bigint, "
           "avg_distance double, avg_fare double, total_revenue double")


class MonthlyPlatform:
    """Tables under ``root``, fed with files named ``{yellow|green}_tripdata_{yyyy-MM}*.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark, self.root = spark, root

    def catch_up(self, landing: str) -> DataFrame:
        """Take in the new and changed files of a folder and return the renewed report.

        Of each service and month with such a file, all files in the folder replace what was stored.
        Months without one keep their stored files.  If nothing is new, nothing is written.
        """
        files = self._files(landing)
        due = self._due(files)
        if due:
            for taxi_type in SERVICES:
                months = [month for service, month in due if service == taxi_type]
                if months:
                    self._replace_months(taxi_type, months, [f for f in files if (f.taxi_type, f.file_month) in due])
            self._check(due)
            self._renew_report(due)
            self._remember([f for f in files if (f.taxi_type, f.file_month) in due])
        return self.report()

    def raw(self, taxi_type: str) -> DataFrame:
        """Raw rows of one service, with the month of their file."""
        return self._read(f"raw/{taxi_type}", StructType([*schemas.RAW[taxi_type], StructField(MONTH, StringType())]))

    def trips(self) -> DataFrame:
        """The 8-column trip table, with the month of each row's file."""
        return self._read("trips", _TRIPS)

    def report(self) -> DataFrame:
        """Per taxi type and pickup month: what the last run with new files did, and the month's figures.

        ``action`` is ``added`` if all trips of the month came with new files, ``kept`` if none came
        with that run, else ``replaced``.  ``bad_fares`` counts trips with a fare of 0 or less."""
        return self._read("report", _REPORT)

    def last_checks(self) -> DataFrame:
        """Column checks of the trips taken in last; trips that fail stay in the table."""
        return self.spark.read.parquet(f"{self.root}/checks")

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        path = f"{self.root}/{name}"
        return read_table(self.spark, path, schema) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _files(self, landing: str) -> list[Row]:
        """The folder's month files: one short row per file."""
        name = F.element_at(F.split("path", "/"), -1)
        listed = self.spark.read.format("binaryFile").option("pathGlobFilter", "*_tripdata_*.parquet").load(landing)
        return listed.select(
            "path", name.alias("file_name"), F.unix_micros("modificationTime").alias("modified"), "length",
            F.regexp_extract(name, "^([a-z]+)_tripdata_", 1).alias("taxi_type"),
            F.regexp_extract(name, "_tripdata_([0-9]{4}-[0-9]{2})", 1).alias(MONTH),
        ).where(F.col("taxi_type").isin(*SERVICES) & (F.col(MONTH) != "")).collect()

    def _due(self, files: list[Row]) -> dict[tuple[str, str], str]:
        """Services and months with a new or changed file, and whether they are added or replaced."""
        ledger = self._read("ledger", _LEDGER).collect()
        known = {(f.file_name, f.modified, f.length) for f in ledger}
        stored = {(f.taxi_type, f.file_month) for f in ledger}
        months = {(f.taxi_type, f.file_month) for f in files if (f.file_name, f.modified, f.length) not in known}
        return {month: REPLACED if month in stored else ADDED for month in sorted(months)}

    def _replace_months(self, taxi_type: str, months: list[str], files: list[Row]) -> None:
        paths = [f.path for f in files if f.taxi_type == taxi_type]
        arrived = self.spark.read.schema(schemas.RAW[taxi_type]).parquet(*paths).withColumn(MONTH, file_month())
        self._write(arrived, f"raw/{taxi_type}", [MONTH], [{MONTH: month} for month in months])
        raw = self.raw(taxi_type).where(F.col(MONTH).isin(months))
        trips = incremental.trip_rows(raw, taxi_type, MONTH)
        self._write(trips, "trips", ["taxi_type", MONTH], [{"taxi_type": taxi_type, MONTH: month} for month in months])

    def _write(self, rows: DataFrame, name: str, by: list[str], months: list[dict]) -> None:
        """Replace whole months, also those that now have no rows."""
        path = f"{self.root}/{name}"
        write_partitions(rows, path, by)
        filled = {r[0] for r in rows.select(MONTH).distinct().collect()}
        empty_partitions(self.spark, rows.schema, path, by, [m for m in months if m[MONTH] not in filled])

    def _actions(self, due: dict[tuple[str, str], str]) -> DataFrame:
        return self.spark.createDataFrame([(*month, action) for month, action in due.items()], f"taxi_type string, {MONTH} string, action string")

    def _check(self, due: dict[tuple[str, str], str]) -> None:
        arrived = self.trips().join(self._actions(due), ["taxi_type", MONTH], "left_semi")
        checks.interval_table_checks(arrived).write.mode("overwrite").parquet(f"{self.root}/checks")

    def _renew_report(self, due: dict[tuple[str, str], str]) -> None:
        trips = self.trips().join(self._actions(due), ["taxi_type", MONTH], "left").fillna(KEPT, "action")
        one_action = F.min("action") == F.max("action")
        rows = incremental.monthly_service_report(
            trips, F.when(one_action, F.min("action")).otherwise(REPLACED).alias("action"), F.count_if(F.col("fare_amount") <= 0).alias("bad_fares")
        )
        rows.write.mode("overwrite").parquet(f"{self.root}/report")

    def _remember(self, files: list[Row]) -> None:
        rows = [(f.file_name, f.modified, f.length, f.taxi_type, f.file_month) for f in files]
        self.spark.createDataFrame(rows, _LEDGER).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
