"""Readers for the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit import fs, schemas
from tripkit.session import use_utc

TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Raw trips of one service (yellow, green or fhv), read with the declared schema.

    A declared schema skips inference and lets Spark prune to the columns a
    plan uses; filters on it are pushed into the Parquet scan.
    """
    use_utc(spark)
    return spark.read.schema(schemas.RAW[service]).parquet(table_path(data_dir, TRIP_TABLES[service]))


def read_vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the vehicle that drove them."""
    use_utc(spark)
    return spark.read.schema(schemas.VEHICLE_TRIPS).parquet(table_path(data_dir, "vehicle_trips"))


ZONE_SEED = "taxi_zone_lookup.csv"


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone.

    Read from the CSV seed (with a header row) when the folder has one,
    otherwise from the ``taxi_zones`` Parquet table.
    """
    use_utc(spark)
    seed = f"{data_dir.rstrip('/')}/{ZONE_SEED}"
    if fs.exists(spark, seed):
        return read_seed_csv(spark, seed, schemas.ZONES)
    return spark.read.schema(schemas.ZONES).parquet(table_path(data_dir, "taxi_zones"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride topic messages as a batch table (msg_offset, topic_partition, produced_at, value)."""
    use_utc(spark)
    return spark.read.schema(schemas.MESSAGES).parquet(table_path(data_dir, "ride_messages"))


def scan_parquet(spark: SparkSession, paths: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Read Parquet files, optionally only some columns (only those are decoded)."""
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    return df.select(*columns) if columns else df


def read_seed_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a small CSV seed with a header row, such as the zone lookup.

    Without a schema the types are inferred, which costs an extra pass; pass
    ``schemas.ZONES`` for the zone lookup.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
