"""Named views and stored tables in a namespace of the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripkit.session import app_dir


class Warehouse:
    """A namespace whose tables are stored as Parquet under the shared work folder.

    ``view`` names a query that is recomputed on every read; ``table`` stores
    the query's result and points the name at it.  Every version has its own folder, so
    results returned earlier stay readable; old folders go with the work folder.
    """

    def __init__(self, spark: SparkSession, database: str = "trips", location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location or f"{app_dir(spark)}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def view(self, df: DataFrame, name: str) -> DataFrame:
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def table(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        path = f"{self.location}/{name}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("overwrite").format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))


def register_external(spark: SparkSession, namespace: str, name: str, path: str, fmt: str = "parquet") -> str:
    """Make files queryable by name without copying them; creates the namespace if missing.

    Dropping and recreating an external table only touches catalog metadata;
    the files stay where they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{app_dir(spark)}/{namespace}.db'")
    qualified = f"{namespace}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{path}'")
    return qualified
