"""Export a DataFrame to a relational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

EXPORT_BATCH_ROWS = 100_000


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_rows: int = EXPORT_BATCH_ROWS) -> None:
    """Drop and recreate ``table`` from the frame's schema, then insert every row in batches.

    Each task opens its own connection and inserts its partition
    ``batch_rows`` rows per round trip; no index column is added.  A rerun
    leaves the same table, not twice the rows.  Needs the database's JDBC
    driver on the classpath.
    """
    (df.write.mode("overwrite")
       .option("truncate", "false")
       .option("batchsize", batch_rows)
       .jdbc(url, table, properties=properties or {}))
