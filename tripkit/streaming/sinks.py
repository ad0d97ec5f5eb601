"""Stream sinks and a runner that processes everything available, then stops.

``KeyedTableSink`` appends each micro-batch to a Parquet table; of rows with one key, readers
take the newest, so a replayed batch or a rerun over the same stream leaves one row per key.
``DistinctRowsSink`` stores every different row once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tripkit import fs

VERSION_COL = "_version"
DATE_COL = "_date"


class KeyedTableSink:
    """``foreachBatch`` target in which a key's newest row replaces those before it.

    A micro-batch is one new version folder; nothing stored is read or rewritten.  After
    ``compact_every`` batches, the versions written by this sink are merged into one.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, compact_every: int = 100):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every
        self.written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._append(batch)
        if len(self.written) >= self.compact_every:
            self.compact()

    def _append(self, rows: DataFrame) -> None:
        version = time.time_ns()
        rows.withColumn(VERSION_COL, F.lit(version)).write.mode("append").partitionBy(VERSION_COL).parquet(self.path)
        self.written.append(version)

    def compact(self) -> None:
        """Write the current rows as one version, then remove the versions it replaces."""
        replaced, self.written = self.written, []
        self._append(self.read())
        for version in replaced:
            fs.remove_own_dir(self.spark, f"{self.path}/{VERSION_COL}={version}")

    def read(self) -> DataFrame:
        """The newest row of each key (an empty frame before the first write)."""
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        full = StructType([*self.schema.fields, StructField(VERSION_COL, LongType())])
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = F.max(F.struct(VERSION_COL, *values)).alias("newest")
        rows = self.spark.read.schema(full).parquet(self.path).groupBy(*self.keys).agg(newest)
        return rows.select(*self.keys, "newest.*").select(*self.schema.fieldNames())


class DistinctRowsSink:
    """``foreachBatch`` target that stores every different row once, by the date of ``time_col``.

    Rows are compared by all columns, NULL equal to NULL, with the stored rows of their own
    dates.  So a row may come again in any later batch, run or replay without effect.
    """

    def __init__(self, spark: SparkSession, path: str, time_col: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.time_col = time_col
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.schema.fieldNames()).distinct().withColumn(DATE_COL, F.to_date(self.time_col))
        if fs.exists(self.spark, self.path):
            dates = [r[0] for r in rows.select(DATE_COL).distinct().collect()]  # a row per day
            stored = self._stored().where(F.col(DATE_COL).isin(dates)).alias("stored")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in rows.columns]
            rows = rows.alias("new").join(stored, reduce(lambda a, b: a & b, same), "left_anti")
        rows.hint("rebalance", DATE_COL).write.mode("append").partitionBy(DATE_COL).parquet(self.path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema.fields, StructField(DATE_COL, DateType())])).parquet(self.path)

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self._stored().select(*self.schema.fieldNames())


class ReplaceTableSink:
    """``foreachBatch`` target for complete-mode results: each batch replaces the table whole."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


def run_available(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    name: str | None = None,
    state_partitions: int | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Process every message available now through ``sink``, then stop.

    Offsets and window state go to ``checkpoint``; running again with the same
    checkpoint resumes after the last committed batch.  Window state is split
    into ``state_partitions`` (default: the cluster's parallelism), a number
    fixed by the first run of a checkpoint.  ``settings`` are SQL settings of
    this query alone: a starting query copies its session's settings, so the
    session gets its own back before the first message is read.
    """
    spark = stream.sparkSession
    parts = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    wanted = {"spark.sql.shuffle.partitions": str(parts), **(settings or {})}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))
        if name:
            writer = writer.queryName(name)
        query = writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    query.awaitTermination()
    return query


def run_continuously(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    every: str = "10 seconds",
) -> StreamingQuery:
    """Start a long-running stream that processes new messages every ``every``.

    Returns the running query; stop it with ``query.stop()``.  A restart with
    the same checkpoint resumes from the last committed batch.
    """
    return (stream.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


class SplitFilesSink:
    """``foreachBatch`` target that writes one decoded batch to several Parquet folders.

    ``outputs`` maps a folder to a function selecting its rows from the batch.
    The batch is decoded once and kept for the writes; each write replaces the
    folder's ``batch_id`` partition, so a replayed batch overwrites its own
    earlier output instead of adding to it.
    """

    def __init__(self, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            for path, select in self.outputs.items():
                out = select(rows).withColumn("batch_id", F.lit(batch_id))
                write_batch_partition(out, path)
        finally:
            rows.unpersist()


def write_batch_partition(df: DataFrame, path: str) -> None:
    """Replace the ``batch_id`` partition(s) present in ``df`` under ``path``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))
