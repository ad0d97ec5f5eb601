"""Keyed upserts and interval replacement on partitioned Parquet tables.

Plain Parquet has no DELETE or MERGE.  Both operations here rewrite only the
partitions they touch: the surviving rows of those partitions plus the new
rows are staged (which also cuts the lineage, since a job cannot overwrite the
files it is reading), then written back with dynamic partition overwrite, so
every other partition stays as it is.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit import fs
from tripkit.session import new_run_dir


def _partition_filter(values: list[dict], partition_cols: Sequence[str]) -> Column:
    preds = []
    for v in values:
        preds.append(reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v[c])) for c in partition_cols]))
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def touched_partitions(df: DataFrame, partition_cols: Sequence[str]) -> list[dict]:
    """Distinct partition values of a batch of changes.

    The result has one entry per partition (a day or a month), a bounded
    handful per batch, and turns into a static filter that prunes the read of
    the current table to those partitions.
    """
    return [r.asDict() for r in df.select(*partition_cols).distinct().collect()]


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``df``, each in few files."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def _stage(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    stage = new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(stage)
    return spark.read.schema(df.schema).parquet(stage), stage


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (partition columns keep their types)."""
    return spark.read.schema(schema).parquet(path)


_PLAIN = re.compile(r"^[A-Za-z0-9_.\-]+$")


def _partition_exists(spark: SparkSession, path: str, values: dict, partition_cols: Sequence[str]) -> bool:
    """Whether a partition folder exists; values needing escaping are assumed present."""
    parts = []
    for c in partition_cols:
        v = values[c]
        if v is None or not _PLAIN.match(str(v)):
            return True
        parts.append(f"{c}={v}")
    return fs.exists(spark, f"{path}/{'/'.join(parts)}")


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
) -> None:
    """Insert new keys and replace rows whose key already exists.

    ``updates`` must hold one row per key, and each key must determine its
    partition values (a window start determines its day, a trip id its pickup
    month).  Re-applying the same updates leaves the table unchanged, so a
    replayed micro-batch or a rerun writes nothing twice.  When none of the
    touched partitions exists yet, the updates are written directly.
    """
    if not fs.exists(spark, path):
        write_partitions(updates, path, partition_cols)
        return
    updates, updates_dir = _stage(spark, updates, "upsert-slice")
    present = [p for p in touched_partitions(updates, partition_cols) if _partition_exists(spark, path, p, partition_cols)]
    if not present:
        write_partitions(updates, path, partition_cols)
        fs.remove_own_dir(spark, updates_dir)
        return
    current = read_table(spark, path, updates.schema).where(_partition_filter(present, partition_cols))
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    staged, stage_dir = _stage(spark, kept.unionByName(updates), "upsert-stage")
    write_partitions(staged, path, partition_cols)
    for own in (stage_dir, updates_dir):
        fs.remove_own_dir(spark, own)


def replace_where(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    replaced: Column,
    partition_cols: Sequence[str],
    partitions: list[dict],
) -> None:
    """Delete the rows matching ``replaced`` and insert ``new_rows``, as one refresh.

    ``partitions`` lists every partition the predicate can touch (the months an
    interval overlaps).  Those partitions are rewritten with their rows outside
    the predicate plus the new rows; a touched partition left with no rows is
    overwritten empty, so deleting works even when nothing new arrives.
    """
    if fs.exists(spark, path) and partitions:
        current = read_table(spark, path, new_rows.schema).where(_partition_filter(partitions, partition_cols))
        kept = current.where(~F.coalesce(replaced, F.lit(False)))
        merged = kept.unionByName(new_rows)
    else:
        merged = new_rows
    staged, stage_dir = _stage(spark, merged, "replace-stage")
    present = {tuple(r[c] for c in partition_cols) for r in touched_partitions(staged, partition_cols)}
    write_partitions(staged, path, partition_cols)
    emptied = [p for p in partitions if tuple(p[c] for c in partition_cols) not in present]
    if emptied and fs.exists(spark, path):
        empty_partitions(spark, new_rows.schema, path, partition_cols, emptied)
    fs.remove_own_dir(spark, stage_dir)


def replace_partitions(spark: SparkSession, new_rows: DataFrame, path: str, partition_cols: Sequence[str], partitions: list[dict]) -> None:
    """Replace whole ``partitions`` with ``new_rows``, which must not be read from this table.

    Nothing stored is kept, so rows are written once, without a staging copy, and by the tasks
    that hold them: bring each partition's rows together before.  Partitions without new rows
    are left empty.
    """
    named = F.to_json(F.struct(*partition_cols), {"ignoreNullFields": "false"})
    seen = Observation()
    rows = new_rows.observe(seen, F.array_join(F.collect_set(named), "\n").alias("partitions"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)
    present = {tuple(str(json.loads(p)[c]) for c in partition_cols) for p in (seen.get["partitions"] or "").splitlines()}
    emptied = [p for p in partitions if tuple(str(p[c]) for c in partition_cols) not in present]
    if emptied:
        empty_partitions(spark, new_rows.schema, path, partition_cols, emptied)


def empty_partitions(spark: SparkSession, schema: StructType, path: str, partition_cols: Sequence[str], parts: list[dict]) -> None:
    """Overwrite the given partitions with no rows.

    Dynamic overwrite only replaces partitions that receive rows, so each
    emptied partition is written as a zero-row file under its own partition
    folder: readers then see the partition with no rows.
    """
    data_cols = [f.name for f in schema.fields if f.name not in partition_cols]
    empty = spark.createDataFrame([], StructType([schema[c] for c in data_cols]))
    for p in parts:
        sub = "/".join(f"{c}={p[c]}" for c in partition_cols)
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{sub}")
