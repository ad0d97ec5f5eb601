"""Dataset writers: day-partitioned and clustered, evenly split, one output per month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit import fs
from tripkit.operators.merge import empty_partitions
from tripkit.session import new_run_dir

#: Pieces in which the rows of an evenly sized file are collected.
PIECES_PER_FILE = 16
_JOINED_UNION = "spark.sql.unionOutputPartitioning"


def partitioned_clustered(df: DataFrame, ts: str, cluster_by: Sequence[str], day_col: str = "dropoff_date") -> DataFrame:
    """Prepare rows for a table partitioned by the calendar date of ``ts``, clustered by ``cluster_by``.

    The ``rebalance`` hint shuffles rows by day so a day's rows land in few
    files, and lets adaptive execution split a day holding a large share of
    all rows across several tasks (and merge small days).  Rows are then sorted
    within each task by day and the clustering columns, so the row-group
    statistics of each file are tight and filters on them skip row groups.
    Write the result with ``partitionBy(day_col)``.
    """
    with_day = df.withColumn(day_col, F.to_date(F.col(ts)))
    return with_day.hint("rebalance", day_col).sortWithinPartitions(day_col, *cluster_by)


def in_grid_blocks(df: DataFrame, columns: Sequence[str], cuts: int, block_col: str = "block") -> DataFrame:
    """Rows with the number of their block in a grid over ``columns``.

    The first column cuts the rows into ``cuts`` slices of equal size, the next one cuts each
    slice again, and so on.  So a value of any of the columns lies in about one of ``cuts``
    blocks, and a frequent value fills several.  Meant for columns such as zones, whose different
    values are few: their counts are ordered in one task.
    """
    blocks = df.withColumn(block_col, F.lit(0).cast("long"))
    for i, column in enumerate(columns):
        by_value = Window.partitionBy("_cell").orderBy("_value")
        counts = blocks.groupBy(F.col(block_col).alias("_cell"), F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
        counts = counts.select(
            "*", (F.sum("_n").over(by_value) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy("_cell")).alias("_total")
        )
        # Rows of one value are spread at random over the value's share of the slice.
        place = F.floor((F.col("_before") + F.rand(i) * F.col("_n")) / F.col("_total") * cuts)
        placed = blocks.join(counts, (F.col(block_col) == F.col("_cell")) & F.col(column).eqNullSafe(F.col("_value")), "left")
        block = F.col(block_col) * cuts + F.least(F.coalesce(place, F.lit(0)), F.lit(cuts - 1))
        blocks = placed.withColumn(block_col, block.cast("long")).select(*df.columns, block_col)
    return blocks


def write_grid(df: DataFrame, path: str, columns: Sequence[str], cuts: int = 16, block_col: str = "block") -> DataFrame:
    """Replace a table with rows clustered by several columns at once, a folder per block; returns it."""
    blocks = in_grid_blocks(df, columns, cuts, block_col)
    rows = blocks.hint("rebalance", block_col).sortWithinPartitions(block_col, *columns)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(block_col).parquet(path)
    return df.sparkSession.read.schema(blocks.schema).parquet(path)


def write_even_files(df: DataFrame, path: str, files: int) -> None:
    """Replace a dataset with exactly ``files`` files of near-equal row counts.

    Rows are dealt round-robin, so file sizes differ by at most a few rows whatever the
    input's partitioning.  One task has to write a whole file; so that it reads compressed
    columns and not shuffled rows, which are several times as large, many tasks first store
    the rows of each file in pieces.
    """
    spark = df.sparkSession
    pieces = new_run_dir(spark, "even-pieces")
    dealt = df.repartition(files * PIECES_PER_FILE).withColumn("_file", F.spark_partition_id() % files)
    dealt.write.partitionBy("_file").parquet(pieces)
    rows = spark.read.schema(dealt.schema).parquet(pieces)
    parts = [rows.where(F.col("_file") == i).drop("_file").coalesce(1) for i in range(files)]
    # Spark may otherwise put a union of single partitions into one.
    before = spark.conf.get(_JOINED_UNION, None)
    spark.conf.set(_JOINED_UNION, "false")
    try:
        reduce(DataFrame.union, parts).write.mode("overwrite").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_JOINED_UNION)
        else:
            spark.conf.set(_JOINED_UNION, before)
    fs.remove_own_dir(spark, pieces)


def file_size_report(spark: SparkSession, path: str) -> DataFrame:
    """File count, rows, mean size (MiB) and the smallest and largest file's rows of a Parquet dataset.

    Rows and sizes come from each row's file metadata, so only the data files
    that readers see are counted.
    """
    per_file = spark.read.parquet(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.first("bytes").alias("bytes"))
    return per_file.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("rows").cast("long").alias("total_rows"),
        (F.sum("bytes") / F.count(F.lit(1)) / F.lit(1048576.0)).alias("mean_file_mb"),
        F.min("rows").cast("long").alias("min_file_rows"),
        F.max("rows").cast("long").alias("max_file_rows"),
    )


def write_month(df: DataFrame, path: str, month: str, month_col: str = "month") -> None:
    """Stamp rows with their run month (text ``yyyy-MM``) and replace that month's output only.

    Without rows, the month is left empty."""
    stamped = df.withColumn(month_col, F.lit(month))
    spark = df.sparkSession
    if fs.exists(spark, f"{path}/{month_col}={month}") and stamped.isEmpty():
        empty_partitions(spark, stamped.schema, path, [month_col], [{month_col: month}])
        return
    (stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(path))
