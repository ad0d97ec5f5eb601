"""Loading monthly trip files: by name, with type repair, tolerantly, once.

Monthly files are named ``{service}_tripdata_{yyyy-MM}``.  A column's
physical type may drift between months (64- or 32-bit integers, doubles, all
NULL, absent), which a single multi-file read cannot reconcile.  Files are
therefore grouped by their physical schema, read once per group, cast to one
type and unioned.  Footers are read on the executors, so many files do not
make the driver open each one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripkit.session import new_run_dir, use_utc

# The footer reader runs in Python tasks; ship it by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def month_glob(root: str, service: str, months: Sequence[str]) -> str:
    """Glob selecting the files of one service for the given ``yyyy-MM`` months."""
    return f"{root.rstrip('/')}/{service}_tripdata_{{{','.join(months)}}}*"


def file_month() -> F.Column:
    """The ``yyyy-MM`` in a row's source file name."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_tripdata_([0-9]{4}-[0-9]{2})", 1)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Data files of a folder, listed by Spark (path, length); file contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .load(folder).select("path", "length"))


def _footer_schemas(batches: Iterator[pd.DataFrame], read_through: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path in batch["path"]:
            try:
                filesystem, inner = pafs.FileSystem.from_uri(path)
                with filesystem.open_input_file(inner) as f:
                    parquet = pq.ParquetFile(f)
                    for group in range(parquet.num_row_groups if read_through else 0):
                        parquet.read_row_group(group)
                    types = ";".join(f"{fld.name}:{fld.type}" for fld in parquet.schema_arrow)
                    out.append((path, types, parquet.metadata.num_rows, None))
            except Exception as exc:  # an unreadable file is reported, not fatal
                out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["path", "physical_schema", "rows", "error"]).astype({"rows": "Int64"})


def footer_schemas(files: DataFrame, read_through: bool = False) -> DataFrame:
    """Per file: its physical schema as text and row count, or the error that prevented reading it.

    ``read_through`` also reads the data, a row group at a time, to find damage behind a good footer."""
    schema = "path string, physical_schema string, rows long, error string"
    return files.select("path").mapInPandas(lambda batches: _footer_schemas(batches, read_through), schema)


def _groups(spark: SparkSession, files: DataFrame) -> tuple[dict[str, list[str]], list[tuple[str, str]]]:
    """Readable files grouped by physical schema, and the unreadable ones with errors.

    The collected table has one short row per file (path and schema text),
    not data rows.
    """
    groups: dict[str, list[str]] = {}
    failed: list[tuple[str, str]] = []
    for row in footer_schemas(files).collect():
        if row.error is not None:
            failed.append((row.path, row.error))
        else:
            groups.setdefault(row.physical_schema, []).append(row.path)
    return groups, failed


def _cast_group(df: DataFrame, target: StructType | None, cast_map: dict[str, str], keep_file: bool) -> DataFrame:
    cols = []
    names = set(df.columns)
    if target is not None:
        for f in target.fields:
            if f.name in names:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    else:
        for c in df.columns:
            cols.append(F.col(c).cast(cast_map[c]).alias(c) if c in cast_map else F.col(c))
        for c, t in cast_map.items():
            if c not in names:
                cols.append(F.lit(None).cast(t).alias(c))
    if keep_file:
        cols.append(F.col("_metadata.file_name").alias("source_file"))
    return df.select(*cols)


def harmonize_types(
    spark: SparkSession, files: DataFrame, cast_map: dict[str, str], keep_file: bool = False
) -> DataFrame:
    """Every row of every file, with the ``cast_map`` columns cast to one type.

    Columns absent from a file are NULL for its rows; other columns keep their
    type.  Column order follows the file group with the most columns.
    """
    use_utc(spark)
    groups, failed = _groups(spark, files)
    if failed:
        raise ValueError(f"unreadable files: {failed}")
    frames = [_cast_group(spark.read.parquet(*paths), None, cast_map, keep_file) for paths in groups.values()]
    widest = max(frames, key=lambda f: len(f.columns))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    order = widest.columns + [c for c in merged.columns if c not in widest.columns]
    return merged.select(*order)


def _relaxed(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def _matches(physical: str, declared: StructType) -> bool:
    """True when the file's physical schema reads directly under the declared one."""
    arrow_names = {"bigint": "int64", "int": "int32", "double": "double", "string": "string",
                   "timestamp_ntz": "timestamp[us]", "timestamp": "timestamp[us, tz=UTC]"}
    fields = dict(part.split(":", 1) for part in physical.split(";") if part)
    return all(
        f.name in fields and fields[f.name] in (arrow_names.get(f.dataType.simpleString()), "null")
        for f in declared.fields
    )


def load_tolerant(spark: SparkSession, files: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Read files one schema group at a time, skipping files no reader accepts.

    Required fields are relaxed to nullable.  A group whose physical types do
    not read under the declared schema is read with its own schema and cast
    (the retry without the declared schema).  Returns the loaded rows (with
    ``source_file``) and a report ``(file_name, status, rows)`` per file.  A file
    counts as loaded if all of it could be read, also if it has no rows.
    """
    use_utc(spark)
    declared = _relaxed(schema)
    checked = footer_schemas(files, read_through=True).collect()
    groups: dict[str, list[str]] = {}
    for file in checked:
        if file.error is None:
            groups.setdefault(file.physical_schema, []).append(file.path)
    frames = []
    for physical, paths in groups.items():
        if _matches(physical, declared):
            df = spark.read.schema(declared).parquet(*paths)
        else:
            df = spark.read.parquet(*paths)
        frames.append(_cast_group(df, declared, {}, keep_file=True))
    loaded = reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame(
        [], StructType([*declared.fields, StructField("source_file", "string")])
    )
    outcomes = [(f.path.rsplit("/", 1)[-1], "loaded" if f.error is None else "failed", f.rows) for f in checked]
    report = spark.createDataFrame(outcomes, "file_name string, status string, rows long")
    return loaded, report


def load_whole_files(spark: SparkSession, files: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Load each file whole or not at all, whatever happens to the others.

    All files are loaded by one job.  Only if that fails is the set halved, and each half tried on its own,
    until the damaged files stand alone; such a file is tried once more before it is given up.
    Returns the rows of all loaded files and a report with ``file_name``, ``status`` (``loaded`` or ``failed``),
    ``rows`` (null if failed) and the full ``error``.
    """
    use_utc(spark)
    declared = _relaxed(schema)
    paths = sorted(row["path"] for row in files.select("path").collect())
    staged: list[str] = []
    errors: dict[str, str] = {}
    waiting = [(paths, True)] if paths else []
    while waiting:
        group, first_try = waiting.pop()
        folder = new_run_dir(spark, "loaded-files")
        try:
            spark.read.schema(declared).parquet(*group).write.parquet(folder)
            staged.append(folder)
        except (PySparkException, Py4JJavaError) as error:
            half = len(group) // 2
            if half:
                waiting += [(group[:half], True), (group[half:], True)]
            elif first_try:
                waiting.append((group, False))
            else:
                errors[group[0]] = str(error)
    loaded = [path for path in paths if path not in errors]
    counts = {}
    if loaded:
        per_file = spark.read.schema(declared).parquet(*loaded).groupBy(F.col("_metadata.file_path").alias("path")).count()
        counts = {row["path"].rsplit("/", 1)[-1]: row["count"] for row in per_file.collect()}
    outcomes = []
    for path in paths:
        name = path.rsplit("/", 1)[-1]
        outcomes.append((name, "failed" if path in errors else "loaded", None if path in errors else counts.get(name, 0), errors.get(path)))
    report = spark.createDataFrame(outcomes, "file_name string, status string, rows long, error string")
    rows = spark.read.schema(declared).parquet(*staged) if staged else spark.createDataFrame([], declared)
    return rows, report


def load_new_files(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, schema: StructType, glob: str = "*.parquet"
) -> None:
    """Append only files not loaded before, recording each row's source file.

    A file stream remembers, in its checkpoint, every file it has processed; the
    file sink commits each batch once.  Reruns, restarts and runs with nothing
    new therefore add nothing twice.
    """
    use_utc(spark)
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", 64).parquet(source_dir)
              .withColumn("source_file", F.col("_metadata.file_name")))
    query = (stream.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def rows_per_source_file(spark: SparkSession, target: str) -> DataFrame:
    """Rows of a loaded table per source file."""
    return spark.read.parquet(target).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def read_typed_csv(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Read (gzipped) CSV files with a header under a declared schema, in file order.

    Empty fields are NULL; timestamps are ``yyyy-MM-dd HH:mm:ss`` without zone.
    A gzipped file is not splittable, so each file is one task.
    """
    use_utc(spark)
    return (spark.read.schema(schema)
            .option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("mode", "FAILFAST")
            .csv(paths))


def replace_table_counted(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace a table's contents with ``df`` and return the rows written.

    The count is taken while writing (an observed metric), not by a second scan.
    """
    seen = Observation("load")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").saveAsTable(table)
    return int(seen.get["rows"])


def append_months(spark: SparkSession, root: str, service: str, months: Sequence[str], table: str) -> DataFrame:
    """Append the ``{service}_tripdata_{month}`` files of the chosen months to ``table``.

    The table is created empty with the files' columns if missing.  Appending
    again adds the rows again.  Returns rows appended per (taxi_type, file_month),
    counted from the files' row-group metadata without reading their columns.
    """
    use_utc(spark)
    rows = spark.read.parquet(month_glob(root, service, months))
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.format("parquet").saveAsTable(table)
    rows.write.mode("append").format("parquet").saveAsTable(table)
    return rows.select(file_month().alias("file_month")).groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(service).alias("taxi_type"), "file_month", "rows")
