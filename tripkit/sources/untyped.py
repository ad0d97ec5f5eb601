"""CSV exports without a schema: the type of each column from all of its values.

Every value is put into one of four classes and each task keeps, per column, a bit for every
class it has seen.  Merged, the bits say which type holds all values, so a single odd one in the
last row counts as much as one in the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
_WHOLE, _NUMBER, _TIME, _TEXT, _HUGE = 1, 2, 4, 8, 16


def _class_of(value: Column) -> Column:
    is_time = value.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z") & F.try_to_timestamp(value, F.lit(TIMESTAMP)).isNotNull()
    return (
        F.when(value.rlike(r"\A[+-]?\d+\z"), F.when(value.try_cast("bigint").isNull(), _WHOLE | _HUGE).otherwise(_WHOLE))
        .when(value.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), _NUMBER)
        .when(is_time, _TIME)
        .otherwise(_TEXT)
    )


def _type_of(classes: int) -> str:
    kinds = classes & ~_HUGE
    if kinds == _WHOLE:
        return "integer"
    if kinds and not kinds & ~(_WHOLE | _NUMBER):
        return "double"
    return "timestamp" if kinds == _TIME else "string"


def read_untyped_csv(spark: SparkSession, path: str, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of CSV files with a header, typed by their values, and a report on the types.

    The report has ``position`` (from 1), ``column_name``, ``inferred_type`` and ``filled``, the
    number of non-empty fields.  A column is ``integer`` if all of these are whole numbers,
    ``double`` if all are numbers, ``timestamp`` if all are times written ``yyyy-MM-dd HH:mm:ss``,
    else ``string``; one without any is ``string``.  Empty fields are null.  Quotes inside text are
    doubled; white space is kept.  Whole numbers beyond 64 bits are loaded as text, so that none
    loses digits.  ``multi_line`` allows line breaks in quoted text, and then a file is one task.
    """
    text = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).csv(path)
    columns = [F.col(f"`{name}`") for name in text.columns]
    filled = [F.when(c != "", c) for c in columns]
    found = text.agg(
        F.array(*(F.count(c) for c in filled)).alias("filled"),
        F.array(*(F.coalesce(F.bit_or(F.when(c.isNotNull(), _class_of(c))), F.lit(0)) for c in filled)).alias("classes"),
    ).first()
    types = [_type_of(classes) for classes in found["classes"]]
    report = [(i + 1, name, kind, n) for i, (name, kind, n) in enumerate(zip(text.columns, types, found["filled"]))]

    def typed(value: Column, kind: str, classes: int) -> Column:
        if kind == "timestamp":
            return value.cast("timestamp_ntz")
        return value if kind == "string" or (kind == "integer" and classes & _HUGE) else value.cast("bigint" if kind == "integer" else "double")

    rows = text.select(*(typed(c, kind, classes).alias(name) for name, c, kind, classes in zip(text.columns, filled, types, found["classes"])))
    return rows, spark.createDataFrame(report, "position int, column_name string, inferred_type string, filled long")
