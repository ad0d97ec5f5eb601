"""Data-quality checks that report failures instead of filtering rows.

Every check yields rows ``(model, check_name, column_name, failures, severity,
status)``.  ``warn`` checks report ``warn`` on failure and never stop a build;
``error`` checks report ``fail``.  Row-level checks of one table run in a
single aggregate pass; uniqueness checks need one grouped pass per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "check_name", "column_name", "failures", "severity", "status"]


@dataclass(frozen=True)
class Check:
    """One declared check on a column (or a composite key, for unique/not_null)."""

    name: str  # not_null | unique | positive | accepted_values
    columns: tuple[str, ...]
    severity: str = "warn"
    values: tuple = ()

    @property
    def column_label(self) -> str:
        return ",".join(self.columns)


def not_null(*cols: str, severity: str = "warn") -> Check:
    return Check("not_null", tuple(cols), severity)


def unique(*cols: str, severity: str = "warn") -> Check:
    return Check("unique", tuple(cols), severity)


def positive(col: str, severity: str = "warn") -> Check:
    return Check("positive", (col,), severity)


def accepted_values(col: str, values: Sequence, severity: str = "warn") -> Check:
    return Check("accepted_values", (col,), severity, tuple(values))


def _row_level_failure(check: Check) -> Column:
    cols = [F.col(c) for c in check.columns]
    if check.name == "not_null":
        cond = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    elif check.name == "positive":
        cond = cols[0] <= 0  # NULL passes
    elif check.name == "accepted_values":
        cond = cols[0].isNotNull() & ~cols[0].isin(list(check.values))
    else:
        raise ValueError(check.name)
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).when(severity == "error", F.lit("fail")).otherwise(F.lit("warn"))


def _report_row(model: str, check: Check, failures: Column) -> list[Column]:
    sev = F.lit(check.severity)
    return [
        F.lit(model).alias("model"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.column_label).alias("column_name"),
        failures.cast("long").alias("failures"),
        sev.alias("severity"),
        _status(failures, sev).alias("status"),
    ]


def key_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``null_rows`` (rows with any key part NULL) and ``dup_keys``
    (distinct complete keys occurring more than once), from one grouped pass.

    The grouped count is combined map-side, so a hot key costs one row per task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.count_if(~any_null & (F.col("_n") > 1)).cast("long").alias("dup_keys"),
    )


def _report_struct(model: str, check: Check, failures: Column) -> Column:
    return F.struct(*_report_row(model, check, failures))


def run_checks(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Run a table's checks and return the report rows, in declaration order.

    Row-level checks share one aggregate pass.  Each unique check groups by its
    key once, and a not_null check on the same key takes its count from that
    same grouped pass.
    """
    unique_keys = {c.columns for c in checks if c.name == "unique"}
    row_checks = [c for c in checks if c.name != "unique" and not (c.name == "not_null" and c.columns in unique_keys)]
    parts: list[DataFrame] = []
    if row_checks:
        agg = df.agg(*[_row_level_failure(c).alias(f"_f{i}") for i, c in enumerate(row_checks)])
        structs = [_report_struct(model, c, F.col(f"_f{i}")) for i, c in enumerate(row_checks)]
        parts.append(agg.select(F.inline(F.array(*structs))))
    for key in sorted(unique_keys):
        counts = key_counts(df, key)
        structs = [
            _report_struct(model, c, F.col("null_rows") if c.name == "not_null" else F.col("dup_keys"))
            for c in checks if c.columns == key and c.name in ("not_null", "unique")
        ]
        parts.append(counts.select(F.inline(F.array(*structs))))
    report = reduce(DataFrame.unionByName, parts)
    order = F.create_map(*[x for i, c in enumerate(checks) for x in (F.lit(f"{c.name}|{c.column_label}"), F.lit(i))])
    return report.orderBy(order[F.concat_ws("|", "check_name", "column_name")]).select(*REPORT_COLUMNS)


def check_primary_key(df: DataFrame, model: str, cols: Sequence[str], severity: str = "error") -> DataFrame:
    """Test a declared (possibly composite) key: no part NULL, no key repeated."""
    return run_checks(df, model, [not_null(*cols, severity=severity), unique(*cols, severity=severity)])
