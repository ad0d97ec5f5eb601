"""Percentiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rank accuracy of the sketch: the returned value's rank is within n / 1000 of
# the exact one.
APPROX_ACCURACY = 1000


def exact_percentiles(df: DataFrame, keys: Sequence[str | Column], value: str | Column, fractions: dict[str, float]) -> DataFrame:
    """Continuous (interpolated) percentiles of ``value`` per group, one row per group.

    ``percentile`` keeps a value -> count map per group and merges the maps
    map-side first, so memory follows the number of distinct values of a group
    (fares, whole seconds) rather than its row count.
    """
    v = F.col(value) if isinstance(value, str) else value
    names = list(fractions)
    arr = F.percentile(v.cast("double"), [fractions[n] for n in names]).alias("_p")
    out = df.groupBy(*keys).agg(arr)
    return out.select(*[c for c in out.columns if c != "_p"], *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str | Column,
    fractions: dict[str, float],
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Sketch-based percentiles per group for very large groups.

    Each returned value is one of the group's values; memory per group is
    bounded by ``accuracy`` rather than by the distinct values.
    """
    v = F.col(value) if isinstance(value, str) else value
    names = list(fractions)
    arr = F.percentile_approx(v.cast("double"), [fractions[n] for n in names], accuracy).alias("_p")
    out = df.groupBy(*keys).agg(arr)
    return out.select(*[c for c in out.columns if c != "_p"], *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def percentile_on_rows(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Every row with its group's exact percentiles of ``value`` added as columns.

    Written as a grouped aggregate joined back on the keys rather than as a
    window over the whole group: the aggregate is combined map-side and the
    join ships one row per group, while a window would hold each group's rows
    in one task.  Rows with a NULL key part form a group of their own.
    """
    per_group = exact_percentiles(df, keys, value, fractions)
    renamed = per_group.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *fractions)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])
