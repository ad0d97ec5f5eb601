"""Joins of trip facts to small dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(fact: DataFrame, dim: DataFrame, condition: Column | str | list, how: str = "inner") -> DataFrame:
    """Join facts to a dimension, which Spark broadcasts when it is within its size limit."""
    return fact.join(dim, condition, how)


def join_both_ends(
    trips: DataFrame,
    zones: DataFrame,
    zone_key: str,
    ends: dict[str, str],
    columns: dict[str, str],
) -> DataFrame:
    """Join one dimension twice, once per trip end (pickup and dropoff).

    ``ends`` maps a prefix to the trip column holding that end's id, e.g.
    ``{"pickup": "pickup_locationid"}``; ``columns`` maps dimension columns to
    output suffixes, e.g. ``{"borough": "borough"}`` gives ``pickup_borough``.
    An id that is NULL or has no match drops the trip (inner joins).
    """
    small = zones.select(zone_key, *columns.keys())
    out = trips
    for prefix, id_col in ends.items():
        renamed = small.select(
            F.col(zone_key).alias(f"_{prefix}_key"),
            *[F.col(c).alias(f"{prefix}_{suffix}") for c, suffix in columns.items()],
        )
        out = out.join(renamed, F.col(id_col) == F.col(f"_{prefix}_key"), "inner").drop(f"_{prefix}_key")
    return out


def zero_filled_counts(dim: DataFrame, counts: DataFrame, on: Column | list, count_col: str) -> DataFrame:
    """Left join of a dimension to per-key counts; keys without any count get 0.

    The counts are aggregated before this join, so only one row per key meets
    the dimension.
    """
    joined = dim.join(counts, on, "left")
    return joined.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0).cast("long")))
