"""Keep one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, keys: dict[str, Column] | Sequence[str], first: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row whose remaining columns are smallest, in order.

    Columns named in ``first`` are compared before the others.  So a table cut down to its
    keys and the first few of these columns gives the same values as the whole table.

    Written as an aggregate (``min`` over a struct of the other columns) rather
    than ``row_number() over (partition by key)``: the aggregate is combined
    map-side before the shuffle, so a key holding a large share of all rows
    reaches its reducer as one row per map task instead of all of its rows.
    The survivor is a whole input row and does not depend on input order or
    partitioning.

    ``keys`` is a list of column names, or a dict of key name -> expression for
    derived keys (such as a rounded vendor code); derived keys are appended as
    extra columns after the input's own.
    """
    if isinstance(keys, dict):
        key_names = list(keys)
        key_cols = [expr.alias(name) for name, expr in keys.items()]
    else:
        key_names = list(keys)
        key_cols = [F.col(k) for k in keys]
    key_set = set(key_names)
    leading = [c for c in first if c in df.columns]
    rest = leading + [c for c in df.columns if c not in key_set and c not in leading]
    grouped = df.groupBy(*key_cols).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_survivor"))
    ordered = [F.col(c) if c in key_set else F.col(f"_survivor.{c}").alias(c) for c in df.columns]
    derived = [F.col(n) for n in key_names if n not in df.columns]
    return grouped.select(*ordered, *derived)


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of all columns, which tells repeated rows from others with the same key
    without shuffling whole rows.  Hashing skips NULLs, so their places are hashed as well."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
