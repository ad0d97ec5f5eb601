"""Ordered reports: top-k and bottom-k with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str | Column, k: int, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """The k rows with the largest ``by``; NULLs last, ties broken by ``tiebreak``.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best rows and only those are merged, so no full sort happens.
    """
    b = F.col(by) if isinstance(by, str) else by
    ties = [F.col(t).asc_nulls_last() if isinstance(t, str) else t for t in tiebreak]
    return df.orderBy(b.desc_nulls_last(), *ties).limit(k)


def bottom_k(df: DataFrame, by: str | Column, k: int, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """The k rows with the smallest ``by``; NULLs last, ties broken by ``tiebreak``."""
    b = F.col(by) if isinstance(by, str) else by
    ties = [F.col(t).asc_nulls_last() if isinstance(t, str) else t for t in tiebreak]
    return df.orderBy(b.asc_nulls_last(), *ties).limit(k)
