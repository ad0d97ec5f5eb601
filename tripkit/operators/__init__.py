"""Reusable DataFrame operators: dedup, joins, percentiles, checks, ranking, merges."""

from tripkit.operators.dedup import keep_one_per_key
from tripkit.operators.joins import join_both_ends, join_lookup, zero_filled_counts
from tripkit.operators.percentiles import approx_percentiles, exact_percentiles
from tripkit.operators.ranking import bottom_k, top_k

__all__ = [
    "approx_percentiles",
    "bottom_k",
    "exact_percentiles",
    "join_both_ends",
    "join_lookup",
    "keep_one_per_key",
    "top_k",
    "zero_filled_counts",
]
