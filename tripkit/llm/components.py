"""Connected components of an edge table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.tables import stored


def _with_least_neighbour(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's least neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = _with_least_neighbour(both).withColumn("least", F.least("a", "least"))
    return seen.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them.  Edges go from the
    larger node ``a`` to the smaller ``b``."""
    seen = _with_least_neighbour(edges)
    moved = seen.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(seen.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has two integer columns; direction, repeats, self-links and nulls do not
    matter.  Alternating large-star and small-star steps halve the distance to the smallest
    node, so the number of rounds follows the logarithm of the component size; a hot node's
    neighbours are reduced map-side and joined back, never gathered in one task.
    """
    x, y = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    edges = edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct()
    edges = stored(edges, "edges")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        state = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if state == before or state[0] == 0:
            break
        before = state
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
