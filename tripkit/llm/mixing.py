"""Mix sources to target weights.

Words are counted per source, shares of the mix become repetition rates, and every
document is emitted floor(rate) times plus one more copy with the remaining
probability.  All of it is DataFrame functions; documents are never grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripkit.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Seeds tried for each source; the one whose extra copies come nearest to the target is used.
SEEDS = 16


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _sizes(documents: DataFrame) -> DataFrame:
    """Id, source, word count and a row's own random number (equal for equal rows)."""
    text = F.col("text").cast("string")
    return documents.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), n_words(text).alias("size"), _draw().alias("draw")
    )


def _draw() -> Column:
    return F.xxhash64("doc_id", F.col("text").cast("string"))


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``nth``: 0 for the first source by code points, nulls last.  Ranges are sorted
    apart and shifted by the sizes of those before them."""
    order = [F.col("source").isNull(), F.col("source")]
    ordered = sources.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "sources")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    shifts = shifts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    return ordered.withColumn("part", part).join(shifts, "part").select("source", "source_size", (F.col("shift") + within).alias("nth"))


def _with_targets(sources: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``target``: a source's weighted share, at most ``limit`` times its size.  What a
    full source can't take is shared again among the others until none is above."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int")).cast("double")
    most = F.col("source_size") * float(limit)
    sources = stored(sources.select("source", "source_size", weight.alias("weight"), most.alias("most")), "sources")
    total = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        over = F.lit(level) * F.col("weight") > F.col("most")
        n, taken, free = sources.agg(
            F.count_if(over), F.sum(F.when(over, F.col("most")).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == full or not free:
            break
        full, level = n, (total - taken) / free
    return sources.select("source", "source_size", F.least(F.lit(level) * F.col("weight"), "most").alias("target"))


def _extra(draw: Column, seed: Column, fraction: Column) -> Column:
    """Whether a document gets its fractional copy: true with probability ``fraction``."""
    return F.pmod(F.xxhash64(draw, seed), F.lit(1 << 52)) < fraction * float(1 << 52)


def mixing_rates(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """``source, source_size, target, whole, fraction, seed`` for each source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = _with_targets(_numbered(sources), weights, share, limit).withColumn("whole", F.floor(rate))
    rates = stored(rates.withColumn("fraction", rate - F.col("whole")), "rates")
    joined = sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    sums = [F.sum(F.when(_extra(F.col("draw"), F.lit(i), F.col("fraction")), F.col("size")).otherwise(0)).alias(f"extra{i}") for i in range(SEEDS)]
    tried = joined.groupBy("r.source").agg(*sums)
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    misses = F.array(*(F.struct(F.abs(F.col(f"extra{i}") - missing).alias("miss"), F.lit(i).alias("seed")) for i in range(SEEDS)))
    found = tried.alias("t").join(rates.alias("r"), F.col("t.source").eqNullSafe(F.col("r.source")))
    return stored(found.select("r.*", F.array_min(misses)["seed"].alias("seed")), "rates")


def _copies(draw: Column) -> Column:
    return F.col("r.whole") + _extra(draw, F.col("r.seed"), F.col("r.fraction")).cast("long")


def mix_report(documents: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, limit: float = 2.0) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    Sizes are in words.  Sources sorted by name (null last) weigh ``weights``, repeating,
    and share ``share`` times all words; no source is repeated more than ``limit`` times.
    Null and blank texts have size 0.  Equal rows are taken equally often.  The result
    depends on the rows only, so reruns agree.
    """
    sizes = stored(_sizes(documents), "sizes")
    rates = mixing_rates(sizes, weights, share, limit)
    joined = sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("d.draw"))).alias("taken"))


def mixed(documents: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, limit: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``documents`` repeated as :func:`mix_report` counts them.

    All columns are kept as they are; an empty table gives an empty mix."""
    rates = mixing_rates(stored(_sizes(documents), "sizes"), weights, share, limit)
    rows = documents.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("of_source"), _draw().alias("draw"))
    joined = rows.alias("d").join(rates.alias("r"), F.col("d.of_source").eqNullSafe(F.col("r.source")))
    repeated = joined.select("d.row", F.explode(F.array_repeat(F.lit(1), _copies(F.col("d.draw")).cast("int"))))
    return repeated.select("row.*")
