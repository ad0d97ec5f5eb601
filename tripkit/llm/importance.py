"""Draw documents whose wording is like a target's, by hashed word n-gram importance weights.

A regular-expression splitter from the ``tokenizers`` library, which needs no training, finds
the places of words in the lowered text.  Windows of one to three neighbouring places are the
features; the CRC-32 of their words picks one of ``buckets`` counters.  A bucket that is
commoner in the target than in the corpus gains, a document's weight is the sum of its features'
gains, and noise from a hash of its id turns the order by weight into a draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Regex, pre_tokenizers

from tripkit.llm.tables import shared, stored

#: ASCII characters other than letters and digits stand between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Bytes of a text that are split at a time.
BLOCK = 1 << 20


@cache
def _splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(BETWEEN_WORDS), behavior="removed")


def word_places(lowered: bytes) -> Iterator[tuple[int, int]]:
    """First byte and end of every word.  Bytes are read as Latin-1, so that the splitter's
    places are those of bytes; bytes of other scripts are never separators."""
    spaced = lowered.translate(_SPACED)
    low = 0
    while low < len(lowered):
        high = spaced.find(b" ", low + BLOCK)
        high = len(lowered) if high < 0 else high
        for _, (start, end) in _splitter().pre_tokenize_str(lowered[low:high].decode("latin-1")):
            yield low + start, low + end
        low = high


def feature_buckets(lowered: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    places = list(word_places(lowered))
    spaced = lowered.translate(_SPACED)
    one = [crc32(spaced[start:end]) for start, end in places]
    # The byte before a later word is now a space, so its run goes on from the last one's code.
    following = [spaced[start - 1 : end] for start, end in places[1:]]
    two = list(map(crc32, following, one))
    three = list(map(crc32, following[1:], two))
    return len(places), np.array(one + two + three, dtype=np.int64) % buckets


def _features(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lowered = pc.ascii_lower(batch["text"]).cast(pa.large_binary())
        for low in range(0, len(batch), 500):
            found = [feature_buckets(text.as_py(), buckets) for text in lowered[low : low + 500]]
            counts = pa.array([n for n, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"][low : low + 500], counts, pa.array([b for _, b in found], pa.list_(pa.int32()))], ["doc_id", "n_words", "buckets"])


def _featured(rows: DataFrame, buckets: int, label: str) -> DataFrame:
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return stored(texts.mapInArrow(partial(_features, buckets=buckets), f"doc_id {doc_id}, n_words long, buckets array<int>"), label)


def _histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket, counted per task and summed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = featured.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus, add-one
    smoothed and rounded down."""
    n, corpus_size, target_size = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (float(t + 1) * float(corpus_size + n)) / (float(s + 1) * float(target_size + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variate, rounded down; the same for the same id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _positions(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place from 1 in the given order.  They are sorted by ranges and
    stored; a row's place is that in its range plus the sizes of the ranges before."""
    in_order = rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id())
    in_order = stored(in_order, "ordered")
    part = F.shiftright("at", 33).alias("part")
    sizes = in_order.groupBy(part).agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = sizes.select("part", before.alias("before"))
    return in_order.withColumn("part", part).join(ranges, "part").withColumn("place", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "before", "at")


def importance_draw(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``documents``.

    ``target`` needs a column ``text``.  Of the documents with ``least_words`` words or more, ``percent``
    in a hundred (rounded down) with the highest scores are drawn and ranked from 1; ties go to
    the smaller id, and others have no rank.  Null texts are empty and weigh 0.  Rows without
    an id share one noise value and come last among equals; rows that share an id are judged
    each by its own text.
    """
    featured = _featured(documents, buckets, "features")
    wanted = _featured(target.select(F.lit(0).alias("doc_id"), "text"), buckets, "target-features")
    gains_of = shared(documents.sparkSession, bucket_gains(_histogram(featured, buckets), _histogram(wanted, buckets)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = gains_of()
        for batch in batches:
            features = batch["buckets"]
            sums = np.concatenate(([0], np.cumsum(gains[features.flatten().to_numpy()])))
            ends = features.offsets.to_numpy() - features.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums[ends[1:]] - sums[ends[:-1]])],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    doc_id = featured.schema["doc_id"].dataType.simpleString()
    weights = featured.mapInArrow(weighed, f"doc_id {doc_id}, n_words long, n_features long, weight long")
    scored = weights.select("doc_id", (F.col("n_words") >= least_words).alias("eligible"), "n_features", "weight", (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"))
    placed = _positions(scored, F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = F.col("place") <= F.floor(percent * F.lit(featured.where(F.col("n_words") >= least_words).count()) / 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & drawn, F.col("place")).alias("rank"))
