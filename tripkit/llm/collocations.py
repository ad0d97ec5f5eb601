"""Mine phrases whose words stand together more often than their parts suggest.

Counts of all one-, two- and three-word sequences are laid out as sorted streams, as language
model estimation on disk does it.  A phrase finds the count of its beginning in the stream of
shorter phrases when both are in order of their first words, and that of its ending when both are
in order of their last words.  Sort-merge joins walk each pair of streams in step, so no stream
has to fit in memory and none is looked up through a hash table.

A first pass finds out, by short codes, which phrases may be frequent enough; the second counts
only these, which spares most of the rows that a long tail of rare phrases would make.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripkit.llm.tables import shared, stored
from tripkit.llm.words import hash_words, mix

#: Pieces end at these characters; phrases never reach across.
PIECE_END = "[.,;:!?\n-\r]"
#: Words of one piece are separated by these.
BETWEEN_WORDS = "[\t ]"
#: Bytes of text counted at a time.
BLOCK = 1 << 20
#: Largest set of frequent phrases that is sent to tasks: 32 MB.
MOST_BITS = 1 << 28
_COUNTS = "lang string, w1 string, w2 string, w3 string, n long"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of lowered texts, and each one's piece and text."""
    pieces = pc.split_pattern_regex(texts, PIECE_END)
    text = pc.list_parent_indices(pieces).to_numpy()
    words = pc.split_pattern_regex(pc.list_flatten(pieces), BETWEEN_WORDS)
    piece = pc.list_parent_indices(words).to_numpy()
    flat = pc.list_flatten(words)
    filled = pc.not_equal(flat, "")
    piece = piece[filled.to_numpy(zero_copy_only=False)]
    return flat.filter(filled), piece, text[piece]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and lowered texts, a few MB at a time."""
    for batch in batches:
        texts = batch["text"]
        ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK)) + 1), len(batch)]
        for low, high in zip(cuts, cuts[1:]):
            # Copied, as lowering a slice of an array would go wrong.
            own = texts.take(pa.array(np.arange(low, high))).cast(pa.large_string())
            yield batch["lang"].slice(low, high - low), pc.ascii_lower(own)


def _codes(words: pa.DictionaryArray, piece: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places where a phrase of two, then of three words begins, and a 32-bit code of each.
    Phrases may share a code, which only makes them look more frequent."""
    word = hash_words(words.dictionary)[0][words.indices.to_numpy()]
    code = word
    for width in (2, 3):
        at = np.flatnonzero(piece[width - 1 :] == piece[: len(piece) - width + 1])
        joined = np.zeros_like(word)
        joined[at] = mix(mix(code[at]) + word[at + width - 1])
        code = joined
        yield at, code[at].astype(np.uint32)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _blocks(batches):
        words, piece, _ = _words(texts)
        for _, codes in _codes(words.dictionary_encode(), piece):
            codes, counts = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int32)), pa.array(counts)], ["code", "n"])


def _phrases(batches: Iterator[pa.RecordBatch], frequent: Callable[[], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of a block's one-, two- and three-word phrases per language, without rare
    ones of two or three words."""
    bits = frequent()
    for langs, texts in _blocks(batches):
        words, piece, text = _words(texts)
        if not len(words):
            continue
        coded = words.dictionary_encode()
        code, spelled = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        wanted = [np.arange(len(code))]
        for begins, codes in _codes(coded, piece):
            place = codes & np.uint32(64 * len(bits) - 1)
            wanted.append(begins[(bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1])
        lang_coded = langs.dictionary_encode()
        lang = lang_coded.indices.to_numpy().astype(np.int64)[text]
        # A phrase is numbered by its beginning's number and its last word; the number of a
        # beginning is its rank among those that occur, so numbers stay far below 64 bits.
        # The beginning of a frequent phrase is frequent, too, so it always has a number.
        number = lang
        for width, at in enumerate(wanted, 1):
            at = at[number[at] >= 0]
            _, first, index, counts = np.unique(number[at] * len(spelled) + code[at + width - 1], return_index=True, return_inverse=True, return_counts=True)
            shown = at[first]
            parts = [spelled.take(pa.array(code[shown + i])).cast(pa.string()) for i in range(width)]
            parts += [pa.nulls(len(shown), pa.string())] * (3 - width)
            yield pa.RecordBatch.from_arrays([lang_coded.dictionary.take(pa.array(lang[shown])), *parts, pa.array(counts)], ["lang", "w1", "w2", "w3", "n"])
            number = np.full(len(code), -1)
            number[at] = index


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bit set that has every phrase of two or three words found ``least`` times or more.  Others may be in it
    by chance, the more the fuller it is; its size has a fixed bound."""
    codes = stored(texts.mapInArrow(_coded, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("code"), "frequent-codes")
    size = min(MOST_BITS, max(64, 1 << (8 * codes.count()).bit_length()))
    place = F.col("code").bitwiseAND(F.lit(size - 1))
    rows = codes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, code & 63))").alias("bits")).toPandas()
    bits = np.zeros(size // 64, dtype=np.int64)
    bits[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"]
    return bits.view(np.uint64)


def phrase_counts(documents: DataFrame, least: int = 1) -> DataFrame:
    """``lang, w1, w2, w3, n``: how often each sequence of one to three words stands in the
    texts of a language, overlaps included; missing words are null.  Phrases of two and three words
    are only complete from ``least`` occurrences on.  Null texts are empty and a null language is ``und``."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    frequent = shared(documents.sparkSession, _frequent(texts, least))
    return texts.mapInArrow(partial(_phrases, frequent=frequent), _COUNTS).groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"))


def _stream(counts: DataFrame, width: int, names: list[str], count: str) -> DataFrame:
    """The ``width``-word phrases with their words and count under other names."""
    own = counts.where(F.col(f"w{width}").isNotNull() & (F.col(f"w{width + 1}").isNull() if width < 3 else F.lit(True)))
    return own.select("lang", *(F.col(f"w{i + 1}").alias(name) for i, name in enumerate(names)), F.col("n").alias(count)).hint("merge")


def _score(together: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * together² / (left * right)) in exact whole numbers."""
    wide = lambda c: c.cast("decimal(18, 0)")
    return F.call_function("div", (wide(together) * wide(together)).cast("decimal(32, 0)") * F.lit(1_000_000).cast("decimal(7, 0)"), (wide(left) * wide(right)).cast("decimal(38, 0)"))


def collocations(documents: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases of two or three words that occur ``a >= least`` times are cut in two; ``l`` and
    ``r`` count the parts, and the cut with the lowest score a²/(l·r) (in millionths, rounded down) counts,
    among equals the first.  ``n`` counts the language's words.  A phrase is left out if
    a longer one that holds it, and occurs ``least`` times, makes up ``covered_percent`` or more of its
    occurrences.  Ties go to the more frequent phrase, then to the first in byte order.
    """
    # A part occurs at least as often as its phrase, so of rare phrases only words are needed.
    counts = stored(phrase_counts(documents, least).where((F.col("n") >= least) | F.col("w2").isNull()), "phrase-counts")
    totals = counts.where("w2 is null").groupBy("lang").agg(F.sum("n").alias("words"))
    counts = counts.where(F.col("n") >= least)

    pairs, triples = _stream(counts, 2, ["x", "y"], "a"), _stream(counts, 3, ["x", "y", "z"], "a")
    first, last = _stream(counts, 1, ["x"], "l"), lambda name: _stream(counts, 1, [name], "r")
    beginning = triples.groupBy("lang", "x", "y").agg(F.max("a").alias("longer"))
    ending = triples.groupBy("lang", F.col("y").alias("x"), F.col("z").alias("y")).agg(F.max("a").alias("longer_behind"))
    longer = F.greatest(F.coalesce("longer", F.lit(0)), F.coalesce("longer_behind", F.lit(0)))
    two = (
        pairs.join(beginning.hint("merge"), ["lang", "x", "y"], "left")
        .join(ending.hint("merge"), ["lang", "x", "y"], "left")
        .where(100 * longer < covered_percent * F.col("a"))
        .join(first, ["lang", "x"])
        .join(last("y"), ["lang", "y"])
        .select("lang", F.concat_ws(" ", "x", "y").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    )
    cut = lambda k, left, right: F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    three = (
        triples.join(_stream(counts, 2, ["x", "y"], "l2"), ["lang", "x", "y"])
        .join(first, ["lang", "x"])
        .join(_stream(counts, 2, ["y", "z"], "r2"), ["lang", "y", "z"])
        .join(last("z"), ["lang", "z"])
        .select("lang", F.concat_ws(" ", "x", "y", "z").alias("phrase"), "a", F.least(cut(1, "l", "r2"), cut(2, "l2", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = two.union(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
