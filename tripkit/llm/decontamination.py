"""Find benchmark passages in documents by latent semantic retrieval.

Benchmark items and documents are cut into overlapping passages of 32 words, weighted by
TF-IDF over the benchmark's words.  A randomised singular value decomposition of all these
passages, summed up by Spark tasks, gives a latent space in which passages with related words are close, so
reworded copies are found as well.  Near passages are confirmed on the words themselves: by
the longest common subsequence with the item, and by the item's closing words, its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.tables import shared
from tripkit.llm.words import hash_words

#: Words of a passage, and words from one to the next: in items and when the space is fitted,
#: and in searched documents, where a copy can begin anywhere.
PASSAGE, STRIDE, SEARCH_STRIDE = 32, 16, 8
#: Most dimensions of the latent space (one per item passage, if there are fewer), and more
#: that the random start has, to lose none of them.
MOST_DIMENSIONS, SPARE = 512, 32
#: Weight of an item's passage against a document's in the decomposition, when there are
#: DOCUMENTS_AT_PAR documents.  More of them weigh as much together, or they would crowd out the items.
ITEM_WEIGHT, DOCUMENTS_AT_PAR = 50, 4_000
#: How near a document's passage must come, as a part of what one has that holds all of the
#: item's passage and fills up with other words.  A copy with LIKELY of the item's words that
#: lies between two passages must reach it, also if the words it lacks are the rare ones.
NEAR = 0.25
#: Common subsequence, as a part of the item's words, that decides alone or with the answer.
CLEAR, LIKELY, ANSWER_WORDS = 0.8, 0.55, 4
#: Common words must lie within so many times the item's length; shorter items than EXACT_BELOW
#: words, which any text may have piece by piece, must stand there word for word.
SPREAD, EXACT_BELOW = 1.5, 8
#: About how many words of the benchmark a task holds; a larger one is searched for in parts.
WORDS_PER_PART = 500_000
#: Passages of documents and of items that are compared at once.
DOCUMENT_BLOCK, ITEM_BLOCK = 2048, 4096


@dataclass
class Benchmark:
    """Items as word hashes, and weights and latent directions of their distinct words."""

    ids: list[int]
    items: list[np.ndarray]
    terms: np.ndarray
    weights: np.ndarray
    unknown: float
    basis: np.ndarray

    def weighted(self, basis: np.ndarray) -> np.ndarray:
        return (basis * self.weights[:, None]).astype(np.float32)

    def positions(self, words: np.ndarray) -> np.ndarray:
        """Each word's number among the terms, or their count for other words."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words regardless of case and punctuation, which copies often change."""
    return hash_words(pc.utf8_lower(column), plain=True)


def passages(firsts: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of every passage; the last of a text ends with it."""
    counts = np.diff(firsts)
    each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - PASSAGE) // stride)), 0)
    row = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    start = firsts[row] + nth * stride
    return row, start, np.minimum(start + PASSAGE, firsts[row + 1])


def term_slots(b: Benchmark, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the first, second, ... word of the passages: those where the benchmark has it,
    and its term."""
    for j in range(int((end - start).max(initial=0))):
        number = np.where(start + j < end, terms[np.minimum(start + j, len(terms) - 1)], len(b.terms))
        passage = np.flatnonzero(number < len(b.terms))
        yield passage, number[passage]


def vectors(b: Benchmark, terms: np.ndarray, start: np.ndarray, end: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``weighted`` (one per term) over each passage's words.  Pieces that
    passages have in common are summed once."""
    piece = start[:, None] + np.arange(0, PASSAGE, SEARCH_STRIDE)
    inside = piece < end[:, None]
    piece_end = np.minimum(piece + SEARCH_STRIDE, end[:, None])
    own, one, number = np.unique(piece[inside], return_index=True, return_inverse=True)
    sums = np.zeros((len(own), weighted.shape[1]), dtype=np.float32)
    for at, term in term_slots(b, terms, own, piece_end[inside][one]):
        sums[at] += weighted[term]
    numbers = np.zeros(piece.shape, dtype=np.int64)
    numbers[inside] = number
    out = np.zeros((len(start), weighted.shape[1]), dtype=np.float32)
    for has, at in zip(inside.T, numbers.T):
        out[has] += sums[at[has]]
    return out


def norms(b: Benchmark, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each passage's vector, and of its part that lies in the benchmark's words."""
    known = np.concatenate((b.weights**2, [0.0]))[terms]
    everything = np.where(terms < len(b.terms), known, b.unknown**2)
    sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (everything, known)]
    whole, part = (np.sqrt(np.maximum(s[end] - s[start], 0)) for s in sums)
    return np.maximum(whole, 1e-9), part


def _document_counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pd.DataFrame]:
    """Number of documents with each term, and (under -1) of all, as counted by one task."""
    total, n = np.zeros(len(terms) + 1, dtype=np.int64), 0
    b = Benchmark([], [], terms, terms, 0.0, terms)
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            words, firsts = plain_words(batch.column(0))
            found = b.positions(words) + np.repeat(np.arange(len(batch)), np.diff(firsts)) * (len(terms) + 1)
            seen = np.zeros(len(batch) * (len(terms) + 1), dtype=bool)
            seen[found] = True
            total += seen.reshape(len(batch), -1).sum(axis=0)
            n += len(batch)
    used = np.flatnonzero(total[:-1])
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], names=["term", "n"])


def _known_passages(b: Benchmark, terms: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and length of the passages that have enough of the benchmark's words to count."""
    _, start, end = passages(firsts)
    length, part = norms(b, terms, start, end)
    use = part > 0.3 * length
    return start[use], end[use], length[use]


def _per_term(total: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(np.abs(total).sum(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array([row.tobytes() for row in total[used]], pa.binary())], names=["term", "part"])


def _products(batches: Iterator[pa.RecordBatch], b: Benchmark, start_basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's part of A'AX, for the matrix A of its passages; a row for each term."""
    total = np.zeros(start_basis.shape, dtype=np.float32)
    weighted = b.weighted(start_basis)
    for whole in batches:
        for at in range(0, len(whole), 64):
            batch = whole.slice(at, 64)
            words, firsts = plain_words(batch.column(0))
            if not len(words):
                continue
            terms = b.positions(words)
            start, end, length = _known_passages(b, terms, firsts)
            projected = vectors(b, terms, start, end, weighted) / (length**2).astype(np.float32)[:, None]
            for passage, number in term_slots(b, terms, start, end):
                np.add.at(total, number, projected[passage])
    yield _per_term(total * b.weights[:, None].astype(np.float32))


def _mixtures(batches: Iterator[pa.RecordBatch], b: Benchmark, width: int) -> Iterator[pa.RecordBatch]:
    """One task's part of A'S, for the matrix A of its passages and a random S that adds each
    passage, with a random sign, to one of ``width`` mixtures.  (A'S)(A'S)' is A'A on average."""
    random = np.random.default_rng(TaskContext.get().partitionId())
    total = np.zeros((len(b.terms), width), dtype=np.float32)
    for whole in batches:
        for at in range(0, len(whole), 256):
            words, firsts = plain_words(whole.slice(at, 256).column(0))
            if not len(words):
                continue
            terms = b.positions(words)
            start, end, length = _known_passages(b, terms, firsts)
            mixture = random.integers(0, width, len(start))
            share = (random.choice((-1.0, 1.0), len(start)) / length).astype(np.float32)
            for passage, number in term_slots(b, terms, start, end):
                np.add.at(total.reshape(-1), number * width + mixture[passage], share[passage])
    yield _per_term(total * b.weights[:, None].astype(np.float32))


def _summed(parts: pd.DataFrame) -> pd.DataFrame:
    rows = parts.groupby("term")["part"].apply(lambda p: np.sum([np.frombuffer(x, np.float32) for x in p], axis=0).astype(np.float32).tobytes())
    return pd.DataFrame({"term": rows.index, "part": rows.to_numpy()})


def _sum_of_tasks(texts: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], shape: tuple[int, int]) -> np.ndarray:
    """The sum of what ``task`` gives for each term in all partitions of ``texts``."""
    slices = max(64, shape[0] // 16)
    parts = texts.mapInArrow(task, "term long, part binary").groupBy((F.col("term") % slices).alias("slice"))
    rows = parts.applyInPandas(_summed, "term long, part binary").toPandas()
    out = np.zeros(shape, dtype=np.float32)
    for term, part in zip(rows["term"], rows["part"]):
        out[term] = np.frombuffer(part, np.float32)
    return out


def _latent_basis(texts: DataFrame, items: DataFrame, b: Benchmark, dimensions: int, document_weight: float) -> np.ndarray:
    """Leading right singular vectors of the matrix of all passages, by random start and one
    power step.  Documents are read once and enter as random mixtures of all their passages.
    Tasks add up products; the driver sees a row per term."""
    width = min(dimensions + SPARE, len(b.terms))
    mixed = _sum_of_tasks(texts, lambda batches: _mixtures(batches, b, dimensions + SPARE), (len(b.terms), dimensions + SPARE))

    def product(x: np.ndarray) -> np.ndarray:
        of_items = _sum_of_tasks(items, lambda batches: _products(batches, b, x), x.shape)
        return ITEM_WEIGHT * of_items.astype(np.float64) + document_weight * (mixed @ (mixed.T @ x))

    start, _ = np.linalg.qr(product(np.random.default_rng(5).standard_normal((len(b.terms), width))))
    values, turn = np.linalg.eigh(start.T @ product(start))
    return (start @ turn[:, np.argsort(-values)[: min(dimensions, width)]]).astype(np.float32)


def word_places(item: np.ndarray) -> dict[int, int]:
    """For each word of ``item`` a number with a bit for every place where it stands."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and an item of ``size`` words."""
    full = (1 << size) - 1
    rest = full
    for word in words:
        if word in places and (hit := rest & places[word]):
            rest = ((rest + hit) | (rest - hit)) & full
    return size - rest.bit_count()


class Confirmation:
    """The check of one item on a document's words."""

    def __init__(self, item: np.ndarray) -> None:
        self.item = item.tolist()
        self.size, self.answer_size = len(item), min(len(item), ANSWER_WORDS)
        self.places, self.answer = word_places(item), word_places(item[-ANSWER_WORDS:])

    def judge(self, words: list[int]) -> tuple[bool, float, bool]:
        """Whether ``words`` hold the item, the share of it they have, and whether its answer."""
        share = common_subsequence(self.places, self.size, words) / self.size
        answered = share >= LIKELY and common_subsequence(self.answer, self.answer_size, words) == self.answer_size
        return share >= CLEAR or answered, share, answered

    def closest(self, words: list[int]) -> tuple[bool, float, bool]:
        """The best judgement of any stretch of ``words`` that is little longer than the item."""
        starts = range(0, max(1, len(words) - self.size + 1), 1 if self.size < EXACT_BELOW else self.size // 8)
        if self.size < EXACT_BELOW:
            whole = any(words[i : i + self.size] == self.item for i in starts)
            return whole, float(whole), whole
        return max(self.judge(words[i : i + int(SPREAD * self.size)]) for i in starts)

    def best(self, words: np.ndarray, lows: list[int], highs: list[int], first: int, end: int) -> tuple[bool, float, bool]:
        """The best judgement near any of the passages from ``lows`` to ``highs``, in order, of
        the document from ``first`` to ``end``.  Neighbours are judged together first: what
        their common surroundings lack, no stretch of them has."""
        best, at = (False, 0.0, False), 0
        while at < len(lows):
            after = at + 1
            while after < len(lows) and lows[after] <= lows[at] + 2 * PASSAGE:
                after += 1
            around = words[max(first, lows[at] - self.size) : min(end, highs[after - 1] + self.size)].tolist()
            if self.judge(around)[0]:
                best = max(best, self.closest(around))
            at = after
        return best


def prepare(documents: DataFrame, benchmark: DataFrame) -> Benchmark | None:
    """Read a part of the benchmark, weigh its words by how many of all documents have them, and fit the
    latent space on the items and all documents."""
    rows = benchmark.orderBy("item_id", "text").toPandas()
    words, firsts = plain_words(pa.array(rows["text"], pa.string()))
    if not len(words):
        return None
    terms = np.unique(words)
    texts = documents.select(F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(lambda batches: _document_counts(batches, terms), "term long, n long")
    seen = counted.groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"]
    n = int(seen.get(-1, 0))
    df = np.zeros(len(terms))
    seen = seen.drop(-1, errors="ignore")
    df[seen.index.to_numpy(dtype=np.int64)] = seen
    b = Benchmark(rows["item_id"].tolist(), [words[s:e] for s, e in zip(firsts, firsts[1:])], terms, np.log((n + 2) / (df + 1)), float(np.log(n + 2) * 0.8), np.zeros((len(terms), 1)))
    b.basis = _latent_basis(texts, benchmark.select("text"), b, min(MOST_DIMENSIONS, len(passages(firsts)[0])), min(1.0, DOCUMENTS_AT_PAR / max(1, n)))
    return b


def _found(batches: Iterator[pa.RecordBatch], b: Benchmark) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(x) for x in b.items])
    item_firsts = np.concatenate(([0], np.cumsum(sizes)))
    item_terms = b.positions(np.concatenate(b.items))
    of_item, start, end = passages(item_firsts)
    weighted = b.weighted(b.basis)
    length = norms(b, item_terms, start, end)[0]
    latent = vectors(b, item_terms, start, end, weighted) / length[:, None]
    own = np.maximum((latent**2).sum(axis=1), 1e-9)
    least = NEAR * np.sqrt(length**2 / (length**2 + (PASSAGE - (end - start)) * b.unknown**2))
    least_part = (least * np.sqrt(own)).min()
    latent = (latent / own[:, None]).T.astype(np.float32)
    least = least.astype(np.float32)
    checks: dict[int, Confirmation] = {}
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            words, firsts = plain_words(batch.column(1))
            row, first, last = passages(firsts, SEARCH_STRIDE)
            if not len(row):
                continue
            terms = b.positions(words)
            length, part = norms(b, terms, first, last)
            # No latent product exceeds the known part of a passage times the item's length.
            near = np.flatnonzero(part >= least_part * length)
            found = []
            for k in range(0, len(near), DOCUMENT_BLOCK):
                some = near[k : k + DOCUMENT_BLOCK]
                of_some = vectors(b, terms, first[some], last[some], weighted) / length[some, None].astype(np.float32)
                for m in range(0, len(least), ITEM_BLOCK):
                    likeness = of_some @ latent[:, m : m + ITEM_BLOCK]
                    i, j = np.nonzero(likeness >= least[m : m + ITEM_BLOCK])
                    found.append((some[i], of_item[m + j], likeness[i, j]))
            if not found:
                continue
            passage, item, likeness = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((passage, item, row[passage]))
            passage, item, likeness = passage[order], item[order], likeness[order]
            heads = np.flatnonzero(np.diff(row[passage] * len(sizes) + item, prepend=-1))
            hits = []
            for lo, hi in zip(heads, [*heads[1:], len(passage)]):
                of, doc = int(item[lo]), int(row[passage[lo]])
                if of not in checks:
                    checks[of] = Confirmation(b.items[of])
                holds, share, answered = checks[of].best(words, first[passage[lo:hi]].tolist(), last[passage[lo:hi]].tolist(), firsts[doc], firsts[doc + 1])
                if holds:
                    hits.append((doc, b.ids[of], min(1.0, float(likeness[lo:hi].max())), share, answered))
            rows = [x[0] for x in hits]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    *(pa.array([x[k] for x in hits], kind) for k, kind in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.bool_()))),
                ],
                names=["doc_id", "item_id", "likeness", "common_share", "has_answer"],
            )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, words_per_part: int = WORDS_PER_PART) -> DataFrame:
    """``doc_id, item_id, likeness, common_share, has_answer`` for every document and item
    that it contains, word for word or reworded.

    Every passage of every document is compared with every item.  ``likeness`` is relative to
    the item's own passage (at most 1), ``common_share`` the part of the item's words found in
    order.  Null and empty texts on either side match nothing; rows that repeat an id are
    reported for each row.

    A benchmark of more than ``words_per_part`` words is split by item, and the documents are
    read once for each part, so what a task holds doesn't grow with the benchmark.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, likeness double, common_share double, has_answer boolean"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")
    n_words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = max(1, -(-n_words // words_per_part))
    found = []
    for i in range(parts):
        prepared = prepare(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i) if parts > 1 else items)
        if prepared is not None:
            found.append(rows.mapInArrow(partial(_found_in, model_of=shared(documents.sparkSession, prepared)), schema))
    if not found:
        return rows.limit(0).selectExpr("doc_id", "0L item_id", "0D likeness", "0D common_share", "false has_answer")
    return reduce(DataFrame.union, found)


def _found_in(batches: Iterator[pa.RecordBatch], model_of: Callable[[], Benchmark]) -> Iterator[pa.RecordBatch]:
    return _found(batches, model_of())
