"""Find and cut passages that stand more than once anywhere in a growing corpus.

The index is a family of suffix arrays.  A suffix array lists places of the texts in the order
of the bytes that follow them.  Every new batch of texts gets an array of its own (sorted per
task), which is scanned together with the arrays of earlier batches for long matches.  Arrays of similar size are then merged, so there are never more than a
logarithm of the corpus size, and each place is rewritten as rarely.

Arrays are sparse.  Of all places in a window of ``length`` bytes only the anchor is listed: the
one whose next bytes (two fifths of ``length``) have the smallest hash.  Equal windows have equal anchors,
so no repeat is lost, and neighbouring windows mostly share theirs (one place per 54 bytes of
prose at 200).  Windows that share an anchor are judged together; only where a match begins or
ends within them is each compared on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripkit.fs import exists, remove_own_dir
from tripkit.llm.words import mix, seeds, text_bytes

#: Windows hashed at a time; bounds a task's memory however long a text is.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
#: Windows whose starts lie this close together are compared by their common bytes first.
STEP = 16
#: A run of ``n`` windows from byte ``start`` of text number ``row``, with its anchor ``ahead``
#: bytes further on, is noted in one number: ``at = (start * length + n) * length + ahead``.
_PLACE = "row long, at long, prefix long, anchor long, context long"
_WINDOWS = "anchor long, common long, row long, at long, windows array<long>"


@cache
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Hashes:
    """64-bit hashes of any stretches of a byte string, each found in constant time."""

    def __init__(self, raw: np.ndarray):
        size = BLOCK * max(1, -(-(len(raw) + 1) // BLOCK))
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(seeds(256, 3)[raw] * _powers(_BASE, size)[: len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _anchored(raw: np.ndarray, rows: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows with the same anchor: text number, first window's start, number of
    windows, how far ahead the anchor is, its first eight bytes (as a number in byte order), the
    hash of its next bytes and that of all bytes the windows cover."""
    width = length * 2 // 5
    for low in range(0, len(raw) - length + 1, BLOCK):
        part = raw[low : low + BLOCK + length - 1]
        hashes = _Hashes(part)
        n = len(part) - length + 1
        grams = hashes.of(np.arange(len(part) - width + 1), np.arange(width, len(part) + 1))
        places = np.uint64((1 << len(grams).bit_length()) - 1)
        anchors = (_least_in_windows((grams & ~places) | np.arange(len(grams), dtype=np.uint64), length - width + 1) & places).astype(np.int64)
        edges = np.clip(rows, low, low + n)
        text = np.repeat(np.arange(len(rows) - 1), np.diff(edges))
        inside = np.arange(low, low + n) + length <= rows[1:][text]
        changes = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        starts = np.concatenate(([0], np.flatnonzero(changes) + 1))
        sizes = np.diff(np.append(starts, n))
        starts, sizes = starts[inside[starts]], sizes[inside[starts]]
        eights = np.ndarray(len(part) - 7, dtype=">u8", buffer=np.ascontiguousarray(part), strides=(1,))
        at = anchors[starts]
        yield {
            "text": text[starts],
            "start": low + starts - rows[text[starts]],
            "n": sizes,
            "ahead": at - starts,
            "prefix": eights[at].astype(np.uint64) ^ np.uint64(1 << 63),
            "anchor": grams[at],
            "context": hashes.of(starts, starts + sizes + length - 1),
        }


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _places(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The suffix array entries of a batch of texts."""
    for batch in batches:
        raw, rows = text_bytes(batch["text"])
        for found in _anchored(raw, rows, length):
            text = pa.array(found["text"])
            columns = {
                "row": batch["row"].take(text),
                "at": pa.array((found["start"] * length + found["n"]) * length + found["ahead"]),
                **{name: _long(found[name]) for name in ("prefix", "anchor", "context")},
            }
            yield pa.RecordBatch.from_pydict(columns)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each window of the listed runs on its own, as the hash of its bytes.  Windows whose starts
    have the same distance from the anchor, in whole steps, share a row and a hash of the bytes
    they have in common."""
    for batch in batches:
        raw, rows = text_bytes(batch["text"])
        runs = batch["runs"]
        text = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
        at, anchor = (runs.flatten().field(name).to_numpy() for name in ("at", "anchor"))
        at, ahead = np.divmod(at, length)
        start, n = np.divmod(at, length)
        # Runs are cut out one behind the other, as many at a time as fit a block.
        sizes = n + length - 1
        ends = np.cumsum(sizes)
        for block in np.split(np.arange(len(n)), np.flatnonzero(np.diff(ends // BLOCK)) + 1):
            if not len(block):
                continue
            own_ends = np.cumsum(sizes[block])
            own_starts = own_ends - sizes[block]
            shift = np.repeat(rows[text[block]] + start[block] - own_starts, sizes[block])
            hashes = _Hashes(raw[np.arange(own_ends[-1]) + shift])
            run = np.repeat(np.arange(len(block)), n[block])
            offset = np.arange(len(run)) - np.repeat(np.cumsum(n[block]) - n[block], n[block])
            steps = (ahead[block][run] - offset) // STEP
            first = np.concatenate(([0], np.flatnonzero((np.diff(run) != 0) | (np.diff(steps) != 0)) + 1))
            window, own = own_starts[run] + offset, run[first]
            common = own_starts[own] + ahead[block][own] - steps[first] * STEP
            columns = {
                "anchor": pa.array(anchor[block][own]),
                "common": _long(hashes.of(common, common - STEP + 1 + length)),
                "row": batch["row"].take(pa.array(text[block][own])),
                "at": pa.array(((start[block][own] + offset[first]) * length + 1) * length),
                "windows": pa.ListArray.from_arrays(pa.array(np.append(first, len(run)).astype(np.int32)), _long(hashes.of(window, window + length))),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching stretches joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
    return starts[fresh], ends[np.append(fresh[1:], len(ends)) - 1]


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, rows = text_bytes(batch["text"])
        marks = batch["marks"].fill_null([]) if batch["marks"].null_count else batch["marks"]
        bounds = marks.offsets.to_numpy()
        starts, n = np.divmod(marks.flatten().to_numpy() // length, length)
        bounds = bounds - bounds[0]
        spans, kept = [], []
        for i in range(len(batch)):
            own = slice(bounds[i], bounds[i + 1])
            body = raw[rows[i] : rows[i + 1]].tobytes()
            if bounds[i] == bounds[i + 1]:
                spans.append([])
                kept.append(body)
                continue
            lows, highs = (edge.tolist() for edge in _spans(starts[own], starts[own] + n[own] + length - 1))
            spans.append([{"start": a, "end": b} for a, b in zip(lows, highs)])
            kept.append(b"".join(body[a:b] for a, b in zip([0, *highs], [*lows, len(body)])))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(rows)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


class PassageIndex:
    """Places of all texts added so far, in a folder that later sessions can open again.

    ``length`` is the number of bytes from which a repeated passage counts (32 or more); it is
    fixed for the life of an index.  A batch that failed halfway is not part of the index and
    can be added again.
    """

    def __init__(self, spark: SparkSession, path: str, length: int = 200):
        if length < 32:
            raise ValueError(f"passages need 32 bytes or more, not {length}")
        self.spark, self.path, self.length = spark, path, length
        # Arrays are written from a session of their own that deletes shuffle files after each write.
        self._writing = spark.newSession()
        self._writing.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        self.parts: list[tuple[str, str, int]] = []
        self._own: set[str] = set()
        self._version = 0
        if exists(spark, f"{path}/parts"):
            saved = spark.read.parquet(f"{path}/parts")
            self._version = saved.agg(F.max("version")).first()[0]
            rows = saved.where(F.col("version") == self._version).orderBy("nth").collect()
            self.parts = [(r["kind"], r["folder"], r["size"]) for r in rows]

    def _write(self, rows: DataFrame, kind: str) -> str:
        folder = f"{self.path}/{kind}-{uuid.uuid4().hex[:12]}"
        rows.write.option("compression", "zstd").parquet(folder)
        self._own.add(folder)
        return folder

    def _read(self, kind: str) -> DataFrame | None:
        folders = [folder for k, folder, _ in self.parts if k == kind]
        return self._writing.read.parquet(*folders) if folders else None

    def _save(self, parts: list[tuple[str, str, int]]) -> None:
        rows = [(self._version + 1, nth, *part) for nth, part in enumerate(parts)]
        saved = self.spark.createDataFrame(rows, "version int, nth int, kind string, folder string, size long")
        saved.coalesce(1).write.mode("append").parquet(f"{self.path}/parts")
        self.parts, self._version = parts, self._version + 1

    def add(self, documents: DataFrame) -> None:
        """Take in a batch (``doc_id`` and ``text`` are read) and note its long matches within
        itself and with everything added before."""
        first = max((size for kind, _, size in self.parts if kind == "texts"), default=0)
        texts = documents.select(
            (F.monotonically_increasing_id() + first).alias("row"),
            "doc_id",
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        texts = self._write(texts, "texts")
        order = ["prefix", "anchor", "context", "row", "at"]
        numbered = self._writing.read.parquet(texts).select("row", "text")
        following = (numbered.agg(F.max("row")).first()[0] or first) + 1
        array = self._write(numbered.mapInArrow(partial(_places, length=self.length), _PLACE).sortWithinPartitions(*order), "array")
        new = self._writing.read.parquet(array)
        size = new.count()

        scanned = new.select("anchor", "context", F.lit(True).alias("new"))
        if (earlier := self._read("array")) is not None:
            scanned = scanned.union(earlier.select("anchor", "context", F.lit(False)))
        matches = scanned.groupBy("anchor").agg(F.count("*").alias("n"), F.max("new").alias("new"), F.min("context").alias("low"), F.max("context").alias("high"))
        matches = self._write(matches.where("n > 1 and new").select("anchor", "low", "high"), "matches")

        arrays = [part for part in self.parts if part[0] == "array"]
        merged = [("array", array, size)]
        while arrays and arrays[-1][2] < 2 * size:
            merged.append(arrays.pop())
            size += merged[-1][2]
        if len(merged) > 1:
            folder = self._write(self._writing.read.parquet(*(folder for _, folder, _ in merged)).sortWithinPartitions(*order), "array")
            arrays.append(("array", folder, size))
        else:
            arrays += merged
        self._save([part for part in self.parts if part[0] != "array"] + [("texts", texts, following), ("matches", matches, 0)] + arrays)
        if len(merged) > 1:
            for _, folder, _ in merged:
                if folder in self._own:
                    remove_own_dir(self.spark, folder)

    def _texts(self) -> DataFrame:
        """All texts by row, always as the same plan, so that a query shuffles them once."""
        folders = [folder for kind, folder, _ in self.parts if kind == "texts"]
        return self.spark.read.parquet(*folders).select("row", "doc_id", "text").where("row is not null")

    def _marks(self) -> DataFrame:
        """``row, at``: runs of windows that stand elsewhere, too."""
        matches = self._read("matches").groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        # Places whose anchor always has the same surroundings are repeated as a whole, and so
        # are equal ones among the others.  One of each kind is compared window by window.
        varied = F.col("low") != F.col("high")
        matched = self._read("array").join(matches, "anchor").select("row", "at", *(F.when(varied, F.col(name)).alias(name) for name in ("anchor", "context")))
        matched = self.spark.read.parquet(self._write(matched, "matched"))
        mixed = matched.where("anchor is not null")
        kinds = mixed.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at")).alias("first"))
        kinds = self.spark.read.parquet(self._write(kinds, "surroundings"))
        copied = mixed.join(kinds.where("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")

        runs = kinds.select("first.*", "anchor").groupBy("row").agg(F.collect_list(F.struct("at", "anchor")).alias("runs"))
        windows = self._texts().join(runs, "row").mapInArrow(partial(_windows, length=self.length), _WINDOWS)
        several = lambda rows, *key: rows.withColumn("n", F.count("*").over(Window.partitionBy(*key))).where("n > 1").drop("n")
        alike = several(windows, "anchor", "common").select("anchor", "common", "row", "at", F.posexplode("windows").alias("nth", "window"))
        equal = several(alike, "anchor", "common", "window").withColumn("at", F.col("at") + F.col("nth") * self.length**2)
        return reduce(DataFrame.union, (rows.select("row", "at") for rows in (matched.where("anchor is null"), copied, equal)))

    def without_repeats(self) -> DataFrame:
        """``doc_id, n_bytes, spans, kept`` for every row added.

        ``spans`` lists the stretches of the text's UTF-8 bytes (start, and end exclusive) covered by
        strings of ``length`` bytes that also start anywhere else, in the same text or another;
        overlapping ones count.  ``kept`` has the remaining bytes, which may cut a character.
        Null texts count as empty; rows with the same or no ``doc_id`` are texts of their own.
        """
        marks = self._marks().groupBy("row").agg(F.collect_list("at").alias("marks"))
        texts = self._texts()
        schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
        joined = texts.join(marks, "row", "left").select("doc_id", "text", "marks")
        return joined.mapInArrow(partial(_cut, length=self.length), schema)


def cut_repeats(documents: DataFrame, path: str, length: int = 200, batches: int = 3) -> DataFrame:
    """:meth:`PassageIndex.without_repeats` of ``documents``, taken into a new index at ``path``
    in ``batches`` parts, so that no sort handles the whole corpus at once."""
    index = PassageIndex(documents.sparkSession, path, length)
    part = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string")), F.lit(batches))
    for i in range(batches):
        index.add(documents.where(part == i))
    return index.without_repeats()
