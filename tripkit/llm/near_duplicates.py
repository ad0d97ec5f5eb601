"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes a set of hashed word shingles.  Texts with equal sets form a
   class with one representative, so thousands of exact copies cost one row.
2. Each representative gets 96 minima.  Groups of four minima are band keys: two
   sets of similarity 0.8 share no band with a probability of 3 in a million.  The
   four low bits of each minimum are packed into six longs, from which the
   similarity is estimated by counting bits.
3. In a band's bucket, members are held against one randomly chosen leader instead
   of each other.  Likely pairs are confirmed on the full sets, and confirmed links
   give first components.
4. What these leave open (bucket members in different components) is compared in
   blocks inside tasks, first by packed signatures, then those left by their full sets.
   A large bucket is split by set size and then by chance, and its parts meet two at a
   time, so no task holds it whole.  Only confirmed links leave the tasks.  So no link is
   lost to the choice of leaders, and a large group of copies never becomes a table of all
   its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripkit.llm.components import connected_components
from tripkit.llm.tables import stored
from tripkit.llm.words import hash_shingles, mix, seeds

MINIMA = 96
BAND_ROWS = 4
LOW_BITS = 4
PER_LONG = 64 // LOW_BITS
LONGS = MINIMA // PER_LONG
#: Standard deviations of the estimate by which a pair may fall short and still be confirmed.
SLACK = 4.5
#: About how many members, or shingles of members, a task compares at once.
BLOCK_ROWS = 4096
CELL_SHINGLES = 1_000_000

_FLIPS = (seeds(MINIMA, salt=11) >> np.uint64(32)).astype(np.uint32)
_FACTORS = (seeds(MINIMA, salt=12) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SIGNATURE = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, " + ", ".join(
    f"s{i} long" for i in range(LONGS)
)


def minima_of(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One row of 32-bit minima for each non-empty set; ``firsts`` starts each set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((len(firsts), MINIMA), dtype=np.uint32)
    for j in range(MINIMA):
        minima[:, j] = np.minimum.reduceat((keys ^ _FLIPS[j]) * _FACTORS[j], firsts)
    return minima


def packed_low_bits(minima: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, sixteen to a 64-bit number."""
    low = (minima & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(len(minima), LONGS, PER_LONG)
    shifts = np.arange(PER_LONG, dtype=np.uint64) * np.uint64(LOW_BITS)
    return np.bitwise_or.reduce(low << shifts, axis=2)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    rows = minima.astype(np.uint64).reshape(len(minima), MINIMA // BAND_ROWS, BAND_ROWS)
    keys = np.tile(seeds(MINIMA // BAND_ROWS, salt=13), (len(minima), 1))
    for j in range(BAND_ROWS):
        keys = mix(keys ^ rows[:, :, j])
    return keys


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            shingles, firsts = hash_shingles(batch.column(1), width)
            sizes = np.diff(firsts)
            full = sizes > 0
            heads = firsts[:-1][full]
            digests = np.zeros((len(batch), 2), dtype=np.uint64)
            bands = np.zeros((int(full.sum()), MINIMA // BAND_ROWS), dtype=np.uint64)
            packed = np.zeros((len(batch), LONGS), dtype=np.uint64)
            if len(heads):
                for k, salt in enumerate(seeds(2, salt=14)):
                    digests[full, k] = np.add.reduceat(mix(shingles ^ salt), heads)
                minima = minima_of(shingles, heads)
                bands, packed[full] = _band_keys(minima), packed_low_bits(minima)
            ends = np.concatenate(([0], np.cumsum(full * bands.shape[1]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    *(pa.array(digests[:, k].view(np.int64)) for k in range(2)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                    *(pa.array(np.ascontiguousarray(packed[:, k]).view(np.int64)) for k in range(LONGS)),
                ],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands", *(f"s{i}" for i in range(LONGS))],
            )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            shingles, firsts = hash_shingles(batch.column(1), width)
            lists = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "shingles"])


def _least_matches(threshold: float) -> int:
    """Equal low-bit groups that a pair at the threshold has but for bad luck: chance
    equality of different minima (1 in 2^bits) is part of the expectation."""
    chance = 2.0**-LOW_BITS
    expected = chance + (1 - chance) * threshold
    return int(MINIMA * expected - SLACK * (MINIMA * expected * (1 - expected)) ** 0.5)


def _matches(left: str, right: str) -> Column:
    """Number of equal low-bit groups of two packed signatures."""
    total = F.lit(MINIMA)
    for i in range(LONGS):
        differ = F.col(f"{left}.s{i}").bitwiseXOR(F.col(f"{right}.s{i}"))
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 2))
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        total = total - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _open_pairs(cell: pd.DataFrame, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Members of ``cell`` with those after them that may be similar but lie in another
    component.  A cell holds whole buckets or two parts of a large one.

    In each bucket, members outside its main component come first and are compared with all
    after them; of two parts, those of the first (side 0) with those of the second (side 1).
    A pair that shares several buckets is taken in the first of its bands."""
    bands, sides, mains, comps, sizes = (cell[c].to_numpy() for c in ("band", "side", "main", "component", "n_shingles"))
    packed = cell[[f"s{i}" for i in range(LONGS)]].to_numpy().astype(np.int64).view(np.uint64)
    keys = np.stack(cell["bands"].to_list()) if len(cell) else np.zeros((0, 1))
    ends = np.searchsorted(bands, bands, side="right")
    cuts = np.append(np.flatnonzero((np.diff(bands) != 0) | (np.diff(sides) != 0)) + 1, len(cell))
    begins = np.arange(1, len(cell) + 1)
    begins = np.where(sides == 0, cuts[np.searchsorted(cuts, begins)], begins)
    least = _least_matches(threshold)
    for i in np.flatnonzero(~mains & (sides != 1)):
        other = slice(begins[i], ends[i])
        differ = packed[other] ^ packed[i]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        same = MINIMA - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
        small, large = np.minimum(sizes[other], sizes[i]), np.maximum(sizes[other], sizes[i])
        hits = begins[i] + np.flatnonzero((comps[other] != comps[i]) & (same >= least) & (small >= threshold * large - 1e-9))
        first_band = keys[i][(keys[hits] == keys[i]).argmax(axis=1)]
        hits = hits[first_band == bands[i]]
        if len(hits):
            yield i, hits


_BUCKET_ORDER = ["band", "side", "main", "doc_id"]


def _open_members(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The members that :func:`_open_pairs` finds, each once per bucket and meeting."""
    cell = cell.sort_values(_BUCKET_ORDER, kind="stable", ignore_index=True)
    found = np.zeros(len(cell), dtype=bool)
    for i, hits in _open_pairs(cell, threshold):
        found[i], found[hits] = True, True
    return cell.loc[found, ["band", "meeting", "side", "doc_id", "component", "main"]]


def _open_links(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Confirmed links between components: for each member, one to every other component
    that has a member similar to it by the full sets."""
    cell = cell.sort_values(_BUCKET_ORDER, kind="stable", ignore_index=True)
    ids, comps, sets, links = cell["doc_id"].to_numpy(), cell["component"].to_numpy(), cell["shingles"].to_list(), []
    for i, hits in _open_pairs(cell, percent / 100):
        own = np.sort(sets[i])
        while len(hits):
            now, hits = hits[:64], hits[64:]
            sizes = np.array([len(sets[j]) for j in now])
            rows = np.concatenate([sets[j] for j in now])
            known = own[np.minimum(np.searchsorted(own, rows), len(own) - 1)] == rows
            both = np.add.reduceat(known.astype(np.int64), np.cumsum(sizes) - sizes)
            linked = now[100 * both >= percent * (len(own) + sizes - both)]
            _, first = np.unique(comps[linked], return_index=True)
            links += [(ids[i], ids[j]) for j in linked[first]]
            hits = hits[~np.isin(comps[hits], comps[linked])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _meetings(members: DataFrame, threshold: float) -> DataFrame:
    """``members`` of large buckets, repeated so that any two that may be similar and are not
    both in the main component share one ``meeting`` of two parts, or of a part with itself.

    A part has about half of ``BLOCK_ROWS`` members.  If many are outside the main component,
    parts are made by size, in steps so wide that similar sets are at most one step apart."""
    rows = BLOCK_ROWS // 2
    step = -log(min(threshold, 0.99)) * (1 + 1e-6)
    level = F.when(F.col("n_outside") > rows, F.floor(F.log("n_shingles") / step)).otherwise(0)
    members = stored(members.withColumn("level", level), "large-buckets")
    group = ["band", "main", "level"]
    counts = stored(members.groupBy(*group).agg(F.ceil(F.count("*") / rows).cast("int").alias("parts")), "parts")
    parts = counts.select("band", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct("main", "level", k.alias("part")))).alias("x"))
    pairs = parts.join(parts.withColumnRenamed("x", "y"), "band").where("x <= y and not (x.main and y.main) and abs(x.level - y.level) <= 1")
    # A meeting's number is never 0, which stands for whole buckets.
    number = F.xxhash64("x", "y").bitwiseOR(F.lit(1))
    sides = pairs.select("band", number.alias("meeting"), F.explode(F.when(F.col("x") == F.col("y"), F.array(F.struct("x", F.lit(2).alias("side")))).otherwise(
        F.array(F.struct("x", F.lit(0).alias("side")), F.struct(F.col("y").alias("x"), F.lit(1).alias("side"))))).alias("of"))
    places = stored(sides.groupBy("band", "of.x.main", "of.x.level", "of.x.part").agg(F.collect_list(F.struct("meeting", "of.side")).alias("meetings")), "meetings")
    return (
        members.join(counts, group)
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
        .join(places, [*group, "part"])
        .select("band", F.explode("meetings").alias("at"), "doc_id", "component", "main")
        .select("band", "at.meeting", "at.side", "doc_id", "component", "main")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the document that has it.  Null, empty and blank texts have no
    shingles and are linked with nothing.  Rows that share an id count as one document with
    several texts.  A row without an id is linked with nothing, has no component and is kept.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    threshold = percent / 100
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(partial(_signatures, width=width), _SIGNATURE), "signatures")

    digest = ["digest_a", "digest_b", "n_shingles"]
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    members = stored(linkable.select("doc_id", *digest).join(classes, digest).select("doc_id", "first_id"), "classes")
    firsts = linkable.join(members.where("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi")
    signatures = firsts.select("doc_id", "n_shingles", "bands", *(f"s{i}" for i in range(LONGS)))

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    pick = F.xxhash64("doc_id", "band")
    buckets = (
        banded.groupBy("band")
        .agg(F.min_by("doc_id", pick).alias("leader"), F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
        .where("lo < hi")
        .select("band", "leader")
    )
    crowded = stored(banded.join(buckets, "band"), "buckets")

    needed = crowded.select("doc_id").distinct()
    sets = stored(texts.join(needed, "doc_id", "left_semi").mapInArrow(partial(_sets, width=width), "doc_id long, shingles array<long>"), "sets")

    stars = crowded.where("doc_id != leader").select("doc_id", "leader").distinct()
    x, y = signatures.alias("x"), signatures.alias("y")
    likely = (
        stars.join(x, F.col("x.doc_id") == stars["doc_id"])
        .join(y, F.col("y.doc_id") == stars["leader"])
        .select(stars["doc_id"].alias("a"), stars["leader"].alias("b"), _matches("x", "y").alias("same"), (F.least("x.n_shingles", "y.n_shingles") * 100 >= percent * F.greatest("x.n_shingles", "y.n_shingles")).alias("fits"))
        .where(F.col("fits") & (F.col("same") >= _least_matches(threshold)))
    )
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("same"), "b"))
    links = stored(_confirmed(likely.withColumn("nth", best).where("nth <= 3").select("a", "b"), sets, percent), "links")
    components = connected_components(links)

    named = (
        crowded.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    counts = named.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = (
        counts.groupBy("band")
        .agg(F.count("*").alias("n_components"), F.sum("n").alias("n"), F.max_by("component", "n").alias("main_component"), (F.sum("n") - F.max("n")).alias("n_outside"))
        .where("n_components > 1")
    )
    mixed = stored(mixed, "mixed-buckets")
    placed = named.join(mixed, "band").withColumn("main", F.col("component") == F.col("main_component"))
    members_of = placed.where(F.col("n") <= BLOCK_ROWS).select("band", F.lit(0).cast("long").alias("meeting"), F.lit(2).alias("side"), "doc_id", "component", "main")
    if not mixed.where(F.col("n") > BLOCK_ROWS).isEmpty():
        large = placed.where(F.col("n") > BLOCK_ROWS).select("band", "doc_id", "component", "main", "n_outside")
        members_of = members_of.union(_meetings(large.join(signatures.select("doc_id", "n_shingles"), "doc_id"), threshold))
    members_of = members_of.join(signatures, "doc_id")
    n = mixed.where(F.col("n") <= BLOCK_ROWS).agg(F.sum("n")).first()[0] or 0
    cell = lambda size, most: [F.when(F.col("meeting") == 0, F.pmod("band", F.lit(int(size // most) + 1))).otherwise(F.col("band")).alias("cell"), "meeting"]
    open_schema = "band long, meeting long, side int, doc_id long, component long, main boolean"
    still_open = stored(members_of.groupBy(*cell(n, BLOCK_ROWS)).applyInPandas(lambda c: _open_members(c, threshold), open_schema), "open-members")
    with_sets = still_open.join(signatures, "doc_id").join(sets, "doc_id")
    n = still_open.join(signatures, "doc_id").agg(F.sum("n_shingles")).first()[0] or 0
    late = stored(with_sets.groupBy(*cell(n, CELL_SHINGLES)).applyInPandas(lambda c: _open_links(c, percent), "a long, b long"), "links")
    final = connected_components(links.union(late))

    linked = members.join(final.withColumnRenamed("node", "first_id"), "first_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first_id")).alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles").join(linked, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def first_of_each(documents: DataFrame, report: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`near_duplicates` keeps, and of rows that share
    an id one; rows without an id all stay."""
    left = documents.join(report.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
    repeated = stored(report.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)
    return left.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(once)
