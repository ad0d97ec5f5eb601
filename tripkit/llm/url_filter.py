"""Judge URLs by rule lists and a host blocklist through Bloom filter cascades.

A cascade answers "is this key listed?" without error for every key of a known universe:
the first filter holds the listed keys, the next the universe's keys that pass it by
mistake, the next the listed keys that pass that one, and so on until no key errs.  Tasks
need only the filters' bits, so large lists are applied without joining the URLs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.tables import shared, stored

#: Host labels of betting, adult and pharmacy spam; a host that has one of them is blocked.
SPAM_TERMS = r"(^|[.-])(casino|bets?|betting|poker|slots|porn|xxx|escorts?|viagra|cialis|pills|payday|warez)([.-]|$)"
BITS_PER_KEY = 12
HASHES = 6
#: About how many listed keys a task's filters hold (30 MB); longer lists are split by host.
KEYS_PER_SHARE = 20_000_000


def url_host(url: Column) -> Column:
    """A-Z lower-cased host between ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def places(keys: Column, level: int) -> tuple[Column, Column]:
    first, second = (F.xxhash64(keys, F.lit(2 * level + i)) for i in range(2))
    return F.shiftrightunsigned(first, 24), F.shiftrightunsigned(second, 24)


class Bloom:
    """One filter as 64-bit words; its bits are set by a Spark aggregate."""

    def __init__(self, keys: DataFrame, level: int, count: int):
        self.level, self.size = level, 64 * max(1, math.ceil(count * BITS_PER_KEY / 64))
        first, second = places(F.col("key"), level)
        bit = F.pmod(first + F.col("i") * second.bitwiseOR(F.lit(1)), F.lit(self.size))
        spread = keys.withColumn("i", F.explode(F.array(*map(F.lit, range(HASHES))))).select(bit.alias("bit"))
        rows = spread.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
        self.words = np.zeros(self.size // 64, dtype=np.int64)
        self.words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"]

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), dtype=bool)
        for i in range(HASHES):
            bit = (first + i * (second | 1)) % self.size
            found &= (self.words[bit >> 6] >> (bit & 63)) & 1 == 1
        return found


def _passing(keys: DataFrame, bloom: Bloom) -> DataFrame:
    model_of = shared(keys.sparkSession, bloom)

    @F.pandas_udf("boolean")
    def passes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        filter_bits = model_of()
        for first, second in batches:
            yield pd.Series(filter_bits.has(first.to_numpy(), second.to_numpy()))

    return keys.where(passes(*places(F.col("key"), bloom.level)))


def cascade(listed: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that together hold exactly ``listed`` among the keys of ``universe``.

    Both have a string column ``key``; nulls are passed over, repeats don't matter."""
    inside = stored(listed.select("key").where("key is not null").distinct(), "listed")
    outside = universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti")
    filters: list[Bloom] = []
    while count := inside.count():
        filters.append(Bloom(inside, len(filters), count))
        inside, outside = stored(_passing(outside, filters[-1]), "passing"), inside
    return filters


def members(filters: list[Bloom], places: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Whether each key is listed: it is if the first filter that lacks it has an odd number
    (counted from 0), or if all have it and their number is odd."""
    undecided = np.ones(len(places[0][0]), dtype=bool) if places else np.zeros(0, dtype=bool)
    listed = np.full(len(undecided), len(filters) % 2 == 1)
    for level, bloom in enumerate(filters):
        passed = bloom.has(*places[level])
        listed[undecided & ~passed] = level % 2 == 1
        undecided &= passed
    return listed


def _keys(host: Column, path: Column, lengths: list[int], labels: int) -> Column:
    """Keys a rule could have for this URL, the longest first: the host and the domains above it
    with up to ``labels`` labels, each with every beginning of the path that has a rule's length."""
    domains = F.array(*(F.substring_index(host, ".", -n) for n in range(1, labels + 1)))

    def of_length(n: int) -> Column:
        keys = F.transform(domains, lambda domain: F.concat(domain, F.substring(path, 1, n)))
        return F.when(F.length(path) >= n, keys).otherwise(F.array().cast("array<string>"))

    return F.array_sort(F.array_distinct(F.concat(*map(of_length, lengths))), lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None, keys_per_share: int = KEYS_PER_SHARE) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``rule`` (host and path, like ``example.com/en/``) and ``verdict``
    (``allow`` or ``block``).  A rule fits its host and all subdomains if the path starts with
    the rule's; the longest wins.  Where none fits, the URL is blocked if its host is among
    ``blocked_hosts`` (column ``key``; by default hosts of ``pages`` with a spam term), else
    allowed.  A null URL or one without ``://`` has an empty host and path and is allowed.

    If a list is longer than ``keys_per_share``, the URLs are shared out by host, and each share
    has filters of its own with only those rules and hosts that its URLs can meet.
    """
    lengths = sorted({r[0] for r in rules.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().collect()}, reverse=True)
    labels = rules.select(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))).first()[0] or 1
    url = F.col("url").cast("string")
    parsed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.withColumn("keys", F.when(F.col("host") != "", _keys(F.col("host"), F.col("path"), lengths or [0], labels)).otherwise(F.array().cast("array<string>")))
    parsed = stored(parsed, "urls")
    if blocked_hosts is None:
        blocked_hosts = stored(parsed.select(F.col("host").alias("key")).where(F.col("key").rlike(SPAM_TERMS)).distinct(), "spam-hosts")
    shares = -(-max(rules.count(), blocked_hosts.count()) // keys_per_share)
    if shares <= 1:
        return _judged(parsed, rules, blocked_hosts)
    share = lambda host: F.pmod(F.xxhash64(host, F.lit(-1)), F.lit(shares))
    judged = []
    for i in range(shares):
        urls = parsed.where(share(F.col("host")) == i)
        met = rules.join(urls.select(F.explode("keys").alias("rule")), "rule", "left_semi")
        judged.append(_judged(urls, met, blocked_hosts.where(share(F.col("key")) == i)))
    return reduce(DataFrame.union, judged)


def _judged(parsed: DataFrame, rules: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    """Judge URLs that are already split into ``host``, ``path`` and the ``keys`` of possible rules."""
    spark = parsed.sparkSession
    hosts = parsed.where("host != ''").select(F.col("host").alias("key")).distinct()
    universe = stored(parsed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    allowed, blocked = (cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in ("allow", "block"))
    spam = cascade(blocked_hosts, hosts)
    model_of = shared(spark, (allowed, blocked, spam))
    depth = max(len(allowed), len(blocked), len(spam), 1)
    pairs = lambda key: F.array(*(p for level in range(depth) for p in places(key, level)))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allow, block, spam_hosts = model_of()
        split = lambda rows: [(rows[:, 2 * i], rows[:, 2 * i + 1]) for i in range(depth)]
        for batch in batches:
            sizes = batch["keys"].map(len).to_numpy()
            flat = [p for places in batch["places"] for p in places]
            hashes = split(np.array(flat, dtype=np.int64).reshape(-1, 2 * depth))
            good, bad = members(allow, hashes), members(block, hashes)
            listed = np.flatnonzero(good | bad)
            ends = np.cumsum(sizes)
            at = np.searchsorted(listed, ends - sizes)
            first = np.append(listed, len(good))[at]
            hit = first < ends
            host_spam = members(spam_hosts, split(np.array(batch["host_places"].to_list(), dtype=np.int64).reshape(-1, 2 * depth)))
            rule = [keys[i] if h else None for keys, i, h in zip(batch["keys"], first - (ends - sizes), hit)]
            blocks = np.where(hit, np.append(bad, False)[first], host_spam)
            yield batch[["page_id", "host", "path"]].assign(rule=pd.Series(rule, dtype=object, index=batch.index), verdict=np.where(blocks, "block", "allow"))

    hashed = parsed.withColumn("places", F.transform("keys", pairs)).withColumn("host_places", pairs(F.col("host")))
    return hashed.mapInPandas(judged, "page_id long, host string, path string, rule string, verdict string")
