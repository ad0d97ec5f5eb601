"""Repeated passages, phrases and importance draws on small tables with odd rows, against plain
Python versions.  All texts and URLs are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import DOCUMENTS, ODD_TEXTS, documents, words
from tripkit.llm import warc
from tripkit.llm.collocations import collocations
from tripkit.llm.importance import importance_draw
from tripkit.llm.languages import identify_languages, learn_languages
from tripkit.llm.repeated_passages import PassageIndex, cut_repeats
from tripkit.llm.secrets import find_secrets
from tripkit.llm.url_filter import judge_urls
from tripkit.session import new_run_dir


def _repeats(texts: list[bytes], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Repeated stretches and what is left, by comparing every string of ``length`` bytes."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        marked = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                marked[i : i + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(marked))]
        found.append((spans, bytes(b for b, m in zip(t, marked) if not m)))
    return found


@pytest.mark.parametrize("length", [32, 61])
def test_repeated_passages_equal_brute_force(spark, length):
    passage = "é".join(words(1, 30))
    texts = [*ODD_TEXTS, passage, passage, "x" * (length + 3), "ab" * 40, "one " + passage, passage[:40] + "!" + passage[20:]]
    texts += [" ".join(words(i, 20)) + passage[i : i + length - 2 + i] + " ".join(words(100 + i, 20)) for i in range(8)]
    texts += [passage[:k] + "#" + passage[k + 1 :] for k in range(0, 150, 7)]
    rows = [(i % 30 if i else None, t, "s") for i, t in enumerate(texts)]
    found = cut_repeats(documents(spark, rows), new_run_dir(spark, "passages"), length)
    got = sorted(((r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in found.collect()))
    plain = [(t or "").encode() for t in texts]
    assert got == sorted((len(t), spans, kept) for t, (spans, kept) in zip(plain, _repeats(plain, length)))


def test_passage_index_goes_on_in_a_later_session(spark):
    path, same = new_run_dir(spark, "passages"), " ".join(words(5, 40))
    PassageIndex(spark, path, 50).add(documents(spark, [(1, same, "s"), (2, "short", "s")]))
    PassageIndex(spark, path, 50).add(documents(spark, []))
    again = PassageIndex(spark, path, 50)
    again.add(documents(spark, [(3, "new " + same, "s")]))
    assert {r.doc_id: bytes(r.kept) for r in again.without_repeats().collect()} == {1: b"", 2: b"short", 3: b"new "}
    assert sum(kind == "array" for kind, _, _ in again.parts) == 1


def test_phrases_equal_brute_force(spark):
    texts = [("en", f"New  York City, new york; the {w} of the\tend! NEW YORK") for w in ("a", "b", "é") for _ in range(6)]
    texts += [(None, "x y z. x y z x y") for _ in range(7)] + [("en", None), ("en", ""), ("de", "ja " * 30), ("de", "nein")]
    rows = [(i, t, lang, None, None) for i, (lang, t) in enumerate(texts)]
    found = collocations(spark.createDataFrame(rows, DOCUMENTS).withColumn("n", F.lit(1)), top=5)
    counts, totals, expected = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            parts = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(parts)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(parts[i : i + k]) for i in range(len(parts) - k + 1))
    for lang, c in counts.items():
        covered = {part for p, a in c.items() if len(p) == 3 and a >= 10 for part in (p[:2], p[1:]) if 2 * a >= c[part]}
        best = []
        for p, a in c.items():
            if len(p) > 1 and a >= 10 and p not in covered:
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p), c[p[:k]], c[p[k:]]))
        expected += [(lang, i + 1, p, -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:5])]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert collocations(documents(spark, [])).count() == 0


def test_importance_draw_equals_brute_force(spark):
    texts = [*ODD_TEXTS, *(" ".join(words(i % 25, 15 + i % 20)).upper() + ", é_ñ" for i in range(60))]
    target = [" ".join(words(i, 30)) for i in range(4)] + [None]
    found = importance_draw(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), spark.createDataFrame([(t,) for t in target], "text string"), percent=20, buckets=50)

    def features(text):
        parts = re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return len(parts), [zlib.crc32(" ".join(parts[i : i + k]).encode()) % 50 for k in (1, 2, 3) for i in range(len(parts) - k + 1)]

    docs = [features(t) for t in texts]
    s, t = Counter(b for _, own in docs for b in own), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    rows = []
    for i, (n, own) in enumerate(docs):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(order[: 20 * len(order) // 100])}
    assert rank and sorted(tuple(r) for r in found.collect()) == [(*r[:4], rank.get(r[0])) for r in rows]
    assert importance_draw(documents(spark, []), documents(spark, [])).count() == 0


def test_archive_with_an_impossible_length_inside_a_payload(spark):
    rows = [(1, "http://a", warc.MAGIC + "Content-Length: " + "9" * 23 + "\r\n\r\nx"), (2, "http://b", "plain")]
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    assert {r.page_id: r.payload_bytes for r in warc.archive_index(spark, path).collect()} == {i: len(html) for i, _, html in rows}


def test_long_host_and_long_token_finish_soon(spark):
    rules = spark.createDataFrame([("com/", "block"), ("b.com/", "allow")], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 300_000 + "com/"), (2, "http://a.b.com/")], "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == {1: ("com/", "block"), 2: ("b.com/", "allow")}
    begin = time.monotonic()
    assert find_secrets("eyJ" * 300_000) == []
    assert time.monotonic() - begin < 5


def test_nothing_learned_means_no_language(spark):
    docs = documents(spark, [(1, "some words", "s"), (2, None, "s")])
    model = learn_languages(docs.where("false"))
    assert [tuple(r) for r in identify_languages(docs, model).collect()] == [(1, "und", 0.0, []), (2, "und", 0.0, [])]
