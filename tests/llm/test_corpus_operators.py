"""Corpus operators on small hand-made tables with odd rows, against plain Python versions.

All texts, insults, credentials and URLs here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripkit.llm import near_duplicates as near_duplicates_module
from tripkit.llm import secrets, url_filter, warc
from tripkit.llm.components import connected_components
from tripkit.llm.decontamination import benchmark_matches
from tripkit.llm.languages import identify_languages, learn_languages
from tripkit.llm.line_quality import line_quality
from tripkit.llm.mixing import mix_report, mixed
from tripkit.llm.near_duplicates import first_of_each, near_duplicates
from tripkit.llm.quality import learn_quality, text_quality
from tripkit.llm.toxicity import learn_toxicity, toxicity_score
from tripkit.llm.url_filter import cascade, judge_urls, members
from tripkit.llm.words import hash_shingles, hash_words
from tripkit.session import new_run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(i: int, n: int) -> list[str]:
    return [hashlib.md5(f"{i}-{j}".encode()).hexdigest()[: 3 + j % 6].translate(str.maketrans("0123456789", "ghijklmnop")) for j in range(n)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], DOCUMENTS)


ODD_TEXTS = [None, "", " \n\t ", "one", "ÀÉ ñ", "x" * 5000, "a b " * 3000]


def test_word_and_shingle_hashes_match_a_plain_split():
    texts = ["The the  a", None, "", "x\ty\x0bz", "joined", "to THE", "long" * 200 + " tail"]
    hashes, firsts = hash_words(pa.array(texts))
    plain = [(t or "").encode().lower().split() for t in texts]
    assert [b - a for a, b in zip(firsts, firsts[1:])] == [len(p) for p in plain]
    assert len(set(hashes.tolist())) == len({w for p in plain for w in p})
    _, firsts = hash_shingles(pa.array(texts), 2)
    assert [b - a for a, b in zip(firsts, firsts[1:])] == [len(set(zip(p, p[1:]))) or min(1, len(p)) for p in plain]


def test_components_of_a_long_chain_and_odd_edges(spark):
    chain = [(i + 1, i) for i in range(10, 40)] + [(3, 3), (None, 5), (100, 90), (90, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 90: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for g in range(6):
        base = words(g, 60)
        for k in range(12):
            copy = list(base)
            copy[(7 * k) % 60 : (7 * k) % 60 + k % 5] = words(1000 + k, k % 5)
            rows.append((100 * g + 10 + k, " ".join(copy).upper() if k % 2 else " ".join(copy)))
    rows += [(10, rows[7][1]), (None, rows[7][1])]
    sets = {}
    for i, t in rows:
        if i is not None:
            w = (t or "").lower().split()
            sets.setdefault(i, []).append(set(zip(w, w[1:])) or ({tuple(w)} if w else set()))
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                    group[b], changed = group[a], True
    docs = documents(spark, [(i, t, "s") for i, t in rows])
    report = near_duplicates(docs, width=2)
    found = report.collect()
    assert len(found) == len(rows)
    assert all(r.component_id == group.get(r.doc_id) and r.kept == (r.doc_id is None or r.doc_id == group[r.doc_id]) for r in found)
    kept = first_of_each(docs, report)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*{g for g in group.values()}, None])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_no_task_holds_a_large_bucket_of_unlike_texts(spark, monkeypatch):
    """Texts that share a passage but stay below the limit, with a few true copies of various sizes."""
    shared_words, rows = words(1, 100), []
    for i in range(500):
        text = shared_words + words(100 + i, 26 + i % 40)
        rows.append((i, " ".join(text)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join(text[:-1] + words(5000 + i, 1 + i % 15))))
    sets = {i: set(zip(*(t.split()[k:] for k in range(5)))) for i, t in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    compare = near_duplicates_module._open_members

    def bounded(cell, threshold):
        largest = cell.groupby("band").size().max()
        if largest > 100:
            raise ValueError(f"{largest} members of one bucket in a task")
        return compare(cell, threshold)

    monkeypatch.setattr(near_duplicates_module, "BLOCK_ROWS", 50)
    monkeypatch.setattr(near_duplicates_module, "_open_members", bounded)
    found = near_duplicates(documents(spark, [(i, t, "s") for i, t in rows])).collect()
    assert len(set(group.values())) > 300 and {r.doc_id: r.component_id for r in found} == group


def test_mix_reaches_weighted_targets(spark):
    rows = [(i, " ".join(words(i, 5 + i % 50)), f"s{i % 4}" if i % 5 else None) for i in range(600)] + [(1000 + i, t, "s0") for i, t in enumerate(ODD_TEXTS[:4])]
    docs = documents(spark, rows)
    found = mix_report(docs, (3.0, 1.0, 2.0), 1.5, 2.0).collect()
    source = {i: s for i, _, s in rows}
    assert [r.size for r in sorted(found, key=lambda r: r.doc_id)] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in rows]
    targets = {source[r.doc_id]: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    taken = Counter()
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    assert all(taken[s] == pytest.approx(t, rel=0.03) for s, (t, _) in targets.items())
    copies = Counter(r.doc_id for r in mixed(docs, (3.0, 1.0, 2.0), 1.5, 2.0).collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in found)
    assert mixed(docs.limit(0)).count() == 0 and mixed(docs).columns == docs.columns


def test_line_quality_equals_plain_counts(spark):
    texts = [*ODD_TEXTS, "a b c a b c\nfine line.\nfine line.\n\n| x | y |", "w%%% v### " * 40, " ".join(words(1, 80)) + "."]
    found = {r.doc_id: r for r in line_quality(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {k for j in range(len(w) - 2) if seen[tuple(w[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert found[len(texts) - 1].kept and not found[len(texts) - 2].kept


def test_archives_round_trip_with_magic_inside_payloads(spark):
    inner = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    same = "é" * 60
    rows = [(1, "http://a", None), (2, "b\r\nc", ""), (3, None, inner * 300), (4, "d", warc.MAGIC), (5, "", same), (6, "f", same), (7, "g", same[:49]), (8, "h", same[:49]), (None, "i", "\r\n\r\n")]
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path)
    found = {r.page_id: r for r in warc.archive_index(spark, path).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 5) if i == 6 else ("response", None))


def test_the_second_copy_of_archives_is_packed_tightly(spark):
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(1, "http://a", "text " * 50)], "page_id long, url string, html string"), path)
    files = warc.read_archives(spark, path).inputFiles()
    assert any("archive-pieces" in f and f.endswith(".zstd.parquet") for f in files)


def test_url_rules_and_cascade(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("ex.com/en/", "block"), ("www.ex.com/en/", "allow")], "rule string, verdict string")
    urls = ["http://a.EX.com/en/1?q", "http://www.ex.com/en/", "http://ex.com/fr", "http://ex.com", "x.com/en/", None, "", "http://big-casino.org/a", "http://notex.com/en/2", "ftp://é.org#x"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert found[0] == ("a.ex.com", "/en/1", "ex.com/en/", "block")
    assert found[1][2:] == ("www.ex.com/en/", "allow") and found[2][2:] == ("com/", "allow")
    assert found[3] == ("ex.com", "", None, "allow") and found[4] == found[5] == found[6] == ("", "", None, "allow")
    assert found[7][3] == "block" and found[8][2] == "com/" and found[9][0] == "é.org"
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    filters = cascade(keys.where("key % 7 = 0"), keys)
    assert len(filters) > 1
    hashed = keys.select(*(h for f in filters for h in url_filter.places(F.col("key"), f.level))).collect()
    table = np.array([tuple(r) for r in hashed], dtype=np.int64)
    listed = members(filters, [(table[:, 2 * i], table[:, 2 * i + 1]) for i in range(len(filters))])
    assert listed.tolist() == [int(r.key) % 7 == 0 for r in keys.collect()]


def test_long_url_lists_are_shared_out_by_host(spark):
    hosts = [f"{name}.s{i}.{end}" for i in range(40) for name, end in (("www", "com"), ("casino", "net"), ("a.b", "org"))]
    urls = [(i, f"http://{host}/{'en/' if i % 3 else ''}{i}") for i, host in enumerate(hosts)] + [(1000, None), (1001, "no host")]
    rules = [(f"s{i}.com/en/", "block") for i in range(0, 40, 2)] + [("org/", "block"), ("b.s3.org/", "allow"), ("net/en/", "allow")]
    pages, listed = spark.createDataFrame(urls, "page_id long, url string"), spark.createDataFrame(rules, "rule string, verdict string")
    known = dict(rules)

    def expected(i, url):
        if i >= 1000:
            return None, "allow"
        host, path = url.split("//")[1].split("/", 1)
        labels = host.split(".")
        fitting = [r for r in known if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith(r.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        return rule, known[rule] if rule else "block" if "casino" in labels else "allow"

    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, listed, keys_per_share=10).collect()}
    assert found == {i: expected(i, url) for i, url in urls}


def test_secrets_are_found_once_and_redacted(spark):
    made_up = "AKIA" + "Z9" * 8
    texts = [None, "", f"key {made_up}, é password = 'abcdefghijkl1'", "token=short AKIA12", "0123456789abcdef" * 2, f"key {made_up}, é password = 'abcdefghijkl1'"]
    docs, ledger = documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), new_run_dir(spark, "ledger")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(docs, ledger).collect()}
    assert found[2] == found[5] == [("access", 4, 24), ("assign", 28, 53)] and found[4] == [("hex", 0, 32)]
    assert found[0] == found[1] == found[3] == []
    entries = spark.read.parquet(ledger).count()
    again = secrets.scan_secrets(docs, ledger)
    assert spark.read.parquet(ledger).count() == entries == 4
    hidden = {r.doc_id: r.text for r in secrets.redacted(docs, again).collect()}
    assert hidden[2] == "key [SECRET], é [SECRET]'" and hidden[0] is None and hidden[3] == texts[3]


def test_toxicity_sees_through_disguises(spark):
    rows = [(i, " ".join(words(i, 30) + (["grobnik"] * 2 if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    score = toxicity_score(spark, model)
    tried = [*ODD_TEXTS, "you GR0BN1K grobnіk", "clean text here"]
    found = [r.s for r in documents(spark, [(i, t, "s") for i, t in enumerate(tried)]).orderBy("doc_id").select(score(F.col("text")).alias("s")).collect()]
    assert found[-2] > 0.7 and all(0 <= s < 0.3 for s in [*found[:-2], found[-1]])


def test_languages_of_mixed_text(spark):
    alphabets = {"aa": "abcde", "bb": "vwxyz", "ru": "абвгд"}
    text = lambda lang, i, n=40: " ".join("".join(alphabets[lang][ord(c) % 5] for c in w) for w in words(i, n))
    rows = [(i, text(lang, i), lang) for i in range(60) for lang in alphabets]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tried = [text("aa", 900), text("bb", 901), text("ru", 902), text("aa", 903, 30) + " " + text("bb", 904, 12), None, "", "123 !!"]
    found = identify_languages(documents(spark, [(i, t, "s") for i, t in enumerate(tried)]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "ru", "aa", "und", "und", "und"]
    assert [(s.lang, s.first_word, s.end_word) for s in found[3].spans] == [("aa", 0, 30), ("bb", 30, 42)]


def test_quality_from_positives_and_unlabelled(spark):
    good = [(i, ". ".join(" ".join(words(i * 9 + k, 8)) for k in range(6)) + ".") for i in range(200)]
    bad = [(1000 + i, "### ".join(words(i, 40))) for i in range(60)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    model = learn_quality(frame(good[:100]), frame(good[100:180] + bad[:30]), prior=0.7)
    found = {r.doc_id: r.score for r in text_quality(frame(good[180:] + bad[30:] + list(enumerate(ODD_TEXTS, 5000))), model).collect()}
    right = [found[i] >= 0.3 for i, _ in good[180:]] + [found[i] < 0.3 for i, _ in bad[30:]]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= s <= 1 for s in found.values())
    assert learn_quality(frame([]), frame(good), 0.5) is None


def test_benchmark_items_found_word_for_word_and_reworded(spark):
    items = [(i, " ".join(words(i, 20 + i)) + ".") for i in range(10)] + [(50, None), (51, "")]
    filler = lambda i, n=80: " ".join(words(10_000 + i, n))
    reworded = items[3][1].split()
    reworded[5], reworded[11] = "other", "changed"
    rows = [(i, filler(i), "s") for i in range(50)] + [
        (100, filler(60) + " " + items[2][1].upper() + "!! " + filler(61), "s"),
        (101, filler(62) + " " + " ".join(reworded) + " " + filler(63), "s"),
        *((200 + i, t, "s") for i, t in enumerate(ODD_TEXTS)),
    ]
    schema = "item_id long, text string"
    found = benchmark_matches(documents(spark, rows), spark.createDataFrame(items, schema)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 2), (101, 3)}
    assert benchmark_matches(documents(spark, rows), spark.createDataFrame([], schema)).count() == 0


def test_reworded_items_are_found_wherever_they_stand(spark):
    """Items with every third word replaced but the answer intact, at each distance from the start."""
    items = [(i, " ".join(words(i, 20 + 3 * i))) for i in range(12)]
    filler = lambda i, n: " ".join(words(10_000 + i, n))
    rows, expected = [], set()
    for i, text in items:
        w = text.split()
        w = [f"other{j}" if j % 3 == 1 and j < len(w) - 4 else word for j, word in enumerate(w)]
        for before in range(0, 32, 3):
            doc = 100 * i + before
            rows.append((doc, f"{filler(doc, 40 + before)} {' '.join(w)} {filler(5000 + doc, 50)}", "s"))
            expected.add((doc, i))
    found = benchmark_matches(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
