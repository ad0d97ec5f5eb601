"""Benchmark leaks of scattered words and rows without ids, and the estimated share of good texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tripkit.llm import decontamination
from tripkit.llm.decontamination import benchmark_matches
from tripkit.llm.quality import positive_share
from tripkit.session import new_run_dir

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so", "na", "li") for b in ("ver", "dan", "pol", "gim", "rus", "tek", "lom", "fas")]
ITEM = "which river did the old surveyors cross before they reached the northern salt mines of the valley"


def _text(seed: int, n: int = 60) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def _spread(item: str, gap: int) -> str:
    """The item's words in order with ``gap`` others after each."""
    return " ".join(" ".join([word, *_text(i, gap)]) for i, word in enumerate(item.split()))


def test_only_words_that_stand_together_count(spark):
    short = "is it the one"
    item = ITEM.split()
    replaced = " ".join("other" if i in (3, 8) else word for i, word in enumerate(item))
    texts = [
        (1, " ".join(_text(1) + item + _text(2)), {1}), (2, " ".join(_text(3)) + " " + replaced, {1}), (3, _spread(ITEM, 2), set()),
        (4, " ".join(_text(4)) + " Is it the one? " + " ".join(_text(5)), {2}), (5, _spread(short, 1), set()), (6, short, {2}), (7, "", set()),
    ]
    documents = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(8, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ITEM), (2, short), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(documents, benchmark).collect()}
    assert found == {(i, item_id) for i, _, items in texts for item_id in items}


def test_a_large_benchmark_is_searched_for_in_parts(spark):
    items = [(i, " ".join(_text(100 + i, 40))) for i in range(30)]
    texts = [(i, " ".join(_text(200 + i)) + " " + text + " " + " ".join(_text(300 + i))) for i, text in items if i % 2]
    documents = spark.createDataFrame([*texts, (50, " ".join(_text(50)))], "doc_id long, text string")
    found = benchmark_matches(documents, spark.createDataFrame(items, "item_id long, text string"), words_per_part=500)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in texts]


def test_leaking_rows_go_whatever_their_id(spark):
    leak, clean = " ".join(_text(1) + ITEM.split() + _text(2)), " ".join(_text(3))
    path = new_run_dir(spark, "benchmark")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(None, leak), (None, clean), (5, leak), (5, clean), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, leaking string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, path)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("text is null or text not like '%surveyors%'").collect()))


def test_share_of_good_rows_is_estimated_without_bad_ones():
    draw = np.random.default_rng(3)
    good, bad = (lambda n: draw.normal(0, 1, (n, 4))), (lambda n: draw.normal(3, 1, (n, 4)))
    for share in (0.3, 0.6, 0.9):
        n = int(5000 * share)
        mixed = draw.permutation(np.vstack((good(n), bad(5000 - n))))
        assert abs(positive_share(good(3000), mixed) - share) < 0.06


def test_the_latent_space_learns_from_every_document(spark):
    """Each of 40 words stands in one of 8,000 documents, and all of them leave a trace."""
    rare = [f"rare{i}" for i in range(40)]
    documents = spark.createDataFrame([(f"{rare[i // 200]} common" if i % 200 == 7 else "common words",) for i in range(8_000)], "text string")
    terms = np.unique(decontamination.plain_words(pa.array(rare))[0])
    model = decontamination.Benchmark([], [], terms, np.ones(len(terms)), 1.0, np.zeros((len(terms), 1)))
    mixed = decontamination._sum_of_tasks(documents, lambda batches: decontamination._mixtures(batches, model, 64), (len(terms), 64))
    assert np.allclose(np.abs(mixed).sum(axis=1), 1 / np.sqrt(2))
