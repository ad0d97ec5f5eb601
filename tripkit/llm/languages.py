"""Language of texts that may mix several, by scores per word and a Viterbi path.

A word's script narrows its candidate languages; character patterns learned from texts of
known language score them; the best path over all words of a text pays a penalty for each
switch, so single borrowed words don't split a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.tables import shared
from tripkit.llm.training import bounded_sample
from tripkit.llm.words import lowered_bytes, text_bytes, word_spans

BINS = 1 << 16
SWITCH_PENALTY = 12.0
FOREIGN_SCRIPT = -50.0
ROWS_AT_ONCE = 1024
#: First and last UTF-8 lead byte of each script's letters; ASCII letters and the rest are Latin.
SCRIPTS = (("Greek", 0xCD, 0xCF), ("Cyrillic", 0xD0, 0xD3), ("Hebrew", 0xD6, 0xD7), ("Arabic", 0xD8, 0xDB), ("Indic", 0xE0, 0xE0), ("East Asian", 0xE3, 0xED))

_SCRIPT_OF = np.zeros(256, dtype=np.int64)
for _number, (_, _lo, _hi) in enumerate(SCRIPTS, start=1):
    _SCRIPT_OF[_lo : _hi + 1] = _number


@dataclass
class LanguageModel:
    """Names, log-likelihood of each pattern bin (languages x bins), and allowed scripts."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _patterns(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words: bins of their four-byte windows (the byte before the word included),
    each word's first window and script, and each row's first word."""
    raw, rows = text_bytes(column)
    starts, ends = word_spans(raw, rows)
    padded = np.concatenate((np.full(1, 32, np.uint8), lowered_bytes(raw), np.full(3, 32, np.uint8)))
    fours = np.ndarray(len(raw) + 1, dtype="<u4", buffer=padded, strides=(1,))
    lengths = ends - starts
    firsts = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(firsts[-1]) + np.repeat(starts - firsts[:-1], lengths)
    bins = (fours[at] * np.uint32(2654435769)) >> np.uint32(16)
    script = np.maximum.reduceat(_SCRIPT_OF[raw[at]], firsts[:-1]) if len(starts) else np.zeros(0, np.int64)
    return bins, firsts[:-1], script, np.searchsorted(starts, rows)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each bin, and each script (as negative bins), occurs by language."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            bins, _, script, _ = _patterns(pa.array(rows["text"], pa.string()))
            both = np.concatenate((np.bincount(bins, minlength=BINS), np.bincount(script, minlength=len(SCRIPTS) + 1)))
            total[lang] = total.get(lang, 0) + both
    for lang, both in total.items():
        used = np.flatnonzero(both)
        yield pd.DataFrame({"lang": lang, "bin": used, "n": both[used]})


def learn_languages(labelled: DataFrame, fit_rows: int = 20_000) -> LanguageModel:
    """Learn patterns from ``doc_id, text, lang``; at most about ``fit_rows`` rows are used.
    Rows without a language or text are passed over."""
    rows = bounded_sample(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"), fit_rows, "languages")
    counted = rows.select("lang", "text").mapInPandas(_counts, "lang string, bin long, n long")
    table = counted.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, BINS), dtype=np.float32), np.zeros((0, len(SCRIPTS) + 1), dtype=bool))
    counts = np.zeros((len(languages), BINS + len(SCRIPTS) + 1))
    counts[[languages.index(x) for x in table["lang"]], table["bin"].to_numpy(dtype=np.int64)] = table["n"]
    patterns, scripts = counts[:, :BINS] + 0.3, counts[:, BINS:]
    scores = np.log(patterns / patterns.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, scores, scripts >= 0.01 * np.maximum(1, scripts.sum(axis=1, keepdims=True)))


def word_scores(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """A row of scores for each word (relative to its best language), and rows' first words."""
    bins, heads, script, firsts = _patterns(column)
    scores = np.empty((len(heads), len(model.languages)), dtype=np.float32)
    for k in range(len(model.languages)):
        if len(heads):
            scores[:, k] = np.add.reduceat(model.scores[k][bins], heads)
    known = model.scripts[:, script].T
    scores[~known & known.any(axis=1, keepdims=True)] += FOREIGN_SCRIPT
    return scores - scores.max(axis=1, keepdims=True, initial=-np.inf), firsts


def best_paths(scores: np.ndarray, firsts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language number of every word on its text's best path.

    All texts advance together, a word at a time, the longest first."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = firsts[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    number = np.uint8 if scores.shape[1] <= 256 else np.int32
    origin = np.empty(scores.shape, dtype=number)
    own = np.arange(scores.shape[1], dtype=number)
    path = np.zeros(len(scores), dtype=number)
    total = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
    for t, n in enumerate(alive):
        best = total[:n].argmax(axis=1).astype(number)[:, None]
        switched = np.take_along_axis(total[:n], best, axis=1) - penalty
        at = heads[:n] + t
        origin[at] = np.where(switched > total[:n], best, own)
        now = np.maximum(total[:n], switched) + scores[at]
        total[:n] = now - now.max(axis=1, keepdims=True)
    last = total.argmax(axis=1).astype(number)
    for t in range(len(alive) - 1, -1, -1):
        at = heads[: alive[t]] + t
        path[at] = last[: alive[t]]
        last[: alive[t]] = origin[at, path[at]]
    return path


def _labelled_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel, with_spans: bool) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, "und"], dtype=object)
    for whole in batches:
        for begin in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(begin, ROWS_AT_ONCE)
            scores, firsts = word_scores(batch.column(1), model)
            path = best_paths(scores, firsts)
            n, k = len(batch), len(model.languages)
            row = np.repeat(np.arange(n), np.diff(firsts))
            words = np.bincount(row * k + path, minlength=n * k).reshape(n, k) if k else np.zeros((n, 1))
            letters = np.asarray(batch.column(2).fill_null(False)) & (words.sum(axis=1) > 0)
            main = np.where(letters, words.argmax(axis=1), k)
            share = np.where(letters, words.max(axis=1) / np.maximum(1, words.sum(axis=1)), 0.0)
            columns = [batch.column(0), pa.array(names[main], pa.string()), pa.array(share, pa.float64())]
            if with_spans:
                heads = np.flatnonzero(np.diff(path, prepend=255).astype(bool) | np.isin(np.arange(len(path)), firsts[:-1]))
                ends = np.append(heads[1:], len(path))
                offsets = np.searchsorted(heads, firsts).astype(np.int32)
                own = firsts[row[heads]] if len(heads) else heads
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[path[heads]], pa.string()), pa.array(heads - own), pa.array(ends - own)], names=["lang", "first_word", "end_word"]
                )
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), spans))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"][: len(columns)])


def identify_languages(documents: DataFrame, model: LanguageModel, with_spans: bool = True) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``documents``.

    ``spans`` lists runs of words of one language (word numbers, end exclusive);
    ``lang_pred`` has the most words and ``score`` is their share.  Texts that are null or
    have no letter are ``und`` with score 0, as is every text if nothing was learned.
    """
    model_of = shared(documents.sparkSession, model)
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    schema = "doc_id long, lang_pred string, score double"
    if not model.languages:
        spans = [F.array().cast("array<struct<lang: string, first_word: long, end_word: long>>").alias("spans")] if with_spans else []
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), *spans)
    if with_spans:
        schema += ", spans array<struct<lang: string, first_word: long, end_word: long>>"
    return rows.mapInArrow(lambda b: _labelled_batches(b, model_of(), with_spans), schema)
