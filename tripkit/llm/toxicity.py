"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding undoes common disguises: accents and letters of other scripts that look Latin,
and digits or signs used as letters.  Entries are words or word beginnings with weights
learned from labelled documents.  A match inside an exception phrase doesn't count.  The
sum of weights, as it is and by length, gives the score through a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import shared
from tripkit.llm.training import bounded_sample, fit_logistic, sigmoid

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("авеікмнорстухѕјԁӏαεικνορτυχβη", "abeikmhopctyxsjdlaeikvoptuxbn"))
#: Digits and signs written for letters.  Since 1 stands for i and l, these two fold to i.
SUBSTITUTES = dict(zip("0134578@$l", "oieastbasi"))
#: Harmless phrases around words that insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "pond scum", "clown fish", "idiot proof")
STEMS = range(4, 9)


def _fold_table() -> dict[int, str]:
    table = {}
    for code in [*range(0x250), *range(0x300, 0x530), *range(0x2000, 0x2070), *range(0x3000, 0x3004), *range(0xFF00, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(code).lower())[:1]
        base = LOOKALIKES.get(base, base)
        base = SUBSTITUTES.get(base, base)
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):
            table[code] = ""
        else:
            table[code] = base if base.isalpha() else " "
    return table


_FOLD = _fold_table()


def fold(text: str) -> str:
    """Words in plain letters, with a space before each."""
    return f" {text.translate(_FOLD)} "


@dataclass
class ToxicityModel:
    """Entries (folded, starting with a space) with weights, and the curve's weights."""

    entries: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, ...]


def matcher(entries: dict[str, float], exceptions: tuple[str, ...]) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for entry, weight in entries.items():
        automaton.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        automaton.add_word(fold(phrase), (len(fold(phrase)), None))
    automaton.make_automaton()
    return automaton if len(automaton) else None


def weigh(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Sum of weights of matched words (the heaviest entry of each)."""
    if automaton is None:
        return 0.0
    words: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(text):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            words[start] = max(weight, words.get(start, 0.0))
    for start, end in excused:
        for at in [w for w in words if start <= w < end]:
            del words[at]
    return sum(words.values())


def _features(total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack((np.log1p(total), np.log1p(100 * total / np.maximum(n_words, 20))))


def _stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of documents with each word or word beginning, as counted by one task."""
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            words = set(fold(text).split())
            found.update({f" {w[:n]}" for w in words for n in STEMS if len(w) >= n} | {f" {w} " for w in words if len(w) > 2})
    yield pd.DataFrame({"entry": pd.Series(list(found), dtype=object), "n": pd.Series(list(found.values()), dtype="int64")})


def _hits(batches: Iterator[pd.DataFrame], entries: list[str]) -> Iterator[pd.DataFrame]:
    automaton = matcher({e: 1.0 for e in entries}, ())
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            folded = fold(text)
            found.update({folded[end - length + 1 : end + 1] for end, (length, _) in automaton.iter(folded)})
    yield pd.DataFrame({"entry": pd.Series(list(found), dtype=object), "n": pd.Series(list(found.values()), dtype="int64")})


def _weighed(batches: Iterator[pd.DataFrame], entries: dict[str, float], exceptions: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    automaton = matcher(entries, exceptions)
    for batch in batches:
        folded = [fold(t) for t in batch["text"]]
        weighed = [weigh(t, automaton) for t in folded]
        yield batch.drop(columns="text").assign(
            total=np.array(weighed, dtype="float64"), n_words=[t.count(" ") for t in folded]
        )


def learn_toxicity(labelled: DataFrame, fit_rows: int = 30_000, entries: int = 5_000, least_odds: float = 20.0) -> ToxicityModel:
    """Learn a model from ``doc_id, text, label``.

    At most about ``fit_rows`` rows are used.  The lexicon has up to ``entries`` words or
    word beginnings that occur in three or more toxic documents (one in 200 of many) and at
    ``least_odds`` times the rate of other documents.  Without toxic rows the lexicon is
    empty and every text scores near 0.
    """
    rows = bounded_sample(labelled, fit_rows, "labelled")
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    schema = "entry string, n long"
    common = rows.where("label = 1").select("text").mapInPandas(_stems, schema).groupBy("entry").agg(F.sum("n").alias("n"))
    common = common.where(F.col("n") >= max(3, toxic // 200)).orderBy(F.desc("n"), "entry").limit(20 * entries)
    candidates = {r["entry"]: r["n"] for r in common.collect()}
    weights: dict[str, float] = {}
    if candidates:
        names = list(candidates)
        counted = rows.where("label = 0").select("text").mapInPandas(lambda b: _hits(b, names), schema)
        elsewhere = {r["entry"]: r["n"] for r in counted.groupBy("entry").agg(F.sum("n").alias("n")).collect()}
        for entry, k in candidates.items():
            odds = (k + 0.5) / (toxic + 1) / ((elsewhere.get(entry, 0) + 0.5) / (clean + 1))
            if odds >= least_odds:
                weights[entry] = math.log(odds)
        weights = dict(sorted(weights.items(), key=lambda e: (-candidates[e[0]] * e[1], e[0]))[:entries])
    seen = rows.select("label", "text").mapInPandas(
        lambda b: _weighed(b, weights, EXCEPTIONS), "label int, total double, n_words long"
    ).toPandas()
    curve = fit_logistic(_features(seen["total"].to_numpy(), seen["n_words"].to_numpy()), seen["label"].to_numpy())
    return ToxicityModel(weights, EXCEPTIONS, tuple(map(float, curve)))


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A function of a text column: the likelihood (0 to 1) of the toxic label.  Null and
    empty texts have no matches and get the score of such texts."""
    model_of = shared(spark, model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = model_of()
        for part in _weighed((pd.DataFrame({"text": texts}) for texts in batches), m.entries, m.exceptions):
            yield pd.Series(sigmoid(_features(part["total"].to_numpy(), part["n_words"].to_numpy()) @ np.array(m.curve[:-1]) + m.curve[-1]))

    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")))
