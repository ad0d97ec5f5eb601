"""Text quality by positive-unlabelled learning.

Only trusted good texts and unlabelled ones are needed.  The classifier minimises the
non-negative unbiased risk: the share of positives among unlabelled texts (the class
prior) tells how much of their loss is due to hidden positives, and the remaining
negative part is kept from falling below zero, which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.tables import shared
from tripkit.llm.training import bounded_sample, fit_logistic, sigmoid
from tripkit.llm.words import hash_words, text_bytes

FEATURES = ("log_words", "word_length", "symbols", "bars", "digits", "capitals", "stops", "lines", "repeats", "distinct")

_CLASSES = np.zeros(256, dtype=np.int64)
for _number, _characters in enumerate((b"#*$%&<>{}~^\\!@=+_", b"|", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:?", b"\n"), start=1):
    _CLASSES[list(_characters)] = _number


def text_features(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; a text without words has zeros."""
    raw, rows = text_bytes(column)
    hashes, firsts = hash_words(column)
    n, words = len(column), np.diff(firsts)
    features = np.zeros((n, len(FEATURES)))
    full = words > 0
    if not full.any():
        return features
    codes = _CLASSES[raw]
    for number in range(1, 7):
        hits = np.concatenate(([0], np.cumsum(codes == number)))
        features[:, 1 + number] = np.diff(hits[rows])
    per_word = np.maximum(words, 1)
    features[:, 2:8] = np.log1p(10 * features[:, 2:8] / per_word[:, None])
    features[:, 0] = np.log1p(words)
    features[:, 1] = np.log1p(np.diff(rows) / per_word)
    same = np.concatenate((hashes[1:] == hashes[:-1], [False]))
    features[:, 8] = np.diff(np.concatenate(([0], np.cumsum(same)))[firsts]) / per_word
    features[:, 9] = [len(set(hashes[a:b].tolist())) for a, b in zip(firsts, firsts[1:])] / per_word ** 0.9
    features[~full] = 0
    return features


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(_expanded(features, self.centre, self.scale) @ self.weights)


def _expanded(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, how far each lies above and below the usual range, and 1."""
    z = np.clip((features - centre) / scale, -10, 10)
    return np.column_stack((z, np.maximum(z - 1, 0), np.maximum(-z - 1, 0), np.ones(len(z))))


def positive_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of positives among unlabelled rows, without any known negative.

    A model tells positives from unlabelled rows on half of both.  On the other half, the rows
    above a high score are nearly all positive, so the part of unlabelled rows above it, over
    that of positives, is about the share.  The limit with the lowest such ratio counts, less
    trusted the fewer positives it leaves.
    """
    centre, scale = np.median(positive, axis=0), positive.std(axis=0) + 0.05
    p, u = (_expanded(rows, centre, scale)[:, :-1] for rows in (positive, unlabelled))
    x, y = np.vstack((p[::2], u[::2])), np.repeat([1.0, 0.0], [len(p[::2]), len(u[::2])])
    weights = fit_logistic(x, y)
    on_p, on_u = (np.sort(rows[1::2] @ weights[:-1]) for rows in (p, u))
    if not len(on_p) or not len(on_u):
        return 0.5
    above_p = 1 - np.arange(len(on_p)) / len(on_p)
    above_u = 1 - np.searchsorted(on_u, on_p) / len(on_u)
    doubt = np.sqrt(np.log(40) / 2) * (len(on_p) ** -0.5 + len(on_u) ** -0.5)
    best = np.argmin((above_u + doubt) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 2000, rate: float = 0.02, ridge: float = 1e-4
) -> QualityModel:
    """Minimise prior * loss(positives) + max(0, loss(unlabelled as negative) - prior *
    loss(positives as negative)) with Adam steps.  When the second part is negative, the step
    reverses it instead."""
    centre, scale = np.median(positive, axis=0), positive.std(axis=0) + 0.05
    p, u = _expanded(positive, centre, scale), _expanded(unlabelled, centre, scale)
    weights, mean, square = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, rounds + 1):
        on_p, on_u = p @ weights, u @ weights
        negative = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        slope = (sigmoid(on_u) @ u) / len(u) - prior * (sigmoid(on_p) @ p) / len(p)
        slope = slope - prior * (sigmoid(-on_p) @ p) / len(p) if negative >= 0 else -slope
        slope += ridge * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, scale, weights)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            found = text_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([lists], names=["features"])


def _gathered(rows: DataFrame) -> np.ndarray:
    found = rows.select("text").mapInArrow(_featured, "features array<double>").toPandas()["features"]
    return np.stack(found.to_list()) if len(found) else np.zeros((0, len(FEATURES)))


def learn_quality(positive: DataFrame, unlabelled: DataFrame, prior: float | None = None, fit_rows: int = 20_000) -> QualityModel | None:
    """Learn from ``doc_id, text`` rows; at most about ``fit_rows`` of each kind are used, of
    which only a few numbers each reach the driver.  ``prior`` is the share of good texts among
    the unlabelled ones, estimated from both if not given.  None without positives."""
    good, mixed = (_gathered(bounded_sample(rows.select("doc_id", "text"), fit_rows, "quality")) for rows in (positive, unlabelled))
    if not len(good) or not len(mixed):
        return None
    return fit_positive_unlabelled(good, mixed, positive_share(good, mixed) if prior is None else prior)


def text_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for every row; ``score`` (0 to 1) is the likelihood of a good text.
    Null and empty texts are scored as texts without words.  Without a model all get 0.5."""
    model_of = shared(documents.sparkSession, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model_of()
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                found = text_features(batch.column(1))
                score = fitted.score(found) if fitted else np.full(len(batch), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")
