"""Bounded training samples and a small logistic model, shared by the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.tables import stored


def bounded_sample(rows: DataFrame, bound: int, label: str) -> DataFrame:
    """About ``bound`` of ``rows`` (all, if there are fewer), chosen by a hash of
    ``doc_id``, so that reruns choose the same."""
    n = rows.select("doc_id").count()
    share = min(1.0, bound / max(1, n))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30))
    return stored(rows if share == 1 else rows.where(chosen), label)


def with_label(documents: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, text, label`` of labelled documents; an id labelled both ways counts as 1."""
    known = labels.where(F.col(column).isNotNull()).groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(column).cast("int").alias("label"))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(known, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack((x, np.ones(len(x))))
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) / max(1, len(x)) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / max(1, len(x)) + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights
