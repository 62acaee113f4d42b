"""Labelled training texts and the calibration that classifiers share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def training_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> pa.Table:
    """Up to ``per_class`` whole texts of each class (0 and 1), as columns ``text`` and ``label``.

    The choice follows a hash of the id, so it is the same on every run. Only
    this bounded sample reaches the driver.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(usable)
    chosen = [
        rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    picked = F.broadcast(chosen[0].union(chosen[1]))
    return documents.select("doc_id", "text").join(picked, "doc_id").orderBy("doc_id").select("text", "label").toArrow()


def fit_logistic(features: np.ndarray, label: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model, the intercept last, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = probability(features, weights)
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (label - p) - penalty * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -500, 500)))
