"""Labelled documents for training, and the logistic curve that turns evidence into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import stage, work_dir

FOLDS = 5
TRAINING_ROWS = 20_000
"""Models are fitted on at most so many labelled documents, drawn by a hash of their id."""


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``(text, label)`` of at most ``rows`` documents outside the held-out fold; an id with both labels is left out.

    The drawn labels have a bounded size, so they are broadcast and no text is shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("top")).where("label = top")
    drawn = known.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    drawn = stage(drawn, work_dir(docs.sparkSession, "labelled"))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton's method, the constant last; a constant alone without both labels."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        p = probability(features, weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -500, 500)))
