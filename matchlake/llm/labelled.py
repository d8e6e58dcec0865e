"""Labelled documents and the calibration of scores on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import materialise, sent_if_small


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text; a NULL id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """doc_id, text and label (0 or 1) of the documents that `labels` marks.

    An id that is marked twice counts as 1 if any mark does.  With `most`, only
    that many marks are used, chosen by a hash of their ids.  Texts are shuffled
    only if there are too many marks to send them to all tasks.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    if most is not None:
        marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(sent_if_small(materialise(marks, "marks")), "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the constant last) of a logistic regression, found by Newton's method.

    Without rows, or with one class only, the constant alone tells the smoothed
    share of label 1.
    """
    x = np.c_[features, np.ones(len(features))]
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.r_[np.zeros(x.shape[1] - 1), np.log(share / (1 - share))]
    if len(np.unique(labels)) < 2:
        return weights
    penalty = np.diag(np.r_[np.full(x.shape[1] - 1, ridge), 1e-6])
    for _ in range(50):
        p = logistic(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
