"""Choosing labelled documents to learn from, and fitting small models on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, out: int) -> Column:
    """Whether a document is held out of learning: the CRC-32 of its id's text falls in
    fold ``out``. Rows without an id are held out too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == out, F.lit(True))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Distinct (text, label) of at most ``most`` labelled documents, picked by a hash of their ids.

    ``labels`` must hold only rows that may be learned from. The picked ids are
    at most ``most``, so they are sent to every task instead of moving texts.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return (documents.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(picked), "doc_id").select("text", "label").distinct())


def adam(parameters: list[np.ndarray], gradient, rounds: int, rate: float = 0.02) -> None:
    """Improve ``parameters`` in place by their gradients, with Adam's step sizes."""
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    for t in range(1, rounds + 1):
        for p, g, m, v in zip(parameters, gradient(*parameters), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))
