"""What the trained text scorers share: a bounded labelled sample and calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 4_000
SAMPLE_CHARS = 8_000


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS, most_chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """Texts and labels (0 or 1) to fit a scorer on, at most ``per_class`` of each label.

    The documents are chosen by a hash of their ids; those longer than
    ``most_chars`` are left out, so the sample has a fixed bound however large
    the corpus. Null labels and null texts are left out. Ordered, so that
    equal input gives an equal model.
    """
    draw = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label IN (0, 1) AND doc_id IS NOT NULL").distinct()
    chosen = known.withColumn("_n", F.row_number().over(draw)).filter(F.col("_n") <= per_class).drop("_n")
    texts = docs.select("doc_id", "text").filter(F.length("text") <= most_chars)
    sample = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return sample.sort_values(["doc_id", "label", "text"], ignore_index=True)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> list[float]:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (labels - p) - penalty * w)
    return w.tolist()


def logistic(weights: list[float], *features: Column) -> Column:
    """The calibrated score, between 0 and 1, for weights of ``fit_logistic``."""
    total = F.lit(weights[-1])
    for w, f in zip(weights, features):
        total = total + F.lit(w) * f
    return 1 / (1 + F.exp(-total))
