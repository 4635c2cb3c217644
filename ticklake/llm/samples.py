"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.text import text_bytes

SAMPLE_TEXT_BYTES = 100_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text. Null ids have none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training: Column, per_class: int) -> list[tuple[int, bytes, int]]:
    """``(doc_id, text, label)`` of up to ``per_class`` documents of each class, in a fixed order.

    Picks by a hash of the id among labels where ``training`` holds, so the choice does not
    depend on partitioning. A document with both labels counts as 1. Texts above
    ``SAMPLE_TEXT_BYTES`` are left out of the sample, which bounds what reaches the driver.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & training)
    known = known.groupBy("doc_id").agg(F.max(label).alias("_label"))
    order = F.xxhash64("doc_id")
    chosen = known.where("_label = 1").orderBy(order).limit(per_class).union(known.where("_label = 0").orderBy(order).limit(per_class))
    rows = documents.join(F.broadcast(chosen), "doc_id").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    return sorted((r[0], bytes(r[1]), r[2]) for r in rows.select("doc_id", text_bytes(), "_label").collect())


def fit_logistic(x: list[float], y: list[int], weights: list[float]) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression on one value, by Newton's method."""
    x, y, weights = np.asarray(x, float), np.asarray(y, float), np.asarray(weights, float)
    if len(set(y.tolist())) < 2:
        rate = (float((y * weights).sum()) + 1) / (float(weights.sum()) + 2)
        return 0.0, float(np.log(rate / (1 - rate)))
    features, beta = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ features, -30, 30)))
        curve = (features * (weights * p * (1 - p))) @ features.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, features @ (weights * (y - p)) - 1e-3 * beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_rising(x: list[float], y: list[int], weights: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Knots of a rising curve from a value to the probability of label 1 (isotonic regression).

    Neighbouring values pool until their label shares rise; each pool counts one more text of
    each class in proportion, so no score is exactly 0 or 1.
    """
    pools: list[list[float]] = []  # weight of label 1, weight, sum of values, count
    order = np.argsort(x, kind="stable")
    for value, label, weight in zip(np.asarray(x)[order], np.asarray(y)[order], np.asarray(weights)[order]):
        pools.append([label * weight, weight, value, 1])
        while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1] or pools[-2][2] / pools[-2][3] == pools[-1][2] / pools[-1][3]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    share = sum(p[0] for p in pools) / sum(p[1] for p in pools)
    prior = min(p[1] / p[3] for p in pools)
    return np.array([p[2] / p[3] for p in pools]), np.array([(p[0] + share * prior) / (p[1] + prior) for p in pools])
