"""Follow-the-regularised-leader for sparse logistic regression, and its training sample.

The proximal per-coordinate update of McMahan et al. (2013) with elastic-net
penalties: the L1 part leaves most weights exactly zero.  With one output the
link is the logistic function, with several the softmax.  Fitting is
sequential, so it runs over a bounded sample of labelled rows; scoring is a
sum of weights and runs wherever the rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PARTS = 1 << 20


def bounded_sample(rows: DataFrame, key: Column, about: int) -> DataFrame:
    """About ``about`` rows, or all where there are fewer; a row's hash decides, so reruns agree."""
    found = rows.count()
    if found <= about:
        return rows
    part = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(SAMPLE_PARTS))
    return rows.where(part < int(SAMPLE_PARTS * about / found))


def sample_of_each(rows: DataFrame, key: Column, label: str, about: int, least: int) -> DataFrame:
    """About ``about`` rows, and of each label at least about ``least``, or all where there are fewer.

    A row's hash decides, as in ``bounded_sample``.  Labels are not null.
    """
    counts = rows.groupBy(label).count().toPandas()
    found = int(counts["count"].sum())
    if found <= about:
        return rows
    shares = rows.sparkSession.createDataFrame(
        [(name, max(about / found, least / n) if n > least else 1.0)
         for name, n in counts.itertuples(index=False, name=None)], f"{label} string, _share double")
    part = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(SAMPLE_PARTS))
    return rows.join(F.broadcast(shares), label).where(part < F.col("_share") * SAMPLE_PARTS).drop("_share")


def _squash(raw: np.ndarray) -> np.ndarray:
    if len(raw) == 1:
        return 1 / (1 + np.exp(-np.clip(raw, -35, 35)))
    grown = np.exp(raw - raw.max())
    return grown / grown.sum()


def fit(rows: Sequence[tuple[np.ndarray, np.ndarray, int]], features: int, classes: int,
        alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02,
        epochs: int = 4, seed: int = 7) -> np.ndarray:
    """Weights (features + 1, outputs) from rows (indices, values, class); the last row is the bias.

    Two classes have one output: the logit of class 1.  No rows: all weights are zero.
    """
    outputs = 1 if classes == 2 else classes
    z = np.zeros((features + 1, outputs))
    n = np.zeros((features + 1, outputs))

    def weights(at):
        zi, ni = z[at], n[at]
        free = np.abs(zi) > l1
        return np.where(free, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            indices, values, label = rows[i]
            at = np.append(indices, features)
            x = np.append(values, 1.0)
            w = weights(at)
            wrong = _squash(x @ w)
            if outputs == 1:
                wrong = wrong - label
            else:
                wrong[label] -= 1
            slope = np.outer(x, wrong)
            squares = slope ** 2
            z[at] += slope - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    return weights(slice(None))


def temperature(raw: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of raw outputs (rows, classes) that makes held-back labels likeliest."""
    if not len(labels):
        return 1.0

    def loss(t):
        scaled = raw / t
        top = scaled.max(1, keepdims=True)
        total = np.log(np.exp(scaled - top).sum(1)) + top[:, 0]
        return (total - scaled[np.arange(len(labels)), labels]).mean()

    return float(min(np.geomspace(0.1, 10, 61), key=loss))
