"""Yes-or-no predictions: a logistic model fitted by likelihood, and how well its predictions rank."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.operators.ordering import dense_number


class NoMaximum(RuntimeError):
    """The likelihood has no greatest value, so no model follows from the rows."""


def fit_logistic(rows: DataFrame, features: list[str], label: str, steps: int = 30) -> list[float]:
    """The constant and the coefficient of each feature that make the labels (0 or 1) most likely, without a penalty.

    Newton's method: every step adds up a gradient and a curvature over all rows, which is one
    pass and a few numbers for the driver.  Stops with ``NoMaximum`` if there are no rows, if all
    labels are equal, or if a combination of features tells them apart without error.
    """
    spread = rows.agg(F.count("*"), F.avg(label), *(f(c) for c in features for f in (F.avg, F.stddev_pop))).first()
    if not spread[0] or spread[1] in (0.0, 1.0):
        raise NoMaximum("the labels of the rows are all equal")
    means, sizes = np.array(spread[2::2]), np.array([s or 1.0 for s in spread[3::2]])
    x = [F.lit(1.0), *((F.col(c) - float(m)) / float(s) for c, m, s in zip(features, means, sizes))]
    scaled = rows.select(F.col(label).cast("double").alias("y"), *(c.alias(f"x{i}") for i, c in enumerate(x))).persist()
    n = len(x)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    weights = np.zeros(n)
    try:
        for _ in range(steps):
            p = probability(weights.tolist(), [f"x{i}" for i in range(1, n)])
            sums = scaled.withColumn("p", p).agg(
                *(F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")) for i in range(n)),
                *(F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs),
            ).first()
            curvature = np.zeros((n, n))
            for (i, j), value in zip(pairs, sums[n:]):
                curvature[i, j] = curvature[j, i] = value
            step = np.linalg.lstsq(curvature, np.array(sums[:n]), rcond=None)[0]
            weights = weights + step
            if np.abs(step).max() < 1e-9:
                slopes = weights[1:] / sizes
                return [float(weights[0] - slopes @ means), *map(float, slopes)]
    finally:
        scaled.unpersist()
    raise NoMaximum("the features tell the labels apart without error")


def probability(model: list[float], features: list[str]) -> Column:
    """The probability of label 1 by a model of ``fit_logistic``."""
    odds = F.lit(model[0])
    for weight, feature in zip(model[1:], features):
        odds = odds + F.lit(weight) * F.col(feature)
    return 1 / (1 + F.exp(-odds))


def ranking_quality(rows: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """``group, auc``: how often a row labelled 1 scores above one labelled 0, ties counting half.

    NULL for groups with one kind of label only.  Scores are ranked over all tasks.
    """
    placed = dense_number(rows.select(group, score, label), [score], "place", [group])
    ties = placed.groupBy(group, score).agg(F.avg("place").alias("rank"), F.sum(label).alias("ones"), F.count("*").alias("n"))
    ones, n = F.sum("ones"), F.sum("n")
    return ties.groupBy(group).agg(F.try_divide(F.sum(F.col("rank") * F.col("ones")) - ones * (ones + 1) / 2, ones * (n - ones)).alias("auc"))
