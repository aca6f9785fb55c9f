"""Multiclass logistic regression on few features, fitted to its optimum by Newton steps.

Rows with equal features are folded into one weighted cell before the fit, and what the
labels add to the objective is a sum per class that is taken once.  A Newton pass then
reads only the cells, so its cost depends on how many different feature rows exist, not
on the number of training rows.  Every pass sums gradient and Hessian inside the tasks,
and Spark adds them up by class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdesk.plans.parallelism import spread

MAX_STEPS = 200
# Largest entry of the gradient of the mean objective, features scaled to unit variance, at which the fit ends.
GRADIENT_TOLERANCE = 1e-9
SUMS = "class int, sums array<double>"


@dataclass
class SoftmaxModel:
    """Classes in ascending order, with one row of feature weights and an intercept for each."""

    classes: list
    weights: np.ndarray
    intercepts: np.ndarray
    n_rows: int
    steps: int


def _cell_sums(theta: np.ndarray, mean: np.ndarray, scale: np.ndarray):
    """A task's part of the log-normaliser, its gradient and its Hessian, one row per class."""
    k, d = theta.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, gradient, hessian = 0.0, np.zeros((k, d)), np.zeros((k, d, k, d))
        for batch in batches:
            cells = batch.to_numpy(float)
            weight = cells[:, -1]
            x = np.column_stack([(cells[:, :-1] - mean) / scale, np.ones(len(cells))])
            logits = x @ theta.T
            top = logits.max(axis=1)
            chance = np.exp(logits - top[:, None])
            total = chance.sum(axis=1)
            chance /= total[:, None]
            loss += weight @ (top + np.log(total))
            gradient += (chance * weight[:, None]).T @ x
            for a in range(d):
                for b in range(a, d):
                    v = weight * x[:, a] * x[:, b]
                    block = np.diag(v @ chance) - (chance * v[:, None]).T @ chance
                    hessian[:, a, :, b] += block
                    if a != b:
                        hessian[:, b, :, a] += block
        for c in range(k):
            sums = np.concatenate([[loss if c == 0 else 0.0], gradient[c], hessian[c].ravel()])
            yield pd.DataFrame({"class": [c], "sums": [sums]})

    return add_up


def _add_tasks(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"class": parts["class"].iloc[:1], "sums": [np.sum(parts["sums"].to_list(), axis=0)]})


def fit_softmax(rows: DataFrame, label: str, features: list[str]) -> SoftmaxModel:
    """Minimise the mean log-loss plus ``|w|^2 / (2n)`` over ``rows``; intercepts are not penalised.

    ``rows`` must have no missing value.  The driver holds one Hessian, of (classes * (features + 1))
    squared entries.  Raises ``ValueError`` without rows, and ``RuntimeError`` if the gradient
    is not close to zero after ``MAX_STEPS`` passes.
    """
    per_class = rows.groupBy(label).agg(F.count(F.lit(1)), *[F.sum(F.col(f).cast("double")) for f in features]).orderBy(label).collect()
    if not per_class:
        raise ValueError("no training rows")
    classes = [r[0] for r in per_class]
    counts = np.array([r[1] for r in per_class], float)
    totals = np.array([r[2:] for r in per_class], float)
    n = counts.sum()
    mean = totals.sum(axis=0) / n
    cells = spread(
        rows.groupBy(*[F.col(f).cast("double").alias(f) for f in features]).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spreads = cells.agg(*[F.sum(F.col("_weight") * (F.col(f) - float(m)) ** 2) for f, m in zip(features, mean)]).first()
        scale = np.sqrt(np.array(spreads, float) / n)
        scale[scale == 0.0] = 1.0
        observed = np.column_stack([(totals - counts[:, None] * mean) / scale, counts])
        penalty = np.append(scale**-2.0, 0.0)
        k, d = observed.shape
        # Adding one vector to the weights of all classes changes no probability.  This term fixes that freedom.
        level = np.einsum("kl,ab->kalb", np.ones((k, k)), np.eye(d)).reshape(k * d, k * d) * (n / k**2)
        theta = np.zeros((k, d))
        theta[:, -1] = np.log(counts / n) - np.log(counts / n).mean()
        best, base, step = np.inf, theta, np.zeros_like(theta)
        for passes in range(1, MAX_STEPS + 1):
            parts = cells.mapInPandas(_cell_sums(theta, mean, scale), SUMS).groupBy("class").applyInPandas(_add_tasks, SUMS)
            sums = np.stack(parts.toPandas().sort_values("class")["sums"].to_list())
            value = (sums[:, 0].sum() - (theta * observed).sum() + 0.5 * (penalty * theta**2).sum()) / n
            gradient = sums[:, 1 : d + 1] - observed + penalty * theta
            if np.abs(gradient).max() / n <= GRADIENT_TOLERANCE:
                weights = theta[:, :-1] / scale
                return SoftmaxModel(classes, weights, theta[:, -1] - weights @ mean, int(n), passes)
            if value > best + 1e-12 * abs(best):
                step = step / 4
            else:
                hessian = sums[:, d + 1 :].reshape(k * d, k * d) + np.diag(np.tile(penalty, k)) + level
                best, base, step = value, theta, np.linalg.solve(hessian, gradient.ravel()).reshape(k, d)
            theta = base - step
    finally:
        cells.unpersist()
    raise RuntimeError(f"no optimum after {MAX_STEPS} passes")


def predict_softmax(model: SoftmaxModel, features: list[str]):
    """The likeliest class as a double column; of equally likely ones, the first."""
    weights, intercepts, classes = model.weights, model.intercepts, np.array(model.classes, float)

    @F.pandas_udf("double")
    def likeliest(*columns: pd.Series) -> pd.Series:
        return pd.Series(classes[(np.column_stack(columns) @ weights.T + intercepts).argmax(axis=1)])

    return likeliest(*[F.col(f).cast("double") for f in features])
