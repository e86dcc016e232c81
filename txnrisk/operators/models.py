"""Classifiers on the preprocessed feature table: logistic regression and random forest.

The random forest (see ``forest``) draws floor(sqrt(d)) candidate features per split.
Logistic regression minimises C * sum(w * logloss) + 0.5 * |beta|^2 with an
unpenalised intercept; it is solved exactly by Newton's method, each step one
distributed pass that reduces gradient and Hessian per task (a (d+1)^2
matrix), so the optimum is reached in a few passes instead of hundreds of
first-order iterations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import uniform
from txnrisk.operators import forest, sampling
from txnrisk.operators.rows import matrix
from txnrisk.session import REUSE

# Rows, about, whose optimum the logistic regression starts from. The result is the optimum of all rows.
START_ROWS = 1 << 16


def with_balanced_weight(df: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Attach ``_w`` = n / (classes x rows in class); the weight table has one row per class."""
    w = sampling.balanced_weights(df, label).select(label, F.col("weight").alias("_w"))
    return df.join(F.broadcast(w), label)


class LinearModel:
    """Fitted logistic regression: coefficients in feature order and an intercept."""

    def __init__(self, coefficients, intercept: float, iterations: int = 0):
        self.coefficients = [float(c) for c in coefficients]
        self.intercept = float(intercept)
        self.iterations = iterations

    def probability(self, features: str = "features"):
        return linear_probability(self.coefficients, self.intercept, features)

    def scorer(self) -> "LinearScorer":
        return LinearScorer(self)

    def save(self, spark, path: str) -> None:
        rows = [(i, c) for i, c in enumerate(self.coefficients)] + [(-1, self.intercept)]
        spark.createDataFrame(rows, "position INT, value DOUBLE").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "LinearModel":
        rows = sorted((r["position"], r["value"]) for r in spark.read.parquet(path).collect())
        return cls([v for p, v in rows if p >= 0], [v for p, v in rows if p < 0][0])


class LinearScorer:
    """Explainer scorer of a linear model: a Spark expression, plus a NumPy path for Arrow batches."""

    def __init__(self, model: LinearModel):
        self.model = model

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumn("fraud_probability", self.model.probability())

    def numpy(self, x: np.ndarray) -> np.ndarray:
        z = x @ np.asarray(self.model.coefficients) + self.model.intercept
        return 1.0 / (1.0 + np.exp(-z))


def _log_likelihood(x: np.ndarray, y: np.ndarray, w: np.ndarray, beta: np.ndarray) -> tuple:
    """Weighted loss, gradient and Hessian of some rows at ``beta``, whose last entry is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    z = x @ beta
    p = 1.0 / (1.0 + np.exp(-z))
    return float((w * (np.logaddexp(0.0, z) - y * z)).sum()), x.T @ (w * (p - y)), x.T @ (x * (w * p * (1 - p))[:, None])


def _columns(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return matrix(rows.column("x")), rows.column("y").to_numpy(), rows.column("w").to_numpy()


def _newton_pass(data: DataFrame, beta: np.ndarray) -> tuple:
    """One distributed pass: weighted loss, gradient and Hessian of the log-likelihood at ``beta``.

    Each task reduces its Arrow batches to one row of sums. The executors add
    these rows up place by place, so the driver receives one matrix.
    """
    d = len(beta)

    def part(batches):
        sums = np.zeros(1 + d + d * d)
        for rows in batches:
            if len(rows):
                loss, g, h = _log_likelihood(*_columns(rows), beta)
                sums += np.concatenate([[loss], g, h.ravel()])
        yield pa.record_batch({"sums": pa.array([sums], pa.list_(pa.float64()))})

    parts = data.mapInArrow(part, "sums ARRAY<DOUBLE>").select(F.posexplode("sums"))
    sums = np.array([r[1] for r in sorted(parts.groupBy("pos").agg(F.sum("col")).collect())])
    return float(sums[0]), sums[1:d + 1], sums[d + 1:].reshape(d, d)


def _minimise(sums: Callable[[np.ndarray], tuple], beta: np.ndarray, c: float, max_iter: int, tol: float) -> tuple[np.ndarray, int]:
    """Newton's method with step halving from ``beta``; ``sums`` gives loss, gradient and Hessian of the rows."""
    reg = np.eye(len(beta))
    reg[-1, -1] = 0.0

    def objective(loss, bt):
        return c * loss + 0.5 * float(bt[:-1] @ bt[:-1])

    loss, g, h = sums(beta)
    obj = objective(loss, beta)
    it = 0
    for it in range(1, max_iter + 1):
        step = np.linalg.solve(c * h + reg, c * g + reg @ beta)
        t = 1.0
        while True:
            cand = beta - t * step
            c_loss, c_g, c_h = sums(cand)
            c_obj = objective(c_loss, cand)
            if c_obj <= obj + 1e-12 * abs(obj) or t < 1e-8:
                break
            t *= 0.5
        beta, g, h = cand, c_g, c_h
        done = abs(obj - c_obj) <= tol * max(1.0, abs(obj)) and np.max(np.abs(t * step)) <= 1e-10
        obj = c_obj
        if done:
            break
    return beta, it


def _start(data: DataFrame, n: int, width: int, c: float) -> np.ndarray:
    """Where the search begins: the optimum of some rows, which is near that of all; zeros for a table of that size."""
    zeros = np.zeros(width + 1)
    if n <= START_ROWS:
        return zeros
    x, y, w = _columns(data.where(uniform(C.SEED, "logistic_start", F.xxhash64("x", "y")) < START_ROWS / n).toArrow().combine_chunks())
    if len(np.unique(y)) < 2:
        return zeros
    try:
        beta, _ = _minimise(lambda b: _log_likelihood(x, y, w, b), zeros, c * n / len(y), 100, 1e-9)
    except np.linalg.LinAlgError:
        return zeros
    return beta if np.isfinite(beta).all() else zeros


def fit_logistic(train: DataFrame, C_: float = 1.0, max_iter: int = 1000, tol: float = 1e-12,
                 class_weight: str | None = "balanced", label: str = C.LABEL) -> LinearModel:
    """Minimise C * sum(w * logloss) + 0.5 * |beta|^2 (intercept unpenalised) by Newton's method.

    The objective is strictly convex, so the optimum is unique; Newton steps
    with step halving converge in a handful of passes over the rows.
    """
    from txnrisk.session import ship_package

    ship_package(train.sparkSession)
    data = with_balanced_weight(train, label) if class_weight == "balanced" else train.withColumn("_w", F.lit(1.0))
    data = data.select(F.col("features").alias("x"), F.col(label).cast("double").alias("y"), F.col("_w").cast("double").alias("w")).persist(REUSE)
    start = _start(data, data.count(), len(data.first()["x"]), C_)
    beta, it = _minimise(lambda b: _newton_pass(data, b), start, C_, max_iter, tol)
    data.unpersist()
    return LinearModel(beta[:-1], beta[-1], it)


def fit_forest(train: DataFrame, n_trees: int = 100, max_depth: int = 10, seed: int = C.SEED,
               class_weight: str | None = "balanced", max_bins: int = 256) -> forest.ForestModel:
    """Gini random forest on bootstrap samples with floor(sqrt(d)) candidate features per split."""
    weights = {}
    if class_weight == "balanced":
        weights = {r[C.LABEL]: r["weight"] for r in sampling.balanced_weights(train, C.LABEL).collect()}
    return forest.fit(train, (weights.get(0, 1.0), weights.get(1, 1.0)), n_trees, max_depth, seed, max_bins, label=C.LABEL)


def fraud_probability(model, df: DataFrame, keep=(C.ID,), features: str = "features", cut: float = 0.5) -> DataFrame:
    """``keep`` plus the model's fraud probability and a 0/1 prediction at probability >= cut."""
    if isinstance(model, LinearModel):
        p = model.probability(features)
        return df.select(*keep, p.alias("fraud_probability"), (p >= F.lit(cut)).cast("int").alias("prediction"))
    scored = df.withColumn("_p", model.probability(df.sparkSession, features))
    return scored.select(*keep, F.col("_p").alias("fraud_probability"), (F.col("_p") >= F.lit(cut)).cast("int").alias("prediction"))


def logistic_coefficients(model: LinearModel, names: list[str]) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` rows plus ``('intercept', b)``."""
    return list(zip(names, model.coefficients)) + [("intercept", model.intercept)]


def linear_probability(coefs: dict, intercept: float, features: str = "features"):
    """sigmoid(intercept + sum coefficient * feature) as a JVM expression over the features array."""
    w = F.array(*[F.lit(float(c)) for c in coefs])
    dot = F.aggregate(F.zip_with(F.col(features), w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(float(intercept)) + dot)))
