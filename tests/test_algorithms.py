"""Distributed algorithms against plain brute-force versions on small inputs built here."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import models, neighbours, ranking, sampling


def _points(n=600, dim=4, seed=0, dup=60):
    rng = np.random.default_rng(seed)
    X = np.round(rng.lognormal(2, 1.5, size=(n, dim)), 2)
    X[:dup] = X[0]  # a hot spot of identical rows, to exercise distance ties
    ids = np.arange(n, dtype=np.int64) * 3 + 1
    return ids, X


def test_knn_compares_few_rows_of_a_large_table(spark):
    """Made-up points in clusters: rings and planes leave out nearly all pairs."""
    rng = np.random.default_rng(12)
    points = rng.normal(size=(40, 4))[rng.integers(40, size=30_000)] * 50 + rng.normal(size=(30_000, 4))
    df = spark.createDataFrame(list(enumerate(points.tolist())), "txn_id LONG, features ARRAY<DOUBLE>")
    compared = spark.sparkContext.accumulator(0)
    assert neighbours.knn(df, df, 5, exclude_self=True, compared=compared).count() == 5 * len(points)
    assert 0 < compared.value < 0.1 * len(points) ** 2


def test_work_for_one_row_hardly_grows_with_the_table():
    """Made-up balances that rise and fall together: eight times the rows, about as many comparisons for each."""
    rng = np.random.default_rng(3)
    old, amount = rng.lognormal(11, 1.5, size=(2, 32_000))
    X = np.column_stack([rng.integers(1, 700, 32_000), amount, old, old + amount, rng.integers(0, 2, (32_000, 8))]).astype(float)
    ids, work = np.arange(len(X)), []
    for n in (4_000, 32_000):
        order, counts, near, distance, compared = neighbours._nearest(ids[:n], X[:n], np.full(n, np.inf), ids[:n], X[:n], 5, True)
        work.append(compared / n)
        want = neighbours.pairwise_brute_force(*(pd.DataFrame({"id": ids[:m], "x": list(X[:m])}) for m in (300, n)), 5, True)
        assert (counts == 5).all()
        assert (near.reshape(-1, 5)[np.argsort(order)][:300].ravel() == want.neighbour_id).all()
    assert work[1] < 2 * work[0]


@pytest.mark.parametrize("exclude_self", [False, True])
@pytest.mark.parametrize("broadcast_rows,block_rows", [(10_000, 4096), (10, 64)])
def test_knn_matches_brute_force(spark, exclude_self, broadcast_rows, block_rows):
    ids, X = _points()
    df = spark.createDataFrame([(int(i), [float(v) for v in x]) for i, x in zip(ids, X)], "txn_id LONG, features ARRAY<DOUBLE>")
    got = neighbours.knn(df.where("txn_id % 2 = 1"), df, 7, exclude_self=exclude_self, broadcast_rows=broadcast_rows,
                         block_rows=block_rows).toPandas().sort_values(["query_id", "rank"])
    q = pd.DataFrame({"id": ids, "x": list(X)})
    q = q[q.id % 2 == 1]
    want = neighbours.pairwise_brute_force(q, pd.DataFrame({"id": ids, "x": list(X)}), 7, exclude_self)
    want = want.sort_values(["query_id", "distance", "neighbour_id"])
    assert (got[["query_id", "neighbour_id"]].to_numpy() == want[["query_id", "neighbour_id"]].to_numpy()).all()
    assert np.allclose(got["distance"].to_numpy(), want["distance"].to_numpy())
    # the brute force itself: distances are non-decreasing per query
    assert (got.groupby("query_id")["distance"].apply(lambda s: s.is_monotonic_increasing)).all()


def test_neighbours_among_many_identical_rows(spark):
    """A third of the rows are copies, more than a block holds; ties still go to the smallest ids."""
    rng = np.random.default_rng(4)
    X = rng.normal(size=(900, 2))
    X[::3] = 0.5
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "txn_id LONG, features ARRAY<DOUBLE>")
    got = neighbours.knn(df, df, 5, exclude_self=True, broadcast_rows=0, block_rows=50).toPandas().sort_values(["query_id", "rank"])
    points = pd.DataFrame({"id": range(900), "x": list(X)})
    want = neighbours.pairwise_brute_force(points, points, 5, True).sort_values(["query_id", "distance", "neighbour_id"])
    assert (got[["query_id", "neighbour_id"]].to_numpy() == want[["query_id", "neighbour_id"]].to_numpy()).all()


def test_approximate_neighbours_find_nearly_all(spark):
    X = np.random.default_rng(5).normal(size=(6000, 4))
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "txn_id LONG, features ARRAY<DOUBLE>")
    some = df.where("txn_id % 20 = 0")
    pairs = [neighbours.knn(some, df, 10, probes=p).select("query_id", "neighbour_id") for p in (8, None)]
    assert pairs[0].intersect(pairs[1]).count() >= 0.9 * pairs[1].count()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([np.round(rng.exponential(100, 2000), 1), np.zeros(700)])
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("a", None)], "g STRING, v DOUBLE")
    got = ranking.exact_quantiles(df, "g", "v", [0.1, 0.25, 0.5, 0.75, 0.95], rows_per_bucket=100)["a"]
    assert got == pytest.approx(list(np.quantile(vals, [0.1, 0.25, 0.5, 0.75, 0.95])), rel=1e-12)


def test_exact_quantiles_rank_only_values_near_the_wanted_positions(spark):
    """Ties across a bracket's ends, groups of one value or one row, and a sketch too coarse to trust."""
    rng = np.random.default_rng(9)
    groups = {"spread": rng.normal(size=6000), "ties": np.repeat([1.0, 2.0, 3.0, 4.0], [1500, 1500, 1, 2999]),
              "same": np.full(50, -3.5), "one": np.array([7.25])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("empty", None)], "g STRING, v DOUBLE")
    probs = [0.0, 0.25, 0.5, 0.503, 0.75, 1.0]
    for accuracy in (10_000, 200, 3):
        got = ranking.exact_quantiles(df.repartition(5), "g", "v", probs, accuracy=accuracy)
        assert set(got) == set(groups)
        for g, vs in groups.items():
            assert got[g] == pytest.approx(list(np.quantile(vs, probs)), rel=1e-12)
    missing = ranking._values_at(df.toDF("_g", "_v").dropna(), {"spread": [(0.0, 0.1)]}, {"spread": [0, 3100]}, None)
    assert missing == {("spread", 3100): np.sort(groups["spread"])[3100]}


def test_samples_are_exact_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("txn_id"), (F.col("id") % 7 == 0).cast("int").alias("isFraud"))
    a = {r[0] for r in sampling.sample_rows(df, 123, purpose="t").collect()}
    b = {r[0] for r in sampling.sample_rows(df.repartition(13), 123, purpose="t").collect()}
    assert len(a) == 123 and a == b
    split = sampling.stratified_split(df).toPandas()
    n = len(split)
    n_test = math.ceil(0.3 * n)
    assert (split.split == "test").sum() == n_test
    quotas = sampling.class_quotas(split.groupby("isFraud").size().to_dict())
    for c, k in quotas.items():
        assert ((split.isFraud == c) & (split.split == "train")).sum() == k
    rs = sampling.random_split(df).toPandas()
    assert (rs.split == "test").sum() == n_test
    under = sampling.undersample(df).toPandas()
    assert (under.isFraud == 0).sum() == (under.isFraud == 1).sum() == (df.toPandas().isFraud == 1).sum()
    assert under.txn_id.is_unique


def test_class_quotas_largest_remainder():
    q = sampling.class_quotas({0: 7, 1: 3}, 0.3)
    assert sum(q.values()) == 7 and q == {0: 5, 1: 2}
    with pytest.raises(ValueError):
        sampling.class_quotas({0: 10, 1: 1})


def test_newton_logistic_matches_numpy(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(400, 3))
    y = (X @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=400) > 0.8).astype(int)
    df = spark.createDataFrame([(int(i), [float(v) for v in x], int(t)) for i, (x, t) in enumerate(zip(X, y))],
                               "txn_id LONG, features ARRAY<DOUBLE>, isFraud INT")
    m = models.fit_logistic(df)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    Xa = np.hstack([X, np.ones((n, 1))])
    b = np.zeros(4)
    R = np.eye(4)
    R[3, 3] = 0
    for _ in range(60):
        p = 1 / (1 + np.exp(-Xa @ b))
        b = b - np.linalg.solve(Xa.T @ (Xa * (w * p * (1 - p))[:, None]) + R, Xa.T @ (w * (p - y)) + R @ b)
    assert np.allclose(np.append(m.coefficients, m.intercept), b, atol=1e-9)


def _brute_shapley(v, d):
    phi = np.zeros(d)
    for j in range(d):
        others = [i for i in range(d) if i != j]
        for s in range(d):
            for S in itertools.combinations(others, s):
                w = math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)
                phi[j] += w * (v(set(S) | {j}) - v(set(S)))
    return phi


def test_logistic_start_from_some_rows_saves_passes(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6000, 3)) * [1.0, 5.0, 0.2]
    y = (x @ [3.0, -1.0, 4.0] + rng.logistic(size=6000) > 6).astype(int)
    df = spark.createDataFrame([(v.tolist(), int(t)) for v, t in zip(x, y)], "features ARRAY<DOUBLE>, isFraud INT")
    whole = models.fit_logistic(df)
    monkeypatch.setattr(models, "START_ROWS", 2000)
    quick = models.fit_logistic(df)
    np.testing.assert_allclose([*quick.coefficients, quick.intercept], [*whole.coefficients, whole.intercept], rtol=1e-8)
    assert quick.iterations < whole.iterations
