"""Ranking over many ranges, and inputs that hold no rows, no frauds or unusual texts."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from txnrisk.functions import uniform
from txnrisk.operators import  metrics, ranking, sampling


def test_quantiles_with_few_valued_groups_beside_a_wide_one(spark):
    rng = np.random.default_rng(1)
    values = {"wide": rng.normal(size=600), "flag": (rng.random(600) < 0.3).astype(float), "constant": np.full(600, 7.0)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, v double")
    got = ranking.exact_quantiles(df, "g", "v", [0.1, 0.5, 0.9], rows_per_bucket=40)
    for g, vs in values.items():
        np.testing.assert_allclose(got[g], np.quantile(vs, [0.1, 0.5, 0.9]))


def test_evaluation_over_many_ranges(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(m, int(rng.random() < 0.3), float(s)) for m, scores in {"a": rng.random(400), "b": rng.integers(0, 2, 400)}.items() for s in scores]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    want = {r.model: r for r in metrics.evaluate(df).collect()}
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 30)
    for r in metrics.evaluate(df).collect():
        pos, neg = ([s for m, y, s in rows if m == r.model and y == label] for label in (1, 0))
        auc = np.mean([(p > n) + (p == n) / 2 for p in pos for n in neg])
        np.testing.assert_allclose(r.roc_auc, auc)
        np.testing.assert_allclose([r.roc_auc, r.pr_auc], [want[r.model].roc_auc, want[r.model].pr_auc])


def test_small_samples_are_those_of_the_full_ranking(spark, monkeypatch):
    df = spark.range(500).withColumnRenamed("id", "txn_id")
    small = {r[0] for r in sampling.sample_rows(df, 40).collect()}
    monkeypatch.setattr(sampling, "SMALL_SAMPLE", 0)
    assert small == {r[0] for r in sampling.sample_rows(df, 40).collect()} and len(small) == 40


def test_many_tasks_share_the_ranking_of_draws(spark):
    n = 4 * ranking.ROWS_PER_DRAW_BUCKET
    df = spark.range(n).withColumn("u", uniform(1, "test", F.col("id")))
    ranges = ranking.add_range_bucket(df, [], "u", uniform=True).groupBy(ranking.BUCKET).count().collect()
    assert len(ranges) == 4 and max(r["count"] for r in ranges) < n / 3
