"""Random forest: best splits, seeds, scores and saved models."""

from __future__ import annotations

import numpy as np

from txnrisk.operators import  models


def labelled_rows(spark, n=3000):
    """Made-up rows whose label depends on two of four features together."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 4))
    x[:50, 3] = np.nan
    y = (x[:, 0] > 0.2) & (x[:, 1] < 0.5)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, y))]
    return rows, spark.createDataFrame(rows, "txn_id LONG, features ARRAY<DOUBLE>, isFraud INT").coalesce(1)


def test_same_seed_gives_the_same_forest(spark):
    _, df = labelled_rows(spark)
    first, second, other = (models.fit_forest(df, n_trees=5, max_depth=4, seed=seed).nodes for seed in (1, 1, 2))
    assert first.equals(second) and not first.equals(other)
