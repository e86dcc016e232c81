"""Isolation Forest, ADASYN, Tomek links and quartile bins against plain versions on inputs built here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from txnrisk.operators import  neighbours


def _frame(spark, X, labels=None):
    rows = [(i, [float(v) for v in x]) + ((int(labels[i]),) if labels is not None else ()) for i, x in enumerate(X)]
    schema = "txn_id LONG, features ARRAY<DOUBLE>" + (", isFraud INT" if labels is not None else "")
    return spark.createDataFrame(rows, schema)


def test_prepared_candidates_serve_several_searches(spark):
    X = np.random.default_rng(12).normal(size=(400, 3)).round(1)
    df = _frame(spark, X)
    prepared = neighbours.Candidates(df, 4, block_rows=50)
    table = pd.DataFrame({"id": np.arange(400), "x": list(X)})
    for k, exclude_self in ((3, True), (4, False)):
        found = neighbours.knn(df, prepared, k, exclude_self=exclude_self, broadcast_rows=0).toPandas()
        want = neighbours.pairwise_brute_force(table, table, k, exclude_self)
        assert found.sort_values(["query_id", "rank"]).neighbour_id.tolist() == want.neighbour_id.tolist()
    with pytest.raises(ValueError, match="prepared for 4"):
        neighbours.knn(df, prepared, 4, exclude_self=True)
