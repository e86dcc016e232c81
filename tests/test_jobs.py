"""The training job and the jobs that reload what it saved."""

from __future__ import annotations

import pytest
from txnrisk.plans import jobs
from txnrisk.sources import tables


@pytest.fixture(scope="module")
def trained(spark, sf001):
    """A store and run log of their own, and the leaderboard."""
    store, log = tables.fresh_dir(spark, "store"), tables.fresh_dir(spark, "log")
    board = jobs.train_job(spark, tables.transfers(spark, sf001), store, log, explain_rows=20).toPandas()
    return store, log, board


def test_unfinished_store_is_refused(spark, sf001):
    with pytest.raises(FileNotFoundError):
        jobs.load_model(spark, tables.fresh_dir(spark, "no-store"), "random_forest")


def test_fingerprint_tells_apart_which_value_is_null(spark):
    one, other = (spark.createDataFrame([row], "a long, b long") for row in ((5, None), (None, 5)))
    assert tables.fingerprint(one) != tables.fingerprint(other)
    assert tables.fingerprint(one.union(other)) == tables.fingerprint(other.union(one))
    assert tables.fingerprint(one.limit(0)) == tables.fingerprint(other.limit(0))
