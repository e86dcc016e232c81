"""Small hand-computed cases for balance checks, scalers, encoders, metrics, LOF and Isolation Forest."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.functions import dest_balance_error, orig_balance_error
from txnrisk.operators import encoding, metrics, scaling
from txnrisk.operators.preprocess import TxnPreprocessor

FLAG_ROWS = [
    # type, amount, oldOrg, newOrig, oldDest, newDest, orig error, dest error
    ("TRANSFER", 100.0, 500.0, 400.0, 0.0, 100.0, 0, 0),
    ("TRANSFER", 100.0, 100.0, 0.0, 0.0, 0.0, 0, 1),
    ("CASH-OUT", 300.0, 200.0, 0.0, 50.0, 350.0, 1, 0),
    ("CASH-IN", 50.0, 10.0, 60.0, 500.0, 450.0, 0, 1),
    ("PAYMENT", 70.0, 0.0, 0.0, 0.0, 0.0, 0, 0),
    ("CASH_OUT", 300.0, 200.0, 0.0, 50.0, 350.0, 0, 0),
    ("TRANSFER", 100.20, 1000.30, 900.10, 0.0, 100.20, 1, 0),
    ("TRANSFER", None, 500.0, 400.0, 0.0, 100.0, 1, 1),
    (None, 100.0, 500.0, 0.0, 0.0, 0.0, 0, 0),
    ("TRANSFER", float("nan"), 500.0, 400.0, 0.0, 100.0, 1, 1),
]
FLAG_SCHEMA = ("type STRING, amount DOUBLE, oldbalanceOrg DOUBLE, newbalanceOrig DOUBLE, oldbalanceDest DOUBLE, "
               "newbalanceDest DOUBLE, want_o INT, want_d INT")


def test_balance_error_flags(spark):
    df = spark.createDataFrame(FLAG_ROWS, FLAG_SCHEMA)
    got = df.select(orig_balance_error().alias("o"), dest_balance_error().alias("d"), "want_o", "want_d").collect()
    for r in got:
        assert (r["o"], r["d"]) == (r["want_o"], r["want_d"])


def _x(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")


@pytest.mark.parametrize("method,centre,scale", [("standard", 22.0, 39.012818), ("robust", 3.0, 2.0),
                                                 ("minmax", 1.0, 99.0)])
def test_scalers(spark, method, centre, scale):
    stats = scaling.fit_scaler(_x(spark, [1, 2, 3, 4, 100]), ["x"], method)
    assert stats["x"][0] == pytest.approx(centre)
    assert stats["x"][1] == pytest.approx(scale, rel=1e-6)
    const = scaling.fit_scaler(_x(spark, [5, 5, 5]), ["x"], method)
    out = scaling.apply_scaler(_x(spark, [5, 5]), const).collect()
    assert all(r["x"] == 0 for r in out)


def test_scaler_keeps_nulls_and_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x DOUBLE")
    stats = scaling.fit_scaler(df, ["x"], "standard")
    assert stats["x"][0] == pytest.approx(2.0)
    out = [r["x"] for r in scaling.apply_scaler(df, stats).collect()]
    assert out.count(None) == 2


def test_encoders(spark):
    train = spark.createDataFrame([("TRANSFER",), ("CASH-IN",), ("PAYMENT",), ("PAYMENT",)], "type STRING")
    vocab = encoding.fit_vocabulary(train, "type")
    assert vocab == ["CASH-IN", "PAYMENT", "TRANSFER"]
    rows = spark.createDataFrame([("CASH-IN",), ("TRANSFER",), ("DEBIT",), (None,)], "type STRING")
    got = rows.select(encoding.onehot_array("type", vocab).alias("o"),
                      encoding.index_column("type", vocab, "minus_one").alias("i")).collect()
    assert [list(r["o"]) for r in got] == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert [r["i"] for r in got] == [0, 2, -1, -1]
    dummies = rows.select(encoding.onehot_array("type", vocab[1:]).alias("d")).collect()
    assert [list(r["d"]) for r in dummies[:2]] == [[0, 0], [0, 1]]
    with pytest.raises(Exception, match="DEBIT"):
        rows.select(encoding.index_column("type", vocab, "error")).collect()


GOLD_LABELS = [0, 0, 1, 0, 1, 0, 1, 1]
GOLD_SCORES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.5, 0.8, 0.9]


def _gold(spark):
    return spark.createDataFrame(list(zip(GOLD_LABELS, GOLD_SCORES)), "label INT, score DOUBLE")


def test_ranking_metrics(spark):
    df = _gold(spark)
    ev = metrics.evaluate(df.withColumn("model", F.lit("m"))).first()
    assert (ev["tn"], ev["fp"], ev["fn"], ev["tp"]) == (3, 1, 1, 3)
    assert ev["precision"] == pytest.approx(0.75) and ev["recall"] == pytest.approx(0.75)
    assert ev["roc_auc"] == pytest.approx(0.84375)
    assert ev["pr_auc"] == pytest.approx(0.854167, abs=1e-6)
    best = metrics.best_f1(metrics.pr_curve(df)).first()
    assert best["best_threshold"] == pytest.approx(0.3)
    assert best["threshold"] == pytest.approx(0.2)
    assert best["f1"] == pytest.approx(0.8, abs=1e-6)
    assert best["precision"] == pytest.approx(2 / 3) and best["recall"] == pytest.approx(1.0)
    rate = metrics.alarm_rate(df, metrics.best_f1(metrics.pr_curve(df))).first()
    assert rate["alarms"] == 7 and rate["rows"] == 8


def test_ranking_metrics_with_many_ranges(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 3000)
    s = np.round(rng.normal(size=3000) + y, 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label INT, score DOUBLE")
    from txnrisk.operators import ranking

    old = ranking.ROWS_PER_BUCKET
    ranking.ROWS_PER_BUCKET = 50
    try:
        counts = metrics.score_counts(df)
        auc = metrics.roc_auc(df).first()["roc_auc"]
        cum = ranking.running_totals(counts, [], ["score"], ["neg"], rows_per_bucket=40).toPandas()
    finally:
        ranking.ROWS_PER_BUCKET = old
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute, abs=1e-12)
    cum = cum.sort_values("score")
    assert (cum["cum_neg"].to_numpy() == np.cumsum(cum["neg"].to_numpy())).all()


def test_one_class_auc_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "label INT, score DOUBLE")
    assert metrics.roc_auc(df).first()["roc_auc"] is None


def test_preprocessor_must_be_fitted_and_knows_methods(spark):
    df = spark.createDataFrame([(1.0,)], "amount DOUBLE")
    with pytest.raises(RuntimeError):
        TxnPreprocessor().transform(df)
    with pytest.raises(ValueError):
        TxnPreprocessor(scaling_method="log")
    with pytest.raises(ValueError):
        TxnPreprocessor(encoding_method="hash")


def test_encoders_take_any_number_of_categories(spark):
    rows = spark.range(12_000).select("id", F.concat(F.lit("k"), F.col("id")).alias("type"))
    vocab = encoding.fit_vocabulary(rows, "type")
    assert rows.select(encoding.index_column("type", vocab).alias("i")).distinct().count() == len(vocab) == 12_000
    one = rows.where("id in (0, 7, 11999)").select("type", encoding.onehot_array("type", vocab).alias("o")).collect()
    assert all(len(r.o) == 12_000 and sum(r.o) == 1 and r.o[vocab.index(r.type)] == 1 for r in one)
