"""Evaluation queries: confusion counts, ranking metrics, thresholds and model choice.

Where no trained model is involved, two transparent stand-in scorers supply
scores: the rule score of :func:`txnrisk.functions.fixed_score`, and the
upstream rule flag ``isFlaggedFraud`` (null as 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import dest_balance_error, fixed_score, orig_balance_error
from txnrisk.operators import metrics, rows
from txnrisk.plans.sql_common import DISTINCT_TRANSFERS, FIXED_SCORE, SPLIT_TRANSFERS, TEST_SCORES
from txnrisk.sources import tables
from txnrisk.session import reuse

STAND_IN_MODELS = ["fixed_scorer", "upstream_flag"]


def flag_prediction():
    return F.when(F.col(C.FLAG) == 1, 1).otherwise(0)


def scored_split_rows(spark: SparkSession, data_dir: str, which=("test",)) -> DataFrame:
    """Labelled rows of the given supplied splits with ``label``, ``score`` (rule score) and ``flag``."""
    txns = rows.split_rows(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir), which)
    flags = txns.withColumns({"orig_balance_error": orig_balance_error(), "dest_balance_error": dest_balance_error()})
    return flags.select(C.ID, C.SPLIT, F.col(C.LABEL).alias("label"), fixed_score().alias("score"),
                        flag_prediction().cast("double").alias("flag"), C.STEP, C.AMOUNT,
                        "orig_balance_error", "dest_balance_error")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the upstream rule flag against the label, per raw type and overall."""
    txns = rows.labelled(rows.distinct_transactions(tables.transfers(spark, data_dir)))
    pred = txns.select(C.TYPE, F.col(C.LABEL).alias("label"), flag_prediction().alias("prediction"))
    per_type = metrics.confusion(pred, [C.TYPE]).transform(reuse)
    total = per_type.agg(*[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")])
    out = per_type.select(F.lit("type").alias("grouping"), C.TYPE, "tn", "fp", "fn", "tp").unionByName(
        total.select(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias(C.TYPE), "tn", "fp", "fn", "tp"))
    return out.select("grouping", C.TYPE, *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")])


_FLAG_ROWS = f"(SELECT type, isFraud AS y, CASE WHEN isFlaggedFraud = 1 THEN 1 ELSE 0 END AS p FROM {DISTINCT_TRANSFERS} WHERE isFraud IN (0, 1))"
_CONF = "count_if(y = 0 AND p = 0)::BIGINT AS tn, count_if(y = 0 AND p = 1)::BIGINT AS fp, count_if(y = 1 AND p = 0)::BIGINT AS fn, count_if(y = 1 AND p = 1)::BIGINT AS tp"

CONFUSION_MATRIX_SQL = f"""
SELECT 'type' AS grouping, type, {_CONF} FROM {_FLAG_ROWS} GROUP BY type
UNION ALL SELECT 'all', NULL, {_CONF} FROM {_FLAG_ROWS}
"""


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-class precision, recall and F1 of the upstream rule flag."""
    txns = rows.labelled(rows.distinct_transactions(tables.transfers(spark, data_dir)))
    pred = txns.select(F.col(C.LABEL).alias("label"), flag_prediction().alias("prediction"))
    return metrics.with_prf(metrics.confusion(pred)).select("precision", "recall", "f1_score")


PRECISION_RECALL_F1_SQL = f"""
WITH c AS (SELECT {_CONF} FROM {_FLAG_ROWS}),
m AS (SELECT coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1_score FROM m
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the rule score on labelled test transactions."""
    return metrics.roc_auc(scored_split_rows(spark, data_dir))


_COUNTS = f"(SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM {TEST_SCORES} GROUP BY score)"

ROC_AUC_SQL = f"""
WITH c AS {_COUNTS}, r AS (SELECT pos, neg, sum(neg) OVER (ORDER BY score) - neg AS below FROM c)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM r
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the rule score at every distinct test score."""
    return metrics.pr_curve(scored_split_rows(spark, data_dir)).select("threshold", "tp", "fp", "precision", "recall")


_CURVE = f"""(SELECT score AS threshold, pos,
    (sum(pos) OVER (ORDER BY score DESC))::BIGINT AS tp, (sum(neg) OVER (ORDER BY score DESC))::BIGINT AS fp,
    sum(pos) OVER () AS P FROM {_COUNTS})"""

PR_CURVE_SQL = f"""
SELECT threshold, tp, fp, tp / (tp + fp)::DOUBLE AS precision, coalesce(tp / nullif(P, 0)::DOUBLE, 0.0) AS recall FROM {_CURVE}
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the rule score on labelled test transactions."""
    return metrics.average_precision(scored_split_rows(spark, data_dir))


AVERAGE_PRECISION_SQL = f"""
SELECT CASE WHEN max(P) > 0 THEN sum(pos * (tp / (tp + fp)::DOUBLE)) / max(P) END AS pr_auc FROM {_CURVE}
"""


def _test_curve(spark, data_dir) -> DataFrame:
    return metrics.pr_curve(scored_split_rows(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising point of the rule score's PR curve and its alarm threshold."""
    return metrics.best_f1(_test_curve(spark, data_dir))


_BEST = f"""(WITH p AS (SELECT threshold, tp / (tp + fp)::DOUBLE AS precision, coalesce(tp / nullif(P, 0)::DOUBLE, 0.0) AS recall FROM {_CURVE}),
  f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM p),
  b AS (SELECT * FROM f ORDER BY f1 DESC, threshold ASC LIMIT 1)
  SELECT coalesce((SELECT max(threshold) FROM f WHERE threshold < b.threshold), b.threshold) AS threshold,
         b.threshold AS best_threshold, b.precision, b.recall, b.f1 FROM b)"""

BEST_F1_THRESHOLD_SQL = f"SELECT * FROM {_BEST}"


def alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test transactions alarmed at the tuned rule-score threshold."""
    scores = scored_split_rows(spark, data_dir).transform(reuse)
    best = metrics.best_f1(metrics.pr_curve(scores))
    return metrics.alarm_rate(scores, best)


ALARM_RATE_SQL = f"""
WITH b AS {_BEST}
SELECT b.threshold, count_if(s.score >= b.threshold)::BIGINT AS alarms, count(*)::BIGINT AS rows,
       count_if(s.score >= b.threshold) / count(*)::DOUBLE AS alarm_rate
FROM {TEST_SCORES} s, b GROUP BY b.threshold
"""


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule scores on every split transaction; alarms on test rows at the tuned threshold."""
    scored = scored_split_rows(spark, data_dir, ("train", "test")).transform(reuse)
    best = metrics.best_f1(metrics.pr_curve(scored.where(F.col(C.SPLIT) == "test")))
    # best is a single row.
    joined = scored.crossJoin(F.broadcast(best.select("threshold")))
    alarm = F.when((F.col(C.SPLIT) == "test") & (F.col("score") >= F.col("threshold")), 1).otherwise(0)
    return joined.select(C.ID, C.SPLIT, F.col("label").alias(C.LABEL), "score", alarm.alias("alarm"))


SCORED_TABLE_SQL = f"""
WITH b AS {_BEST}
SELECT txn_id, split, isFraud, {FIXED_SCORE} AS score,
  CASE WHEN split = 'test' AND {FIXED_SCORE} >= b.threshold THEN 1 ELSE 0 END AS alarm
FROM {SPLIT_TRANSFERS}, b WHERE split IN ('train', 'test') AND isFraud IN (0, 1)
"""


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(model, label, score)`` of both stand-in scorers on labelled test rows."""
    s = scored_split_rows(spark, data_dir)
    return s.select(F.lit("fixed_scorer").alias("model"), "label", "score").unionByName(
        s.select(F.lit("upstream_flag").alias("model"), "label", F.col("flag").alias("score")))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hold-out metrics of the stand-in scorers in one grouped pass."""
    return metrics.evaluate(stand_in_scores(spark, data_dir))


_MODEL_SCORES = f"""(SELECT 'fixed_scorer' AS model, label, score FROM {TEST_SCORES}
  UNION ALL SELECT 'upstream_flag', s.label, CASE WHEN t.isFlaggedFraud = 1 THEN 1.0 ELSE 0.0 END
  FROM {TEST_SCORES} s JOIN {DISTINCT_TRANSFERS} t USING (txn_id))"""

EVALUATE_MODELS_SQL = f"""
WITH s AS {_MODEL_SCORES},
c AS (SELECT model, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM s GROUP BY model, score),
auc AS (SELECT model, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
        FROM (SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score) - neg AS below FROM c) GROUP BY model),
cur AS (SELECT model, pos, sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
        sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp, sum(pos) OVER (PARTITION BY model) AS P FROM c),
ap AS (SELECT model, CASE WHEN max(P) > 0 THEN sum(pos * (tp / (tp + fp)::DOUBLE)) / max(P) END AS pr_auc FROM cur GROUP BY model),
cf AS (SELECT model, count_if(label = 0 AND score < 0.5) AS tn, count_if(label = 0 AND score >= 0.5) AS fp,
       count_if(label = 1 AND score < 0.5) AS fn, count_if(label = 1 AND score >= 0.5) AS tp FROM s GROUP BY model),
pr AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM cf)
SELECT model, roc_auc, pr_auc, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1_score,
  precision, recall, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp
FROM pr JOIN auc USING (model) JOIN ap USING (model)
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate verdicts of the stand-in scorers against ROC-AUC 0.90 and PR-AUC 0.3; warns only."""
    return metrics.quality_gate(evaluate_models(spark, data_dir), C.MIN_ROC_AUC, C.MIN_PR_AUC)


QUALITY_GATE_SQL = f"""
SELECT model, roc_auc, pr_auc, coalesce(roc_auc >= 0.90, false) AS roc_auc_ok, coalesce(pr_auc >= 0.3, false) AS pr_auc_ok
FROM ({EVALUATE_MODELS_SQL})
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in scorer with the highest hold-out ROC-AUC, ties to configuration order."""
    model, auc = metrics.best_model(evaluate_models(spark, data_dir), STAND_IN_MODELS)
    return spark.createDataFrame([(model, auc)], "model STRING, roc_auc DOUBLE")


BEST_MODEL_SQL = f"""
WITH e AS (SELECT model, roc_auc, CASE model WHEN 'fixed_scorer' THEN 0 ELSE 1 END AS pos FROM ({EVALUATE_MODELS_SQL})),
b AS (SELECT * FROM e ORDER BY coalesce(roc_auc, 0) DESC, pos LIMIT 1)
SELECT CASE WHEN coalesce(roc_auc, 0) > 0 THEN model ELSE 'random_forest' END AS model,
       CASE WHEN coalesce(roc_auc, 0) > 0 THEN roc_auc END AS roc_auc FROM b
"""


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set fit metrics of the rule score read as a fraud probability."""
    return metrics.training_fit_metrics(scored_split_rows(spark, data_dir, ("train",)))


TRAINING_METRICS_SQL = f"""
WITH s AS (SELECT isFraud AS y, {FIXED_SCORE} AS p FROM {SPLIT_TRANSFERS} WHERE split = 'train' AND isFraud IN (0, 1)),
c AS (SELECT count(*) AS n, count_if((p >= 0.5)::INT = y) AS correct,
  count_if(y = 0 AND p < 0.5) AS tn, count_if(y = 0 AND p >= 0.5) AS fp, count_if(y = 1 AND p < 0.5) AS fn, count_if(y = 1 AND p >= 0.5) AS tp,
  avg(CASE WHEN y = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15)) ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS log_loss FROM s),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
  coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0 FROM m),
cnt AS (SELECT p AS score, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM s GROUP BY p),
auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
        FROM (SELECT *, sum(neg) OVER (ORDER BY score) - neg AS below FROM cnt))
SELECT correct / n::DOUBLE AS accuracy, (p0 * (tn + fp) + p1 * (fn + tp)) / n AS precision_weighted,
  (r0 * (tn + fp) + r1 * (fn + tp)) / n AS recall_weighted, (f0 * (tn + fp) + f1 * (fn + tp)) / n AS f1_weighted,
  log_loss, roc_auc FROM f, auc
"""
