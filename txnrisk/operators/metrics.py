"""Exact ranking and classification metrics over ``(group..., label, score)`` rows.

Scores are first counted per distinct value (one partial aggregate), and the
ranking metrics walk those counts with distributed running totals, so no
step sorts the raw rows in one task. Every function takes grouping columns,
so several models are evaluated in the same pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import ranking
from txnrisk.session import reuse

log = logging.getLogger(__name__)

F1_EPS = 1e-9


def _div0(a, b):
    """a / b, or 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, group_cols=(), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp per group for a 0/1 prediction."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]
    return df.groupBy(*group_cols).agg(*aggs)


def with_prf(conf: DataFrame) -> DataFrame:
    """Add positive-class precision, recall and F1; each is 0 on a zero denominator."""
    precision = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    out = conf.withColumns({"precision": precision, "recall": recall})
    return out.withColumn("f1_score", _div0(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall")))


def score_counts(df: DataFrame, group_cols=(), label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _totals(counts: DataFrame, group_cols) -> DataFrame:
    return counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_auc(df: DataFrame, group_cols=(), label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC-AUC per group, ties counted as half; null when a class is absent."""
    counts = score_counts(df, group_cols, label, score)
    cum = ranking.running_totals(counts, list(group_cols), [score], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / F.lit(2.0))).alias("_s"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*group_cols, auc.alias("roc_auc"))


def pr_curve(df: DataFrame, group_cols=(), label: str = "label", score: str = "score") -> DataFrame:
    """Per group and distinct score t: tp and fp at score >= t, precision and recall."""
    counts = score_counts(df, group_cols, label, score)
    cum = ranking.running_totals(counts, list(group_cols), [score], ["pos", "neg"], descending=True)
    totals = _totals(counts, group_cols)
    # totals has one row per group.
    joined = cum.join(F.broadcast(totals), list(group_cols)) if group_cols else cum.crossJoin(F.broadcast(totals))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return joined.select(
        *group_cols,
        F.col(score).alias("threshold"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        (tp / (tp + fp).cast("double")).alias("precision"),
        _div0(tp, F.col("P")).alias("recall"),
        F.col("pos"),
        F.col("P"),
    )


def average_precision(df: DataFrame, group_cols=(), label: str = "label", score: str = "score") -> DataFrame:
    """Step-wise area under the precision-recall curve; null when there are no positives."""
    curve = pr_curve(df, group_cols, label, score)
    agg = curve.groupBy(*group_cols).agg(F.sum(F.col("pos") * F.col("precision")).alias("_s"), F.first("P").alias("P"))
    return agg.select(*group_cols, F.when(F.col("P") > 0, F.col("_s") / F.col("P")).alias("pr_auc"))


def best_f1(curve: DataFrame, group_cols=()) -> DataFrame:
    """The first F1 maximum in ascending threshold order, and the alarm threshold.

    ``best_threshold`` is the maximising score. ``threshold`` is the next lower
    distinct score (the lowest score when the best is the lowest), the
    off-by-one cut-off the outlier job alarms with.
    """
    g = list(group_cols)
    f1 = F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPS))
    pts = reuse(curve.select(*g, "threshold", "precision", "recall", f1.alias("f1")))
    best_val = pts.groupBy(*g).agg(F.max("f1").alias("_best_f1"))
    best = (pts.join(F.broadcast(best_val), g) if g else pts.crossJoin(F.broadcast(best_val))) \
        .where(F.col("f1") == F.col("_best_f1"))
    best = best.groupBy(*g).agg(F.min_by(F.struct("threshold", "precision", "recall", "f1"), F.col("threshold")).alias("b"))
    best = best.select(*g, "b.*").withColumnRenamed("threshold", "best_threshold")
    # best has one row per group.
    below = (pts.join(F.broadcast(best.select(*g, "best_threshold")), g) if g
             else pts.crossJoin(F.broadcast(best.select("best_threshold"))))
    prev = below.groupBy(*g).agg(
        F.max(F.when(F.col("threshold") < F.col("best_threshold"), F.col("threshold"))).alias("_prev"))
    out = best.join(prev, g) if g else best.crossJoin(prev)
    return out.select(*g, F.coalesce(F.col("_prev"), F.col("best_threshold")).alias("threshold"), "best_threshold",
                      "precision", "recall", "f1")


def alarm_rate(scores: DataFrame, thresholds: DataFrame, group_cols=(), score: str = "score") -> DataFrame:
    """Alarms (score >= threshold), rows and their share per group."""
    g = list(group_cols)
    t = thresholds.select(*g, "threshold")
    joined = scores.join(F.broadcast(t), g) if g else scores.crossJoin(F.broadcast(t))
    agg = joined.groupBy(*g).agg(F.first("threshold").alias("threshold"),
                                 F.count_if(F.col(score) >= F.col("threshold")).alias("alarms"),
                                 F.count(F.lit(1)).alias("rows"))
    return agg.select(*g, "threshold", "alarms", "rows", F.try_divide(F.col("alarms").cast("double"), F.col("rows").cast("double")).alias("alarm_rate"))


def evaluate(scores: DataFrame, group_col: str = "model", label: str = "label", score: str = "score",
             cut: float = 0.5) -> DataFrame:
    """ROC-AUC, PR-AUC, F1, precision, recall and the confusion counts per model, prediction at score >= cut."""
    # One row for each model and distinct score; every metric follows from their running totals.
    counts = reuse(score_counts(scores, [group_col], label, score))
    running = ranking.running_totals(counts, [group_col], [score], ["pos", "neg"]).join(
        F.broadcast(_totals(counts, [group_col])), group_col)
    pos, neg = F.col("pos"), F.col("neg")
    tp, fp = F.col("P") - F.col("cum_pos") + pos, F.col("N") - F.col("cum_neg") + neg
    flagged, passed = F.col(score) >= F.lit(cut), F.col(score) < F.lit(cut)
    count = lambda which, n: F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("long")
    out = running.groupBy(group_col).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(pos.cast("double") * (F.col("cum_neg") - neg + neg / F.lit(2.0))).alias("_below"),
        F.sum(pos * _div0(tp, tp + fp)).alias("_area"),
        count(passed, neg).alias("tn"), count(flagged, neg).alias("fp"), count(passed, pos).alias("fn"), count(flagged, pos).alias("tp"))
    has_both = (F.col("P") > 0) & (F.col("N") > 0)
    return with_prf(out).select(
        group_col, F.when(has_both, F.col("_below") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_area") / F.col("P")).alias("pr_auc"), "f1_score", "precision", "recall", "tn", "fp", "fn", "tp")


def quality_gate(evaluated: DataFrame, min_roc_auc: float | None = 0.90, min_pr_auc: float | None = 0.3,
                 fallback_roc_auc: float = 0.7, fallback_pr_auc: float = 0.3, group_col: str = "model") -> DataFrame:
    """Flag models whose ROC-AUC or PR-AUC is strictly below its minimum; warn, never fail.

    Evaluated rows are one per model, so the warnings read a small result.
    """
    roc_min = fallback_roc_auc if min_roc_auc is None else min_roc_auc
    pr_min = fallback_pr_auc if min_pr_auc is None else min_pr_auc
    out = evaluated.select(
        group_col, "roc_auc", "pr_auc",
        F.coalesce(F.col("roc_auc") >= F.lit(roc_min), F.lit(False)).alias("roc_auc_ok"),
        F.coalesce(F.col("pr_auc") >= F.lit(pr_min), F.lit(False)).alias("pr_auc_ok"),
    )
    for r in out.where(~F.col("roc_auc_ok") | ~F.col("pr_auc_ok")).collect():
        if not r["roc_auc_ok"]:
            log.warning("model %s: roc_auc %s is below the minimum %s", r[group_col], r["roc_auc"], roc_min)
        if not r["pr_auc_ok"]:
            log.warning("model %s: pr_auc %s is below the minimum %s", r[group_col], r["pr_auc"], pr_min)
    return out


def best_model(evaluated: DataFrame, order: list[str], group_col: str = "model", default: str = "random_forest"):
    """The model with the highest ROC-AUC, ties to the earlier configured model; null counts as 0.

    Returns ``(model, roc_auc)``; ``(default, None)`` when no ROC-AUC exceeds 0.
    """
    rows = evaluated.select(group_col, "roc_auc").collect()
    pos = {m: i for i, m in enumerate(order)}
    ranked = sorted(rows, key=lambda r: (-(r["roc_auc"] or 0.0), pos.get(r[group_col], len(pos)), r[group_col]))
    if not ranked or (ranked[0]["roc_auc"] or 0.0) <= 0:
        return default, None
    return ranked[0][group_col], ranked[0]["roc_auc"]


def training_fit_metrics(df: DataFrame, label: str = "label", prob: str = "score", cut: float = 0.5) -> DataFrame:
    """Accuracy, class-weighted precision, recall and F1, log-loss and ROC-AUC of probabilities."""
    y, p = F.col(label), F.col(prob)
    pred = (p >= F.lit(cut)).cast("int")
    clipped = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = F.when(y == 1, -F.log(clipped)).otherwise(-F.log(F.lit(1.0) - clipped))
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == y).alias("correct"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"), F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.avg(loss).alias("log_loss"),
    )
    n0 = F.col("tn") + F.col("fp")
    n1 = F.col("fn") + F.col("tp")
    p1, r1 = _div0(F.col("tp"), F.col("tp") + F.col("fp")), _div0(F.col("tp"), n1)
    p0, r0 = _div0(F.col("tn"), F.col("tn") + F.col("fn")), _div0(F.col("tn"), n0)
    f1_1, f1_0 = _div0(F.lit(2.0) * p1 * r1, p1 + r1), _div0(F.lit(2.0) * p0 * r0, p0 + r0)
    n = F.col("n").cast("double")
    def weighted(a, b):
        return F.try_divide(a * n0 + b * n1, n)

    auc = roc_auc(df, [], label, prob)
    return agg.crossJoin(auc).select(
        F.try_divide(F.col("correct").cast("double"), n).alias("accuracy"),
        weighted(p0, p1).alias("precision_weighted"),
        weighted(r0, r1).alias("recall_weighted"),
        weighted(f1_0, f1_1).alias("f1_weighted"),
        "log_loss",
        "roc_auc",
    )
