"""Queries with an exact definition agree with the SQL statement of the same result, on regular and on odd data."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from txnrisk.plans import activity_queries as aq
from txnrisk.plans import feature_queries as fq
from txnrisk.plans import metric_queries as mq
from txnrisk.plans import preprocess_queries as pq
from txnrisk.plans import quality_queries as qq
from txnrisk.plans import sampling_queries as sq

CASES = [
    (aq.account_activity, aq.ACCOUNT_ACTIVITY_SQL),
    (aq.cashout_trail, aq.CASHOUT_TRAIL_SQL),
    (aq.velocity_features, aq.VELOCITY_FEATURES_SQL),
    (aq.fraud_rings, aq.FRAUD_RINGS_SQL),
    (aq.drift_report, aq.DRIFT_REPORT_SQL),
    (pq.feature_label_select, pq.FEATURE_LABEL_SELECT_SQL),
    (fq.type_risk_summary, fq.TYPE_RISK_SUMMARY_SQL),
    (fq.balance_deltas, fq.BALANCE_DELTAS_SQL),
    (fq.orig_balance_error_query, fq.ORIG_BALANCE_ERROR_SQL),
    (fq.dest_balance_error_query, fq.DEST_BALANCE_ERROR_SQL),
    (fq.drop_leaky_columns, fq.DROP_LEAKY_COLUMNS_SQL),
    (fq.supplied_split, fq.SUPPLIED_SPLIT_SQL),
    (fq.split_filter, fq.SPLIT_FILTER_SQL),
    (qq.dataset_profile, qq.DATASET_PROFILE_SQL),
    (qq.missing_count, qq.MISSING_COUNT_SQL),
    (qq.check_missing_ratio, qq.CHECK_MISSING_RATIO_SQL),
    (qq.class_distribution, qq.CLASS_DISTRIBUTION_SQL),
    (qq.check_amount_min, qq.CHECK_AMOUNT_MIN_SQL),
    (qq.check_class_values, qq.CHECK_CLASS_VALUES_SQL),
    (qq.validation_report, qq.VALIDATION_REPORT_SQL),
    (pq.scale_standard, pq.SCALE_STANDARD_SQL),
    (pq.scale_minmax, pq.SCALE_MINMAX_SQL),
    (pq.scale_robust, pq.SCALE_ROBUST_SQL),
    (pq.impute_mean, pq.IMPUTE_MEAN_SQL),
    (pq.impute_mode, pq.IMPUTE_MODE_SQL),
    (pq.encode_onehot, pq.ENCODE_ONEHOT_SQL),
    (pq.encode_ordinal, pq.ENCODE_ORDINAL_SQL),
    (pq.encode_dummies, pq.ENCODE_DUMMIES_SQL),
    (pq.preprocess_fit, pq.PREPROCESS_FIT_SQL),
    (pq.preprocess_apply, pq.PREPROCESS_APPLY_SQL),
    (mq.confusion_matrix, mq.CONFUSION_MATRIX_SQL),
    (mq.precision_recall_f1, mq.PRECISION_RECALL_F1_SQL),
    (mq.roc_auc, mq.ROC_AUC_SQL),
    (mq.pr_curve, mq.PR_CURVE_SQL),
    (mq.average_precision, mq.AVERAGE_PRECISION_SQL),
    (mq.best_f1_threshold, mq.BEST_F1_THRESHOLD_SQL),
    (mq.alarm_rate, mq.ALARM_RATE_SQL),
    (mq.scored_table, mq.SCORED_TABLE_SQL),
    (mq.evaluate_models, mq.EVALUATE_MODELS_SQL),
    (mq.quality_gate, mq.QUALITY_GATE_SQL),
    (mq.best_model, mq.BEST_MODEL_SQL),
    (mq.training_metrics, mq.TRAINING_METRICS_SQL),
    (sq.class_weights, sq.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_query_matches_sql_small(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)
