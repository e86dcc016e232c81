"""Queries that fit and apply scalers, encoders, imputers and the training preprocessor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import encoding, rows, scaling
from txnrisk.operators.preprocess import NUMERIC_FEATURES, TxnPreprocessor
from txnrisk.plans.sql_common import DEST_ERROR, DISTINCT_TRANSFERS, ORIG_ERROR, SPLIT_TRANSFERS
from txnrisk.session import reuse
from txnrisk.sources import tables

MONEY = C.MONEY_COLUMNS


def _split_txns(spark, data_dir) -> DataFrame:
    return rows.with_supplied_split(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir))


def _scaled(spark, data_dir, method: str, approx: bool = False) -> DataFrame:
    txns = _split_txns(spark, data_dir).select(C.ID, C.SPLIT, *MONEY)
    if method == "robust" and not approx:
        # Read twice for the quantiles and once more to apply them.
        txns = reuse(txns)
    train = txns.where(F.col(C.SPLIT) == "train")
    if method == "robust":
        stats = scaling.fit_robust(train, MONEY, approx=approx)
    else:
        stats = scaling.fit_scaler(train, MONEY, method)
    return scaling.apply_scaler(txns, stats, keep=[C.ID])


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money columns standardised with training mean and population deviation."""
    return _scaled(spark, data_dir, "standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money columns min-max scaled with training bounds, unclipped."""
    return _scaled(spark, data_dir, "minmax")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money columns scaled by training median and interquartile range (exact quantiles)."""
    return _scaled(spark, data_dir, "robust")


def scale_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling with sketch quantiles whose rank error is bounded by n/10000."""
    return _scaled(spark, data_dir, "robust", approx=True)


_TRAIN_MONEY = "(SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MONEY) + f" FROM {SPLIT_TRANSFERS} WHERE split = 'train')"


def _scale_sql(centre: str, scale: str) -> str:
    stats = ", ".join(f"{centre.format(c=c)} AS c_{c}, {scale.format(c=c)} AS s_{c}" for c in MONEY)
    cols = ", ".join(
        f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END - c_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}"
        for c in MONEY)
    return f"WITH st AS (SELECT {stats} FROM {_TRAIN_MONEY}) SELECT txn_id, {cols} FROM {DISTINCT_TRANSFERS}, st"


SCALE_STANDARD_SQL = _scale_sql("avg({c})", "stddev_pop({c})")
SCALE_MINMAX_SQL = _scale_sql("min({c})", "max({c}) - min({c})")
SCALE_ROBUST_SQL = _scale_sql("quantile_cont({c}, 0.5)", "quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing money values replaced by the training mean."""
    txns = _split_txns(spark, data_dir)
    means = scaling.fit_means(txns.where(F.col(C.SPLIT) == "train"), MONEY)
    return scaling.impute_means(txns, means, keep=[C.ID])


IMPUTE_MEAN_SQL = (
    "WITH st AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}" for c in MONEY) + f" FROM {_TRAIN_MONEY}) "
    "SELECT txn_id, " + ", ".join(f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, m_{c}) AS {c}" for c in MONEY)
    + f" FROM {DISTINCT_TRANSFERS}, st"
)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing types replaced by the most frequent training type."""
    txns = _split_txns(spark, data_dir)
    mode = scaling.fit_mode(txns.where(F.col(C.SPLIT) == "train"), C.TYPE)
    return txns.select(C.ID, F.coalesce(F.col(C.TYPE), F.lit(mode).cast("string")).alias(C.TYPE))


IMPUTE_MODE_SQL = f"""
WITH m AS (SELECT type FROM {SPLIT_TRANSFERS} WHERE split = 'train' AND type IS NOT NULL
           GROUP BY type ORDER BY count(*) DESC, type LIMIT 1)
SELECT txn_id, coalesce(t.type, (SELECT type FROM m)) AS type FROM {DISTINCT_TRANSFERS} t
"""


def _train_vocab(txns: DataFrame) -> list[str]:
    return encoding.fit_vocabulary(txns.where(F.col(C.SPLIT) == "train"), C.TYPE)


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type one-hot encoded with the training vocabulary; unseen and null give zeros."""
    txns = _split_txns(spark, data_dir)
    vocab = _train_vocab(txns)
    return txns.select(C.ID, encoding.onehot_array(C.TYPE, vocab).alias("onehot"),
                       encoding.names_array(C.TYPE, vocab).alias("vocabulary"))


_TRAIN_VOCAB = f"(SELECT list(DISTINCT type ORDER BY type) AS v FROM {SPLIT_TRANSFERS} WHERE split = 'train' AND type IS NOT NULL)"

ENCODE_ONEHOT_SQL = f"""
SELECT txn_id, list_transform(v, lambda x: CASE WHEN t.type = x THEN 1.0 ELSE 0.0 END::DOUBLE) AS onehot,
       list_transform(v, lambda x: 'type_' || x) AS vocabulary
FROM {DISTINCT_TRANSFERS} t, {_TRAIN_VOCAB}
"""


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with type replaced by its sorted-vocabulary index; unseen values fail."""
    txns = _split_txns(spark, data_dir)
    vocab = _train_vocab(txns)
    train = txns.where(F.col(C.SPLIT) == "train")
    return train.select(C.ID, encoding.index_column(C.TYPE, vocab, "error").alias("type_index"))


ENCODE_LABEL_SQL = f"""
SELECT txn_id, (list_position(v, t.type) - 1)::INTEGER AS type_index
FROM {SPLIT_TRANSFERS} t, {_TRAIN_VOCAB} WHERE split = 'train'
"""


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type replaced by its training-vocabulary index, -1 for unseen or null."""
    txns = _split_txns(spark, data_dir)
    vocab = _train_vocab(txns)
    return txns.select(C.ID, encoding.index_column(C.TYPE, vocab, "minus_one").alias("type_index"))


ENCODE_ORDINAL_SQL = f"""
SELECT txn_id, coalesce(list_position(v, t.type) - 1, -1)::INTEGER AS type_index
FROM {DISTINCT_TRANSFERS} t, {_TRAIN_VOCAB}
"""


def encode_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type dummy-encoded over the whole table without its first sorted value."""
    raw = tables.transfers(spark, data_dir)
    vocab = encoding.fit_vocabulary(raw, C.TYPE)[1:]
    return rows.distinct_transactions(raw).select(
        C.ID, encoding.onehot_array(C.TYPE, vocab).alias("dummies"), encoding.names_array(C.TYPE, vocab).alias("vocabulary"))


ENCODE_DUMMIES_SQL = f"""
WITH v AS (SELECT list(DISTINCT type ORDER BY type)[2:] AS v FROM transfers WHERE type IS NOT NULL)
SELECT txn_id, list_transform(v, lambda x: CASE WHEN t.type = x THEN 1.0 ELSE 0.0 END::DOUBLE) AS dummies,
       list_transform(v, lambda x: 'type_' || x) AS vocabulary
FROM {DISTINCT_TRANSFERS} t, v
"""


def fitted_preprocessor(spark: SparkSession, data_dir: str, scaling_method: str = "robust"):
    """The preprocessor fitted on labelled training rows of the supplied split."""
    train = rows.training_rows(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir))
    return TxnPreprocessor(scaling_method=scaling_method).fit(train)


def preprocess_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature statistics of the training preprocessor."""
    fitted = fitted_preprocessor(spark, data_dir)
    return spark.createDataFrame(fitted.statistics(),
                                 "position INT, feature STRING, method STRING, centre DOUBLE, scale DOUBLE")


def preprocess_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table for every distinct transaction."""
    fitted = fitted_preprocessor(spark, data_dir)
    txns = rows.distinct_transactions(tables.transfers(spark, data_dir))
    return fitted.transform(txns)


def feature_label_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature list for every distinct transaction, with missing values left null, and the label after it."""
    fitted = fitted_preprocessor(spark, data_dir)
    txns = rows.distinct_transactions(tables.transfers(spark, data_dir))
    return fitted.feature_array(txns, fill_missing=False)


FEATURE_EXPRS = {
    "amount": "CASE WHEN isnan(amount) THEN NULL ELSE amount END",
    "oldbalanceOrg": "CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END",
    "newbalanceOrig": "CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END",
    "oldbalanceDest": "CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END",
    "newbalanceDest": "CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END",
    "balance_change_orig": "CASE WHEN isnan(newbalanceOrig - oldbalanceOrg) THEN NULL ELSE newbalanceOrig - oldbalanceOrg END",
    "balance_change_dest": "CASE WHEN isnan(newbalanceDest - oldbalanceDest) THEN NULL ELSE newbalanceDest - oldbalanceDest END",
    "orig_balance_error": f"{ORIG_ERROR}::DOUBLE",
    "dest_balance_error": f"{DEST_ERROR}::DOUBLE",
}
_FEATS = "(SELECT txn_id, split, isFraud, type, " + ", ".join(
    f"{e} AS {f}" for f, e in FEATURE_EXPRS.items()) + f" FROM {SPLIT_TRANSFERS})"
_FIT_STATS = "(SELECT " + ", ".join(
    f"quantile_cont({f}, 0.5) AS c_{f}, CASE WHEN quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25) = 0 THEN 1.0 "
    f"ELSE quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25) END AS s_{f}" for f in NUMERIC_FEATURES
) + f" FROM {_FEATS} WHERE split = 'train' AND isFraud IN (0, 1))"
_FIT_VOCAB = f"(SELECT list(DISTINCT type ORDER BY type) AS v FROM {_FEATS} WHERE split = 'train' AND isFraud IN (0, 1) AND type IS NOT NULL)"

PREPROCESS_FIT_SQL = (
    f"WITH st AS {_FIT_STATS}, voc AS {_FIT_VOCAB} "
    + " UNION ALL ".join(
        f"SELECT {i + 1}::INTEGER AS position, '{f}' AS feature, 'robust' AS method, c_{f} AS centre, s_{f} AS scale FROM st"
        for i, f in enumerate(NUMERIC_FEATURES))
    + " UNION ALL SELECT (9 + i)::INTEGER, 'type_' || v[i], 'onehot', 0.0, 1.0 FROM voc, range(1, len(v) + 1) r(i)"
)

PREPROCESS_APPLY_SQL = (
    f"WITH st AS {_FIT_STATS}, voc AS {_FIT_VOCAB} SELECT txn_id, "
    + ", ".join(f"({f} - c_{f}) / s_{f} AS {f}" for f in NUMERIC_FEATURES)
    + ", list_transform(v, lambda x: CASE WHEN t.type = x THEN 1.0 ELSE 0.0 END::DOUBLE) AS type_onehot, isFraud"
    + f" FROM {_FEATS} t, st, voc"
)

FEATURE_LABEL_SELECT_SQL = (
    "SELECT txn_id, list_concat([" + ", ".join(NUMERIC_FEATURES) + f"], type_onehot) AS features, isFraud FROM ({PREPROCESS_APPLY_SQL})"
)
