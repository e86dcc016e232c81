"""Queries over the transaction log: balance features, leaky columns and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk import config as C
from txnrisk.functions import balance_deltas as _deltas
from txnrisk.functions import dest_balance_error, orig_balance_error
from txnrisk.operators import features, rows
from txnrisk.plans.sql_common import DEST_ERROR, DISTINCT_TRANSFERS, ORIG_ERROR, RESOLVED_TAGS, SPLIT_TRANSFERS
from txnrisk.sources import tables


def type_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and balance-error counts per transaction type, each transaction once."""
    txns = rows.distinct_transactions(tables.transfers(spark, data_dir))
    return features.type_risk_summary(txns)


TYPE_RISK_SUMMARY_SQL = f"""
SELECT type, count(*)::BIGINT AS rows, count_if(isFraud = 1)::BIGINT AS fraud,
       sum({ORIG_ERROR})::BIGINT AS sender_errors, sum({DEST_ERROR})::BIGINT AS recipient_errors
FROM {DISTINCT_TRANSFERS} GROUP BY type
"""


def balance_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and recipient balance change per transaction."""
    txns = rows.distinct_transactions(tables.transfers(spark, data_dir))
    d = _deltas()
    return txns.select(C.ID, d["balance_change_orig"].alias("balance_change_orig"),
                       d["balance_change_dest"].alias("balance_change_dest"))


BALANCE_DELTAS_SQL = f"""
SELECT txn_id,
  CASE WHEN isnan(newbalanceOrig - oldbalanceOrg) THEN NULL ELSE newbalanceOrig - oldbalanceOrg END AS balance_change_orig,
  CASE WHEN isnan(newbalanceDest - oldbalanceDest) THEN NULL ELSE newbalanceDest - oldbalanceDest END AS balance_change_dest
FROM {DISTINCT_TRANSFERS}
"""


def orig_balance_error_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sender balance-error flag per transaction."""
    txns = rows.distinct_transactions(tables.transfers(spark, data_dir))
    return txns.select(C.ID, orig_balance_error().alias("orig_balance_error"))


ORIG_BALANCE_ERROR_SQL = f"SELECT txn_id, {ORIG_ERROR}::INTEGER AS orig_balance_error FROM {DISTINCT_TRANSFERS}"


def dest_balance_error_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recipient balance-error flag per transaction."""
    txns = rows.distinct_transactions(tables.transfers(spark, data_dir))
    return txns.select(C.ID, dest_balance_error().alias("dest_balance_error"))


DEST_BALANCE_ERROR_SQL = f"SELECT txn_id, {DEST_ERROR}::INTEGER AS dest_balance_error FROM {DISTINCT_TRANSFERS}"


def drop_leaky_columns(spark: SparkSession, data_dir: str, mode: str = "train") -> DataFrame:
    """The delivered log without the upstream flag, account names and (for training) step."""
    return features.drop_leaky_columns(tables.transfers(spark, data_dir), mode=mode)


DROP_LEAKY_COLUMNS_SQL = """
SELECT txn_id, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud, received_at
FROM transfers
"""


def supplied_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's resolved train/test tag and its number of tag rows."""
    out = rows.with_supplied_split(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir))
    return out.select(C.ID, C.SPLIT, "n_tags")


SUPPLIED_SPLIT_SQL = f"""
SELECT t.txn_id, r.split, coalesce(r.n_tags, 0)::BIGINT AS n_tags
FROM (SELECT DISTINCT txn_id FROM transfers) t LEFT JOIN {RESOLVED_TAGS} r USING (txn_id)
"""

SPLIT_FILTER_COLUMNS = ["txn_id", "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
                        "oldbalanceDest", "newbalanceDest", "isFraud"]


def split_filter(spark: SparkSession, data_dir: str, which: str = "test") -> DataFrame:
    """The distinct transactions of one supplied split, any label."""
    if which not in ("train", "test"):
        raise ValueError(f"which must be 'train' or 'test', not {which!r}")
    out = rows.split_rows(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir), (which,),
                          require_label=False)
    return out.select(*SPLIT_FILTER_COLUMNS)


SPLIT_FILTER_SQL = f"""
SELECT {', '.join(SPLIT_FILTER_COLUMNS)} FROM {SPLIT_TRANSFERS} WHERE split = 'test'
"""
