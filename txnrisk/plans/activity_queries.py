"""Account activity over the whole log, money trails, fraud rings, and drift of new traffic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import clean_money
from txnrisk.operators import ranking, rows
from txnrisk.operators.components import components
from txnrisk.operators.preprocess import NUMERIC_FEATURES, derived_features
from txnrisk.plans.preprocess_queries import FEATURE_EXPRS
from txnrisk.plans.sql_common import SPLIT_TRANSFERS
from txnrisk.session import reuse
from txnrisk.sources import tables


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Old and new transactions as one log in which each id counts once."""
    both = [t(spark, data_dir).select(C.ID, *cols) for t in (tables.transfers, tables.incoming_transfers)]
    return rows.distinct_transactions(reduce(DataFrame.unionByName, both))


_LOG = """(SELECT txn_id, step, type, nameOrig, nameDest, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM (SELECT * EXCLUDE (isFraud) FROM transfers UNION ALL BY NAME SELECT * FROM incoming_transfers)
  QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"""


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and their total amount for each sender and hour with any, the input to velocity features."""
    log = _log(spark, data_dir, "nameOrig", C.STEP, "amount").where(F.col("nameOrig").isNotNull() & F.col(C.STEP).isNotNull())
    return log.groupBy(F.col("nameOrig").alias("account"), C.STEP).agg(
        F.count(F.lit(1)).alias("txn_count"), F.coalesce(F.sum(clean_money(F.col("amount"))), F.lit(0.0)).alias("amount_total"))


ACCOUNT_ACTIVITY_SQL = f"""
SELECT nameOrig AS account, step, count(*)::BIGINT AS txn_count, coalesce(sum(amount), 0)::DOUBLE AS amount_total
FROM {_LOG} WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig, step
"""


def cashout_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transfer, the receiver's first cash-out in the same hour or later.

    Transfers by receiver and cash-outs by sender meet in one pass over each
    account, from its last hour to its first, that carries the next cash-out.
    """
    log = _log(spark, data_dir, C.STEP, C.TYPE, "nameOrig", "nameDest", "amount").where(F.col(C.TYPE).isin("TRANSFER", "CASH-OUT"))
    is_out = F.col(C.TYPE) == "CASH-OUT"
    events = log.select(C.ID, F.when(is_out, F.col("nameOrig")).otherwise(F.col("nameDest")).alias("account"), C.STEP,
                        clean_money(F.col("amount")).alias("amount"), is_out.alias("is_out")).dropna(subset=["account", C.STEP])
    from_here = Window.partitionBy("account").orderBy(F.col(C.STEP).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.min(F.when(F.col("is_out"), F.struct(C.STEP, C.ID, "amount"))).over(from_here)
    found = events.withColumn("out", following).where(~F.col("is_out") & F.col("out").isNotNull())
    return found.select(C.ID, "account", C.STEP, "amount", F.col(f"out.{C.ID}").alias("cashout_txn_id"),
                        F.col("out.amount").alias("cashout_amount"), (F.col(f"out.{C.STEP}") - F.col(C.STEP)).alias("hours"))


CASHOUT_TRAIL_SQL = f"""
SELECT t.txn_id, t.nameDest AS account, t.step, t.amount, c.txn_id AS cashout_txn_id, c.amount AS cashout_amount, c.step - t.step AS hours
FROM {_LOG} t JOIN {_LOG} c ON c.nameOrig = t.nameDest AND c.step >= t.step
WHERE t.type = 'TRANSFER' AND c.type = 'CASH-OUT'
QUALIFY row_number() OVER (PARTITION BY t.txn_id ORDER BY c.step, c.txn_id) = 1
"""


def velocity_features(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """For each transaction, how much its sender sent and its recipient received in the ``hours`` before its own.

    Windows run over hourly totals, a row for each account and hour, so that an
    account with very many transactions is no larger than any other.
    """
    log = reuse(_log(spark, data_dir, C.STEP, "nameOrig", "nameDest", "amount"))
    out = log.select(C.ID, C.STEP, "nameOrig", "nameDest")
    for role, account in (("sender", "nameOrig"), ("recipient", "nameDest")):
        before = Window.partitionBy(account).orderBy(C.STEP).rangeBetween(-hours, -1)
        hourly = log.dropna(subset=[account, C.STEP]).groupBy(account, C.STEP).agg(
            F.count(F.lit(1)).alias("n"), F.sum(clean_money(F.col("amount"))).alias("total"))
        past = hourly.select(account, C.STEP, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{role}_count"),
                             F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias(f"{role}_amount"))
        out = out.join(past, [account, C.STEP], "left")
    return out.select(C.ID, "sender_count", "sender_amount", "recipient_count", "recipient_amount")


_PAST = """SELECT l.txn_id, count(p.txn_id) AS n, coalesce(sum(p.amount), 0)::DOUBLE AS total
  FROM log l LEFT JOIN log p ON p.{account} = l.{account} AND p.step BETWEEN l.step - 24 AND l.step - 1
  WHERE l.{account} IS NOT NULL AND l.step IS NOT NULL GROUP BY l.txn_id"""
VELOCITY_FEATURES_SQL = f"""
WITH log AS MATERIALIZED (SELECT * FROM {_LOG}),
s AS ({_PAST.format(account="nameOrig")}), r AS ({_PAST.format(account="nameDest")})
SELECT txn_id, s.n AS sender_count, s.total AS sender_amount, r.n AS recipient_count, r.total AS recipient_amount
FROM log LEFT JOIN s USING (txn_id) LEFT JOIN r USING (txn_id)
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that frauds connect, directly or through others, with their ring and its frauds.

    A ring bears its smallest account name.
    """
    known = rows.distinct_transactions(tables.transfers(spark, data_dir).select(C.ID, C.LABEL, "nameOrig", "nameDest", "amount"))
    frauds = reuse(known.where(F.col(C.LABEL) == 1).dropna(subset=["nameOrig", "nameDest"]))
    linked = components(frauds.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b")))
    accounts = frauds.select(F.explode(F.array("nameOrig", "nameDest")).alias("account")).distinct()
    members = reuse(accounts.join(linked, F.col("account") == F.col("node"), "left")
                    .select("account", F.coalesce("component", "account").alias("ring")))
    money = frauds.join(members, F.col("nameOrig") == F.col("account")).groupBy("ring").agg(
        F.count(F.lit(1)).alias("ring_frauds"), F.coalesce(F.sum(clean_money(F.col("amount"))), F.lit(0.0)).alias("ring_amount"))
    sizes = members.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_accounts"))
    return members.join(sizes.join(money, "ring"), "ring").select("account", "ring", "ring_accounts", "ring_frauds", "ring_amount")


FRAUD_RINGS_SQL = """
WITH RECURSIVE frauds AS MATERIALIZED (
  SELECT nameOrig, nameDest, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
  WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
ends AS (SELECT nameOrig AS a, nameDest AS b FROM frauds UNION SELECT nameDest, nameOrig FROM frauds),
reach AS (SELECT a, a AS b FROM ends UNION SELECT reach.a, ends.b FROM reach JOIN ends ON reach.b = ends.a),
members AS (SELECT a AS account, min(b) AS ring, count(*) AS ring_accounts FROM reach GROUP BY a),
money AS (SELECT ring, count(*) AS ring_frauds, coalesce(sum(amount), 0)::DOUBLE AS ring_amount
  FROM frauds JOIN members ON account = nameOrig GROUP BY ring)
SELECT account, ring, ring_accounts, ring_frauds, ring_amount FROM members JOIN money USING (ring)
"""


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of new traffic lies from the rows that the models were trained on.

    ``distance`` is the largest gap between the two cumulative distributions
    for a number, and half the sum of the gaps in share for the type.
    """
    old = derived_features(rows.training_rows(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir)), keep=())
    new = derived_features(rows.distinct_transactions(tables.incoming_transfers(spark, data_dir)), keep=())
    both = old.withColumn("is_new", F.lit(0)).unionByName(new.withColumn("is_new", F.lit(1)))
    values = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("number"), F.lit(None).cast("string").alias("word")) for f in NUMERIC_FEATURES]
    values.append(F.struct(F.lit(C.TYPE).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(C.TYPE).alias("word")))
    # One row for each distinct value of each feature from here on.
    counts = reuse(both.select("is_new", F.inline(F.array(*values))).groupBy("feature", "number", "word").agg(
        F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new")))
    missing = F.col("number").isNull() & F.col("word").isNull()
    totals = counts.groupBy("feature").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        *[F.coalesce(F.sum(F.when(missing, F.col(s))), F.lit(0)).alias(f"{s}_null") for s in ("old", "new")])
    share = lambda side, n: F.try_divide(F.col(n).cast("double"), (F.col(f"{side}_rows") - F.col(f"{side}_null")).cast("double"))
    cumulated = ranking.running_totals(counts.where("number is not null").select("feature", "number", "old", "new"), ["feature"], ["number"], ["old", "new"])
    numbers = cumulated.join(totals, "feature").groupBy("feature").agg(F.max(F.abs(share("old", "cum_old") - share("new", "cum_new"))).alias("distance"))
    words = counts.where("word is not null").join(totals, "feature").groupBy("feature").agg((F.sum(F.abs(share("old", "old") - share("new", "new"))) / 2).alias("distance"))
    return totals.join(numbers.unionByName(words), "feature", "left").select(
        "feature", "old_rows", "new_rows", F.try_divide(F.col("old_null").cast("double"), F.col("old_rows").cast("double")).alias("old_missing"),
        F.try_divide(F.col("new_null").cast("double"), F.col("new_rows").cast("double")).alias("new_missing"), "distance")


# Parquet statistics leave NaN out, and DuckDB then takes isnan for false; the text of a number doesn't mislead it.
_FEATURES = ", ".join(f"{e} AS {f}" for f, e in FEATURE_EXPRS.items()).replace("isnan(", "'nan' = concat(")
_SIDES = "SELECT 0 AS is_new, {cols} FROM " + SPLIT_TRANSFERS + """ WHERE split = 'train' AND isFraud IN (0, 1)
  UNION ALL SELECT 1, {cols} FROM (SELECT * FROM incoming_transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"""
_VALUES = " UNION ALL ".join(f"SELECT is_new, '{f}' AS feature, {f} AS number, NULL::VARCHAR AS word FROM sides" for f in NUMERIC_FEATURES)
DRIFT_REPORT_SQL = f"""
WITH sides AS ({_SIDES.format(cols=f"{_FEATURES}, type")}),
counts AS (SELECT feature, number, word, count_if(is_new = 0) AS o, count_if(is_new = 1) AS n
  FROM ({_VALUES} UNION ALL SELECT is_new, 'type', NULL, type FROM sides) GROUP BY ALL),
totals AS (SELECT feature, sum(o)::BIGINT AS old_rows, sum(n)::BIGINT AS new_rows,
  coalesce(sum(o) FILTER (number IS NULL AND word IS NULL), 0) AS o0, coalesce(sum(n) FILTER (number IS NULL AND word IS NULL), 0) AS n0
  FROM counts GROUP BY feature),
gaps AS (SELECT feature, word,
  CASE WHEN word IS NULL THEN abs(sum(o) OVER w / nullif(old_rows - o0, 0) - sum(n) OVER w / nullif(new_rows - n0, 0))
       ELSE abs(o / nullif(old_rows - o0, 0) - n / nullif(new_rows - n0, 0)) END AS gap
  FROM counts JOIN totals USING (feature) WHERE number IS NOT NULL OR word IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY number))
SELECT feature, old_rows, new_rows, (o0 / old_rows)::DOUBLE AS old_missing, (n0 / new_rows)::DOUBLE AS new_missing,
  (SELECT CASE WHEN totals.feature = 'type' THEN sum(gap) / 2 ELSE max(gap) END FROM gaps WHERE gaps.feature = totals.feature)::DOUBLE AS distance
FROM totals
"""
