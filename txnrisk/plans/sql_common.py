"""SQL fragments shared by the SQL statements that define the queries' results.

The fragments read the views ``transfers``, ``split_tags`` and
``incoming_transfers`` and are written for DuckDB.
"""

# One row per transaction id (re-deliveries are verbatim copies).
DISTINCT_TRANSFERS = "(SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"

# Resolved supplied split per tagged id.
RESOLVED_TAGS = """(SELECT txn_id,
    CASE WHEN count_if(lower(trim(split)) = 'train') = count(*) THEN 'train'
         WHEN count_if(lower(trim(split)) = 'test') = count(*) THEN 'test' END AS split,
    count(*) AS n_tags
  FROM split_tags GROUP BY txn_id)"""

SPLIT_TRANSFERS = f"(SELECT t.*, r.split FROM {DISTINCT_TRANSFERS} t LEFT JOIN {RESOLVED_TAGS} r USING (txn_id))"

ORIG_ERROR = """(CASE WHEN type IN ('CASH-OUT', 'TRANSFER') AND (
    amount IS NULL OR isnan(amount) OR oldbalanceOrg IS NULL OR isnan(oldbalanceOrg)
    OR newbalanceOrig IS NULL OR isnan(newbalanceOrig)
    OR newbalanceOrig - oldbalanceOrg <> -amount) THEN 1 ELSE 0 END)"""

DEST_ERROR = """(CASE WHEN type IN ('CASH-IN', 'TRANSFER') AND (
    amount IS NULL OR isnan(amount) OR oldbalanceDest IS NULL OR isnan(oldbalanceDest)
    OR newbalanceDest IS NULL OR isnan(newbalanceDest)
    OR newbalanceDest - oldbalanceDest <> amount) THEN 1 ELSE 0 END)"""

FIXED_SCORE = f"""(CAST(300 * {ORIG_ERROR} + 400 * {DEST_ERROR}
    + least(floor(CASE WHEN amount IS NULL OR isnan(amount) OR amount < 0 THEN 0 ELSE amount END / 2000), 300)
    AS DOUBLE) / 1000)"""

# Labelled test rows with the fixed score.
TEST_SCORES = f"""(SELECT txn_id, isFraud AS label, {FIXED_SCORE} AS score
  FROM {SPLIT_TRANSFERS} WHERE split = 'test' AND isFraud IN (0, 1))"""
