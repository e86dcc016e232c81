"""Queries that profile and validate the delivered transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnrisk import config as C
from txnrisk.operators import quality, rows
from txnrisk.plans.sql_common import SPLIT_TRANSFERS
from txnrisk.sources import tables

_COLS = [f.name for f in tables.TRANSFERS_SCHEMA.fields]
_DOUBLES = {f.name for f in tables.TRANSFERS_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"({c} IS NULL)"


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct transactions, and normal and fraud counts of the delivered log."""
    return quality.dataset_profile(tables.transfers(spark, data_dir))


DATASET_PROFILE_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT txn_id)::BIGINT AS n_txn, 13::INTEGER AS n_columns,
  count_if(isFraud = 0)::BIGINT AS n_normal, count_if(isFraud = 1)::BIGINT AS n_fraud,
  CASE WHEN count_if(isFraud IN (0, 1)) = 0 THEN NULL
       ELSE count_if(isFraud = 1)::DOUBLE / count_if(isFraud IN (0, 1)) END AS fraud_rate
FROM transfers
"""


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the delivered log, then in total."""
    return quality.missing_cells(tables.transfers(spark, data_dir))


MISSING_COUNT_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"count_if({_missing_sql(c)})::BIGINT AS m{i}" for i, c in enumerate(_COLS))
    + " FROM transfers) "
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, m{i} AS missing FROM m"
                         for i, c in enumerate(_COLS))
    + " UNION ALL SELECT 'total', 0::INTEGER, ("
    + " + ".join(f"m{i}" for i in range(len(_COLS)))
    + ")::BIGINT FROM m"
)


def check_missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing cells per column against the configured limit of 0.1."""
    return quality.missing_ratio(tables.transfers(spark, data_dir))


CHECK_MISSING_RATIO_SQL = (
    "WITH m AS (SELECT count(*) AS n, "
    + ", ".join(f"count_if({_missing_sql(c)})::BIGINT AS m{i}" for i, c in enumerate(_COLS))
    + " FROM transfers) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, m{i} AS missing, CASE WHEN n = 0 THEN 0.0 ELSE m{i}::DOUBLE / n END AS ratio, "
        f"(CASE WHEN n = 0 THEN 0.0 ELSE m{i}::DOUBLE / n END) > 0.1 AS exceeds FROM m"
        for i, c in enumerate(_COLS))
)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value overall and per supplied split, with each split's fraud rate."""
    txns = rows.with_supplied_split(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir))
    return quality.class_distribution(txns)


CLASS_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT split, isFraud FROM {SPLIT_TRANSFERS}),
c AS (SELECT 'all' AS split, isFraud, count(*) AS rows FROM s GROUP BY isFraud
      UNION ALL SELECT split, isFraud, count(*) FROM s WHERE split IS NOT NULL GROUP BY split, isFraud)
SELECT split, isFraud, rows::BIGINT AS rows,
  sum(CASE WHEN isFraud = 1 THEN rows ELSE 0 END) OVER (PARTITION BY split)::DOUBLE
    / nullif(sum(CASE WHEN isFraud IN (0, 1) THEN rows END) OVER (PARTITION BY split), 0) AS fraud_rate
FROM c
"""


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of each configured required column; fails naming every absent one."""
    report = quality.required_columns(tables.transfers(spark, data_dir))
    return spark.createDataFrame(report, "position INT, column_name STRING, present BOOLEAN")


REQUIRED_COLUMNS_SQL = """
SELECT * FROM (VALUES (1, 'type', true), (2, 'amount', true), (3, 'isFraud', true),
  (4, 'nameOrig', true), (5, 'nameDest', true)) AS t(position, column_name, present)
"""


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, categorical or other role of each input column, by type."""
    roles = quality.column_roles(tables.transfers(spark, data_dir))
    return spark.createDataFrame(roles, "column_name STRING, position INT, role STRING")


COLUMN_ROLES_SQL = """
SELECT column_name, (column_index)::INTEGER AS position,
  CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT') THEN 'numeric'
       WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS role
FROM duckdb_columns() WHERE table_name = 'transfers' AND column_name NOT IN ('txn_id', 'isFraud', 'split')
"""


def check_amount_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with a negative amount, against the configured minimum of 0."""
    return quality.check_amount_min(tables.transfers(spark, data_dir))


CHECK_AMOUNT_MIN_SQL = """
SELECT count_if(amount < 0 AND NOT isnan(amount))::BIGINT AS bad_rows, count(*)::BIGINT AS total_rows,
  min(CASE WHEN NOT isnan(amount) THEN amount END) AS min_amount,
  count_if(amount < 0 AND NOT isnan(amount)) = 0 AS passed
FROM transfers
"""


def check_class_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per label value that is null or outside 0 and 1."""
    return quality.check_class_values(tables.transfers(spark, data_dir))


CHECK_CLASS_VALUES_SQL = """
SELECT isFraud, count(*)::BIGINT AS rows FROM transfers
WHERE isFraud IS NULL OR isFraud NOT IN (0, 1) GROUP BY isFraud
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All configured data checks with their failing rows, ratios and verdicts."""
    return quality.validation_report(tables.transfers(spark, data_dir))


VALIDATION_REPORT_SQL = (
    "WITH m AS (SELECT count(*) AS n, count_if(amount < 0 AND NOT isnan(amount)) AS amount_min, "
    "count_if(isFraud IS NULL OR isFraud NOT IN (0, 1)) AS class_values, "
    + ", ".join(f"count_if({_missing_sql(c)}) AS m{i}" for i, c in enumerate(_COLS))
    + " FROM transfers), r AS ("
    + " UNION ALL ".join(f"SELECT 'required' AS check, '{c}' AS column_name, 0::BIGINT AS bad_rows, n FROM m"
                         for c in C.REQUIRED_COLUMNS)
    + " UNION ALL SELECT 'amount_min', 'amount', amount_min, n FROM m"
    + " UNION ALL SELECT 'class_values', 'isFraud', class_values, n FROM m UNION ALL "
    + " UNION ALL ".join(f"SELECT 'missing_ratio', '{c}', m{i}, n FROM m" for i, c in enumerate(_COLS))
    + ") SELECT \"check\", column_name, bad_rows::BIGINT AS bad_rows, "
    "CASE WHEN n = 0 THEN 0.0 ELSE bad_rows::DOUBLE / n END AS ratio, "
    "CASE WHEN \"check\" = 'missing_ratio' THEN (CASE WHEN n = 0 THEN 0.0 ELSE bad_rows::DOUBLE / n END) <= 0.1 "
    "ELSE bad_rows = 0 END AS passed FROM r"
)
