"""Ingestion: discover transaction CSV exports, stage them into the raw zone and profile them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import config as C
from txnrisk.functions import is_missing
from txnrisk.sources import files
from txnrisk.sources.tables import TRANSFERS_SCHEMA


def csv_scan(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """A transaction CSV export with a header, read with the declared schema or with inferred types."""
    return files.read_csv(spark, path, TRANSFERS_SCHEMA, infer=infer)


def csv_discover(spark: SparkSession, root: str, first_only: bool = False) -> DataFrame:
    """Every ``*.csv`` file at any depth under ``root`` with its data-row count."""
    return files.discover_csv(spark, root, first_only)


def raw_stage(spark: SparkSession, df: DataFrame, raw_dir: str, fmt: str = "csv") -> DataFrame:
    """Rewrite ``df`` into the raw zone (replacing an earlier run) and return the staged copy read back."""
    files.stage_raw(df, raw_dir, fmt)
    return files.read_raw(spark, raw_dir, fmt, TRANSFERS_SCHEMA)


def profile_with_missing(df: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Rows, columns, normal and fraud counts, and missing cells over all columns, in one pass."""
    missing = [F.when(is_missing(F.col(f.name), f.dataType if isinstance(f.dataType, T.DoubleType)
                                 else T.StringType()), 1).otherwise(0) for f in df.schema.fields]
    per_row = sum(missing[1:], missing[0]) if missing else F.lit(0)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 0).alias("n_normal"),
                 F.count_if(F.col(label) == 1).alias("n_fraud"), F.sum(per_row).cast("long").alias("n_missing"))
    return agg.select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"), "n_normal", "n_fraud",
                      F.coalesce("n_missing", F.lit(0).cast("long")).alias("n_missing"))


def ingest_job(spark: SparkSession, root: str, raw_dir: str, fmt: str = "csv") -> DataFrame:
    """Read every CSV export under ``root`` with the declared schema, stage it, and profile the staged rows.

    The raw zone is written with overwrite, so a rerun after a stop leaves
    exactly one copy of the input.
    """
    found = files.read_csv(spark, root, TRANSFERS_SCHEMA, recursive=True, glob="*.csv")
    staged = raw_stage(spark, found, raw_dir, fmt)
    return profile_with_missing(staged)
