"""Queries that split, sample and weight the labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import rows, sampling
from txnrisk.plans.sql_common import SPLIT_TRANSFERS
from txnrisk.sources import tables


def _labelled(spark, data_dir) -> DataFrame:
    return rows.labelled(rows.distinct_transactions(tables.transfers(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split with exact class proportions."""
    return sampling.stratified_split(_labelled(spark, data_dir).select(C.ID, C.LABEL)).select(C.ID, C.LABEL, C.SPLIT)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split that ignores the label."""
    return sampling.random_split(_labelled(spark, data_dir).select(C.ID, C.LABEL)).select(C.ID, C.LABEL, C.SPLIT)


def _split_ids(spark, data_dir, which: str, labelled_only: bool) -> DataFrame:
    out = rows.with_supplied_split(tables.transfers(spark, data_dir), tables.split_tags(spark, data_dir))
    out = out.where(F.col(C.SPLIT) == which)
    return rows.labelled(out) if labelled_only else out


def explain_sample(spark: SparkSession, data_dir: str, max_samples: int = C.EXPLAIN_ROWS, txn_id: int | None = None,
                   seed: int = C.SEED) -> DataFrame:
    """Test transactions to explain: a seeded sample of ``max_samples``, or the one ``txn_id``."""
    test = _split_ids(spark, data_dir, "test", labelled_only=False).select(C.ID)
    if txn_id is not None:
        return test.where(F.col(C.ID) == F.lit(txn_id))
    return sampling.sample_rows(test, max_samples, seed, "explain")


def background_sample(spark: SparkSession, data_dir: str, size: int = C.BACKGROUND_ROWS, seed: int = C.SEED) -> DataFrame:
    """Seeded training transactions used as the baseline of model-agnostic explanations."""
    train = _split_ids(spark, data_dir, "train", labelled_only=True).select(C.ID)
    return sampling.sample_rows(train, size, seed, "background")


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud training row plus as many normal training rows, chosen at random."""
    train = _split_ids(spark, data_dir, "train", labelled_only=True).select(C.ID, C.LABEL)
    return sampling.undersample(train)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced per-class weights of the training rows."""
    train = _split_ids(spark, data_dir, "train", labelled_only=True).select(C.ID, C.LABEL)
    return sampling.balanced_weights(train)


CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT isFraud, count(*) AS rows FROM {SPLIT_TRANSFERS} WHERE split = 'train' AND isFraud IN (0, 1) GROUP BY isFraud)
SELECT isFraud, rows::BIGINT AS rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows)::DOUBLE AS weight FROM c
"""
