"""Declared schemas and readers for the transaction tables.

Tables live as Parquet under one folder; readers keep the scan lazy so that
Spark pushes filters and column selections into it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSFERS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INCOMING_SCHEMA = T.StructType([f for f in TRANSFERS_SCHEMA.fields if f.name != "isFraud"])

SPLIT_TAGS_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("split", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled transaction log as delivered, repeats included."""
    return read_table(spark, data_dir, "transfers")


def incoming_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, unlabelled transactions as delivered, repeats included."""
    return read_table(spark, data_dir, "incoming_transfers")


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied train/test tags as delivered."""
    return read_table(spark, data_dir, "split_tags")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, because every
    executor can reach it. When the setting is missing on a local master, a
    fresh folder is made and registered as the checkpoint folder; on a cluster
    a missing setting is an error, since a machine-local folder would be wrong.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="txnrisk-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root, for one run's outputs."""
    return join_path(shared_root(spark), "txnrisk", f"{purpose}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder below the shared root that is the same for the same ``key``."""
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return join_path(shared_root(spark), "txnrisk", purpose, digest)


def fingerprint(df: DataFrame) -> str:
    """A digest of a table's contents that doesn't depend on the order of its rows.

    Adds up one hash for each row, repeats included. Hashes skip nulls, so every
    row is hashed together with the places of its nulls.
    """
    row = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
    n, total = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
    return f"{n}-{total}"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI, for Python-side file access."""
    return path[len("file:") :] if path.startswith("file:") else path
