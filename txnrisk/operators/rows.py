"""Row selection shared by the jobs: de-duplication and train/test assignment.

Re-deliveries share a ``txn_id`` and are equal in every column, so one
aggregate keyed on ``txn_id`` removes them. Supplied split tags are resolved
with another aggregate on the same key, so the join between the two reuses
the hash partitioning both aggregates produce and adds no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import normalised_tag


def distinct_transactions(df: DataFrame, key: str = C.ID) -> DataFrame:
    """One row per transaction id; verbatim re-deliveries count once."""
    return df.dropDuplicates([key])


def resolve_split_tags(tags: DataFrame, key: str = C.ID, tag: str = C.SPLIT) -> DataFrame:
    """One row per tagged id: ``split`` is 'train' or 'test' when every tag agrees, else null.

    Tags are trimmed and lower-cased first. A null tag, any other value, or a
    mix of both values leaves the split null. ``n_tags`` counts tag rows.
    """
    t = normalised_tag(F.col(tag))
    agg = tags.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_tags"),
        F.count_if(t == "train").alias("_n_train"),
        F.count_if(t == "test").alias("_n_test"),
    )
    split = F.when(F.col("_n_train") == F.col("n_tags"), "train").when(F.col("_n_test") == F.col("n_tags"), "test")
    return agg.select(key, split.alias(C.SPLIT), "n_tags")


def with_supplied_split(txns: DataFrame, tags: DataFrame, key: str = C.ID) -> DataFrame:
    """Distinct transactions with their resolved ``split`` (null when unresolved) and ``n_tags``."""
    resolved = resolve_split_tags(tags, key)
    out = distinct_transactions(txns, key).join(resolved, key, "left")
    return out.withColumn("n_tags", F.coalesce(F.col("n_tags"), F.lit(0).cast("long")))


def labelled(df: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(C.CLASS_VALUES))


def split_rows(txns: DataFrame, tags: DataFrame, which=("train", "test"), require_label: bool = True) -> DataFrame:
    """Distinct transactions whose supplied split is in ``which``; labelled ones unless told otherwise."""
    out = with_supplied_split(txns, tags).where(F.col(C.SPLIT).isin(list(which)))
    return labelled(out) if require_label else out


def training_rows(txns: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct, labelled transactions whose tags all read train."""
    return split_rows(txns, tags, ("train",))


def test_rows(txns: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct, labelled transactions whose tags all read test."""
    return split_rows(txns, tags, ("test",))


def matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Feature arrays of equal length as the rows of a matrix."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
