"""DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.session import ship_package

#: Rows that one task sorts at a time in ``running_sum``.
ROWS_PER_RANGE = 1_000_000


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package shipped to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def draw(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the row's values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def list_column(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column without nulls, and where each row's values begin and end."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


def running_sum(df: DataFrame, groups: list[str], place: str, ties: list[str], amount: str, total: str,
                rows: int | None = None) -> DataFrame:
    """Add ``total``: the sum of ``amount`` up to and including the row, in order of ``place`` within its group.

    ``place`` lies in [0, 1) and is spread about evenly, so fixed cuts give
    ranges of similar size. Each range is summed by a task of its own, however
    large its group is; the sums of earlier ranges come from a table with one
    row for each group and range. ``rows`` saves counting ``df``.
    """
    rows = df.count() if rows is None else rows
    ranges = max(1, math.ceil(rows / ROWS_PER_RANGE), df.sparkSession.sparkContext.defaultParallelism)
    # A struct with nulls in it equals another one, so both the window and the join use these plain keys,
    # and the rows move once for the two.
    keys = ["__group", "__range"]
    cut = df.withColumns({"__group": F.struct(F.lit(0), *groups), "__range": F.least(F.floor(F.col(place) * ranges), F.lit(ranges - 1)).cast("int")})
    before = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(*keys).agg(F.sum(amount).alias("__sum")).select(*keys, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*keys).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.withColumn("__within", F.sum(amount).over(within)).join(offsets, keys)
            .withColumn(total, F.col("__within") + F.col("__offset")).drop(*keys, "__within", "__offset"))
