"""Seeded splits and samples with exact sizes.

Each row draws a uniform number keyed by ``(seed, purpose, id)``, so a draw
never depends on partitioning or row order. Choosing "the k rows with the
smallest draws" gives a uniform sample without replacement of exactly k rows;
the ranks come from :mod:`txnrisk.operators.ranking`, which ranks within
fixed ranges of the draw in parallel instead of sorting the table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import uniform
from txnrisk.operators import ranking


def class_quotas(counts: dict, test_size: float = C.TEST_SIZE) -> dict:
    """Training places per class for a stratified split with exact proportions.

    n_test = ceil(test_size * n); class c gets floor(n_train * n_c / n) training
    places, and leftover places go to the largest fractional remainders, ties
    to the smaller label.
    """
    n = sum(counts.values())
    for label, nc in counts.items():
        if nc < 2:
            raise ValueError(f"class {label!r} has {nc} row(s); a stratified split needs at least 2")
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    base = {c: (n_train * nc) // n for c, nc in counts.items()}
    left = n_train - sum(base.values())
    order = sorted(counts, key=lambda c: (-((n_train * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = C.LABEL, test_size: float = C.TEST_SIZE, seed: int = C.SEED,
                     key: str = C.ID) -> DataFrame:
    """Add ``split``: each class keeps its exact share of training rows, chosen uniformly."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = class_quotas(counts, test_size)
    drawn = df.withColumn("_u", uniform(seed, "split", F.col(key)))
    ranked = ranking.global_rank(drawn, [label], "_u", key)
    q = F.create_map(*[x for c, k in quotas.items() for x in (F.lit(c), F.lit(k))])
    split = F.when(F.col("_rank") <= F.element_at(q, F.col(label)), "train").otherwise("test")
    return ranked.withColumn(C.SPLIT, split).drop("_u", "_rank")


def random_split(df: DataFrame, test_size: float = C.TEST_SIZE, seed: int = C.SEED, key: str = C.ID) -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) uniformly chosen rows are 'test', ignoring the label."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    drawn = df.withColumn("_u", uniform(seed, "random_split", F.col(key)))
    ranked = ranking.global_rank(drawn, [], "_u", key)
    return ranked.withColumn(C.SPLIT, F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_u", "_rank")


# Samples up to this size fit one task.
SMALL_SAMPLE = 10_000


def sample_rows(df: DataFrame, k: int, seed: int = C.SEED, purpose: str = "sample", key: str = C.ID,
                group_cols=()) -> DataFrame:
    """Exactly min(k, n) rows (per group) chosen uniformly without replacement."""
    drawn = df.withColumn("_u", uniform(seed, purpose, F.col(key)))
    if not group_cols and k <= SMALL_SAMPLE:
        # The same rows, by keeping the k smallest of each task instead of ranking the table.
        return drawn.orderBy("_u", key).limit(int(k)).drop("_u")
    return ranking.smallest_k(drawn, list(group_cols), "_u", key, int(k)).drop("_u", "_rank")


def undersample(df: DataFrame, label: str = C.LABEL, seed: int = C.SEED, key: str = C.ID,
                minority: int = 1) -> DataFrame:
    """All minority rows plus an equal number of majority rows chosen uniformly without replacement."""
    n_min = df.where(F.col(label) == minority).count()
    majority = sample_rows(df.where(F.col(label) != minority), n_min, seed, "undersample", key)
    return df.where(F.col(label) == minority).unionByName(majority)


def balanced_weights(df: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Per class present: rows and weight = total / (classes x rows in class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    # totals is one row.
    return counts.crossJoin(F.broadcast(totals)).select(
        label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows")).cast("double")).alias("weight"))
