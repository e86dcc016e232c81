"""Uniform shuffle of a table into shards of exact size.

Dealing rows to shards at random gives shards of unequal size, and sorting the
whole table by a random key needs a global sort. Here the rows lie in
partitions, and a *communication matrix* says how many rows each partition sends
to each shard. Drawn from the multivariate hypergeometric distribution, the
matrix has the law that a uniform permutation of all rows would give, with
exact row and column sums. Each partition then permutes its rows and deals them
out by its row of the matrix, and each shard permutes what it received.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import draw, running_sum

#: Rows of a partition, on average; one task permutes a partition.
ROWS_PER_PARTITION = 500_000


def hypergeometric(marked: int, others: int, drawn: int, rng: random.Random) -> int:
    """How many of ``drawn`` items, taken without replacement, are among the ``marked`` ones.

    Adds up the probabilities outward from the mode until they pass a uniform
    draw, which takes a number of steps near the standard deviation.
    """
    low, high = max(0, drawn - others), min(marked, drawn)
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (marked + others + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    peak = math.exp(choose(marked, mode) + choose(others, drawn - mode) - choose(marked + others, drawn))
    left = rng.random() - peak
    down, up, p_down, p_up = mode, mode, peak, peak
    while left > 0 and (p_down > 0 or p_up > 0):
        p_up = p_up * (marked - up) * (drawn - up) / ((up + 1) * (others - drawn + up + 1)) if up < high else 0.0
        up += 1
        left -= p_up
        if left <= 0:
            return up
        p_down = p_down * down * (others - drawn + down) / ((marked - down + 1) * (drawn - down + 1)) if down > low else 0.0
        down -= 1
        left -= p_down
        if left <= 0:
            return down
    return mode


def communication_matrix(partitions: list[int], shards: list[int], rng: random.Random) -> list[list[int]]:
    """Rows that each partition sends to each shard; sums give ``partitions`` and ``shards``."""
    room, matrix = list(shards), []
    for rows in partitions:
        open_room, line = sum(room), []
        for j, free in enumerate(room):
            open_room -= free
            line.append(hypergeometric(free, open_room, rows, rng))
            rows -= line[-1]
            room[j] -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 5) -> DataFrame:
    """All rows of ``df`` with ``shard`` and ``slot``, a uniform shuffle into shards of equal size.

    Shards are numbered from 0, their row counts differ by one at most, and
    slots run from 0 without gaps within each shard. Columns of ``df`` with
    these two names are replaced. Rows may hold nulls and may repeat; equal rows
    get different slots. The result depends on the rows' contents and ``seed``
    alone, not on how the table is stored.
    """
    rows = df.drop("shard", "slot")
    keyed = rows.withColumns({"__key0": F.xxhash64(*rows.columns), "__key1": F.xxhash64(F.lit(seed), *rows.columns)})
    n = rows.count()
    n_partitions = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    placed = keyed.withColumn("__partition", F.pmod(F.xxhash64(F.lit(seed + 1), "__key0", "__key1"), F.lit(n_partitions)).cast("int"))

    # The driver sees one count for each partition and draws the matrix from them.
    counts = {r[0]: r[1] for r in placed.groupBy("__partition").count().collect()}
    names = sorted(counts)
    sizes = [n // n_shards + (i < n % n_shards) for i in range(n_shards)]
    matrix = communication_matrix([counts[p] for p in names], sizes, random.Random(seed))
    ends = [(p, list(accumulate(line))) for p, line in zip(names, matrix, strict=True)]
    deal = df.sparkSession.createDataFrame(ends, "__p int, __ends array<long>")

    permuted = Window.partitionBy("__partition").orderBy(draw(seed + 2, "__key0", "__key1"), "__key0", "__key1")
    dealt = (placed.withColumn("__rank", F.row_number().over(permuted)).join(deal, F.col("__partition") == F.col("__p"))
             .withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__rank"))))
             .withColumns({"__place": draw(seed + 3, "__key0", "__key1"), "__one": F.lit(1)}))
    slots = running_sum(dealt, ["shard"], "__place", ["__key0", "__key1", "__rank", "__partition"], "__one", "__slot", n)
    return slots.select(*rows.columns, "shard", (F.col("__slot") - 1).alias("slot"))
