from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, texts
from txnrisk.llm.frames import running_sum
from txnrisk.llm.mixing import mix_sources, source_targets
from txnrisk.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def shared_out(sizes: list[int], weights: tuple[int, ...], share: float, repeats: int) -> list[float]:
    """Give every open source its part by weight, close those above their limit, and start again."""
    limits, closed = [repeats * s for s in sizes], set()
    while True:
        left = share * sum(sizes) - sum(limits[i] for i in closed)
        open_weight = sum(weights[i % 3] for i in range(len(sizes)) if i not in closed)
        targets = [limits[i] if i in closed else left * weights[i % 3] / open_weight for i in range(len(sizes))]
        above = {i for i in range(len(sizes)) if i not in closed and targets[i] > limits[i]}
        if not above:
            return targets
        closed |= above


@pytest.mark.parametrize("sizes", [[100, 100, 100], [5, 1000, 40, 40, 0, 7], [10], [3, 900, 900]])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = [(f"s{i}" if i else "A", s) for i, s in enumerate(sizes[:-1])] + [(None, sizes[-1])]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, source_size long"), (3, 1, 2), 1.5, 2).collect()}
    assert [got[s] for s, _ in rows] == pytest.approx(shared_out(sizes, (3, 1, 2), 1.5, 2))


def test_sources_are_served_near_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, "big" if i % 2 else f"s{i % 5}" if i % 7 else None, rng.randrange(1, 60)) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (4000, "big", 0), (4001, "big", None)], "doc_id long, source string, size long")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) + 2
    taken, target = Counter(), {}
    for r in got:
        assert r.copies in (0, 1, 2)
        taken[r.source] += r.copies * (r["size"] or 0)
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 120 for s, t in target.items())
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    assert mix_sources(docs.limit(0)).count() == 0


def test_running_sum_over_many_ranges(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("g"), F.lit(2).alias("x"), F.expr("(id * 37 % 500) / 500").alias("place"))
    got = running_sum(rows, ["g"], "place", ["id"], "x", "total", rows=50_000_000).collect()
    for g in range(3):
        assert [r.total for r in sorted((r for r in got if r.g == g), key=lambda r: r.place)] == [2 * i + 2 for i in range(sum(r.g == g for r in got))]


@pytest.mark.parametrize(("copies", "n_shards"), [(1, 5), (3, 24), (1, 100)])
def test_shards_are_exact_and_hold_every_row(spark, copies, n_shards):
    docs = documents(spark, copies=copies)
    got = shuffle_into_shards(docs, n_shards).collect()
    n = len(texts()) * copies
    sizes = Counter(r.shard for r in got)
    assert len(got) == n
    assert sorted(sizes[s] for s in range(n_shards)) == sorted(n // n_shards + (i < n % n_shards) for i in range(n_shards))
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s in sizes for i in range(sizes[s])}
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())


def test_empty_table_has_no_shards(spark):
    assert shuffle_into_shards(documents(spark).limit(0), 4).count() == 0


def test_matrix_has_exact_sums_and_the_right_law():
    rng = random.Random(8)
    matrix = communication_matrix([5, 0, 70, 25], [33, 33, 34], rng)
    assert [sum(r) for r in matrix] == [5, 0, 70, 25]
    assert [sum(c) for c in zip(*matrix, strict=True)] == [33, 33, 34]
    draws = [hypergeometric(12, 28, 10, rng) for _ in range(20_000)]
    mean, variance = 10 * 12 / 40, 10 * (12 / 40) * (28 / 40) * (30 / 39)
    assert sum(draws) / len(draws) == pytest.approx(mean, abs=0.04)
    assert sum((d - mean) ** 2 for d in draws) / len(draws) == pytest.approx(variance, rel=0.05)
    assert hypergeometric(10**9, 10**10, 10**8, rng) == pytest.approx(10**8 / 11, rel=0.01)
