"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import reuse


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one (links run from ``b`` down to ``a``)."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return (both.join(lowest, F.col("a") == F.col("node")).where("b > a").select(F.col("low").alias("a"), "b"))


def _collapse(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low")).withColumnRenamed("b", "node")
    others = links.join(lowest, F.col("b") == F.col("node")).where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.union(lowest.select(F.col("low").alias("a"), F.col("node").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``component``).

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't
    matter, and links with a null or equal ends are ignored. Each pass turns
    the graph into fewer, shorter paths until every node is linked to the
    smallest of its component alone; the number of passes grows with the
    logarithm of the size. No task holds a component, and a node with very many
    links is met only in joins and minima, which Spark splits or pre-aggregates.
    """
    now = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    now, seen = reuse(now), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component"))
        seen = state
        now = reuse(_collapse(_toward_smallest(now).distinct()).distinct())
