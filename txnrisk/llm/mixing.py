"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, as a flow through a shared
link. A document's *virtual finish time* is the number of tokens its source has
sent up to and including it, divided by the source's target. Sorting all
documents by that time and stopping at the total budget serves every source in
proportion to its target, whatever their sizes are. A source whose target
exceeds its size sends its documents again after the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import draw, running_sum
from txnrisk.session import reuse

#: Words as the corpus operators count them.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Tokens to take from each source, as (``source``, ``source_size``, ``target``).

    ``sizes`` has the columns ``source`` and ``source_size``. Sources in code
    point order, null last, take the weights in turn. They share ``share`` times
    all tokens in proportion to them, but none gets more than ``repeats`` times
    its own size; what is over goes to the others by weight. With ratio r =
    limit / weight, the sources that end at their limit are those of smallest
    ratio, so running sums in that order give the level at which the rest stop.
    The table has one row for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeats))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").cast("binary"))
    everything = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    budget = F.least(F.sum("source_size").over(everything) * float(share), F.sum("limit").over(everything))
    levels = limits.withColumn("level", (budget - full) / open_weight)
    # The level is right at the first source that it leaves below its limit.
    stop = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return levels.select("source", "source_size", F.coalesce(F.least("limit", stop["level"] * F.col("weight")), "limit").alias("target"))


def mix_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source", weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, repeats: int = 2, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    ``size_col`` holds the documents' tokens; null counts as 0. Returns all
    columns of ``docs`` and ``source_size``, ``target`` (both of the row's
    source) and ``copies``, from 0 to ``repeats``; a column of ``docs`` with one
    of these names is replaced. Documents are taken whole, so a source can miss
    its target by about one document. Documents of no size cost nothing and
    are taken once. The order depends on the rows' contents and ``seed`` alone,
    so reruns agree; equal rows are interchangeable.
    """
    rows = docs.drop("source_size", "target", "copies")
    keys = {"__key0": F.xxhash64(*rows.columns), "__key1": F.xxhash64(F.lit(seed), *rows.columns)}
    rows = rows.withColumns({**keys, "__tokens": F.coalesce(F.col(size_col), F.lit(0)).cast("long")}).withColumn("__place", draw(seed, "__key0", "__key1"))
    sizes = rows.groupBy(F.col(source_col).alias("source")).agg(F.sum("__tokens").alias("source_size"))
    targets = reuse(source_targets(sizes, weights, share, repeats))

    sent = running_sum(rows, [source_col], "__place", ["__key0", "__key1"], "__tokens", "__sent")
    own = targets.withColumnRenamed("source", "__source")
    sent = sent.join(own, F.col(source_col).eqNullSafe(F.col("__source")))
    finish = [(F.col("__sent") + turn * F.col("source_size")) / F.col("target") for turn in range(repeats)]

    # One number comes back from the global queue: the time at which the budget is spent.
    # Times near 1 meet the targets; documents that finish later than 2 are out of reach.
    queue = (sent.where("__tokens > 0").select("__tokens", "__key0", "__key1", F.posexplode(F.array(*finish)).alias("turn", "time"))
             .where("time < 2").withColumn("place", F.col("time") / 2))
    total = running_sum(queue, [], "place", ["__key0", "__key1", "turn"], "__tokens", "total")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    end = total.where(F.col("total") <= budget).agg(F.max("time")).first()[0] or 0.0

    copies = sum((F.when(time <= end, 1).otherwise(0) for time in finish), F.lit(0))
    return (sent.withColumn("copies", F.when(F.col("__tokens") == 0, 1).otherwise(copies).cast("int"))
            .select(*rows.columns[:-4], "source_size", "target", "copies"))
