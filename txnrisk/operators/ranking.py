"""Distributed ranks, running totals, exact quantiles and k-smallest selection.

A window ordered over a whole table runs in one task. These helpers instead
cut the ordering key into ranges (``buckets``), run the window inside each
range in parallel, and add the totals of all earlier ranges, which are a
small table of per-range sums. Range bounds come from an approximate
quantile sketch, or from fixed cuts when the key is a uniform draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from txnrisk.session import REUSE

BUCKET = "_bucket"

# Target number of rows per range; ranges are sorted inside one task each.
ROWS_PER_BUCKET = 2_000_000

# The same for uniform draws. Cutting those costs nothing, so more tasks share the ranked table.
ROWS_PER_DRAW_BUCKET = 50_000


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, math.ceil(n / max(1, rows_per_bucket)))


def _search(bounds: Column, value: Column, size: int) -> Column:
    """Number of ``bounds`` entries <= ``value`` (bounds sorted ascending), by binary search.

    ``size`` is the most entries that any row's bounds have; rows may have fewer.
    """
    if size == 0:
        return F.lit(0)
    steps = max(1, math.ceil(math.log2(size + 1)))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi")),
        lambda acc, _: F.when(acc["lo"] >= acc["hi"], acc).otherwise(
            F.when(
                F.element_at(bounds, ((acc["lo"] + acc["hi"]) / 2).cast("int") + 1) <= value,
                F.struct((((acc["lo"] + acc["hi"]) / 2).cast("int") + 1).alias("lo"), acc["hi"].alias("hi")),
            ).otherwise(F.struct(acc["lo"].alias("lo"), ((acc["lo"] + acc["hi"]) / 2).cast("int").alias("hi")))
        ),
        lambda acc: acc["lo"],
    )


def add_range_bucket(df: DataFrame, group_cols: list[str], order_col: str, rows_per_bucket: int | None = None,
                     uniform: bool = False) -> DataFrame:
    """Add ``_bucket``: a range id of ``order_col`` within each group, ascending.

    With ``uniform`` the key is a draw in [0, 1) and fixed equal cuts are used.
    Otherwise cuts are approximate quantiles per group, collected as a small
    table (groups x buckets values) and broadcast.
    """
    counts = df.groupBy(*group_cols).count() if group_cols else df.agg(F.count(F.lit(1)).alias("count"))
    n_max = counts.agg(F.max("count")).first()[0] or 0
    b = _bucket_count(n_max, rows_per_bucket or (min(ROWS_PER_BUCKET, ROWS_PER_DRAW_BUCKET) if uniform else ROWS_PER_BUCKET))
    if b == 1:
        return df.withColumn(BUCKET, F.lit(0))
    if uniform:
        return df.withColumn(BUCKET, F.least(F.floor(F.col(order_col) * F.lit(b)), F.lit(b - 1)).cast("int"))
    probs = [i / b for i in range(1, b)]
    agg = F.percentile_approx(F.col(order_col), probs, max(10_000, 10 * b)).alias("_bounds")
    if group_cols:
        bounds = df.groupBy(*group_cols).agg(agg)
        with_bounds = df.join(F.broadcast(bounds), group_cols, "left")
    else:
        bounds = df.agg(agg)
        with_bounds = df.crossJoin(F.broadcast(bounds))
    bucket = _search(F.array_distinct(F.col("_bounds")), F.col(order_col), len(probs))
    return with_bounds.withColumn(BUCKET, bucket.cast("int")).drop("_bounds")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    sum_cols: list[str],
    descending: bool = False,
    rows_per_bucket: int | None = None,
    uniform: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_cols`` order within each group.

    ``order_cols`` must identify a row within its group. The first order
    column defines the ranges; rows of one range are summed by one window,
    and the totals of earlier ranges are added from a small broadcast table.
    """
    key = order_cols[0]
    work = df
    if descending:
        work = work.withColumn("_neg_key", -F.col(key))
        key = "_neg_key"
    work = add_range_bucket(work, group_cols, key, rows_per_bucket, uniform=uniform and not descending)
    if uniform and descending:
        raise ValueError("uniform ranges assume ascending order")
    per_bucket = work.groupBy(*group_cols, BUCKET).agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    w_prev = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group_cols, BUCKET,
        *[F.coalesce(F.sum(f"_b_{c}").over(w_prev), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    w = Window.partitionBy(*group_cols, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # offsets has one row per (group, range): groups x ranges rows, a range for every 50,000 rows or more.
    out = work.join(F.broadcast(offsets), [*group_cols, BUCKET], "left")
    out = out.withColumns({f"{prefix}{c}": F.col(f"_off_{c}") + F.sum(c).over(w) for c in sum_cols})
    drop = [BUCKET] + [f"_off_{c}" for c in sum_cols] + (["_neg_key"] if descending else [])
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, group_col: str, value_col: str, probs: list[float],
                    rows_per_bucket: int | None = None, accuracy: int = 10_000) -> dict:
    """Exact p-quantiles of ``value_col`` per group, interpolated linearly at position p*(n-1).

    Nulls are ignored and equal values count with their multiplicity. A
    quantile sketch brackets each wanted position; one more pass counts the
    values outside the brackets and keeps the distinct values inside them,
    about 4/``accuracy`` of all for each quantile, so only those are shuffled
    and ranked. Should a bracket miss its position, its group is ranked whole.
    Returns ``{group: [q for p in probs]}``.
    """
    values = df.select(F.col(group_col).alias("_g"), F.col(value_col).alias("_v")).dropna()
    margin = 2.0 / accuracy
    cuts = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    sketch = values.groupBy("_g").agg(F.count(F.lit(1)), F.min("_v"), F.max("_v"),
                                      F.percentile_approx("_v", cuts, accuracy)).collect()
    totals, brackets, whole = {}, {}, {}
    for group, n, least, most, found in sketch:
        totals[group], whole[group] = n, [(least, most)]
        ends = [(least if cuts[i] == 0.0 else found[i], most if cuts[i + 1] == 1.0 else found[i + 1])
                for i in range(0, len(cuts), 2)]
        brackets[group] = _merged(ends)
    wanted = {g: sorted({f(p * (n - 1)) for p in probs for f in (math.floor, math.ceil)}) for g, n in totals.items()}
    at = _values_at(values, brackets, wanted, rows_per_bucket) if totals else {}
    missed = {g: ks for g, ks in wanted.items() if any((g, k) not in at for k in ks)}
    if missed:
        at |= _values_at(values, {g: whole[g] for g in missed}, missed, rows_per_bucket)
    out = {}
    for g, n in totals.items():
        out[g] = []
        for p in probs:
            pos = p * (n - 1)
            lo, hi = at[g, math.floor(pos)], at[g, math.ceil(pos)]
            out[g].append(lo if lo == hi else lo + (hi - lo) * (pos - math.floor(pos)))
    return out


def _merged(brackets: list[tuple]) -> list[tuple]:
    """Closed intervals in ascending order, overlapping ones joined."""
    out = []
    for lo, hi in sorted(brackets):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _values_at(values: DataFrame, brackets: dict, wanted: dict, rows_per_bucket: int | None) -> dict:
    """``{(group, position): value}`` for the wanted 0-based positions that lie inside a bracket of their group."""
    spark = values.sparkSession
    types = {f.name: f.dataType.simpleString() for f in values.schema.fields}
    # One row per group, with two numbers for each wanted quantile.
    bounds = spark.createDataFrame([(g, [b[0] for b in bs], [b[1] for b in bs]) for g, bs in brackets.items()],
                                   f"_g {types['_g']}, _lo ARRAY<{types['_v']}>, _hi ARRAY<{types['_v']}>")
    most = max(len(bs) for bs in brackets.values())
    # A value's part is the number of brackets below it; outside all brackets it only counts.
    part, inside = F.lit(0), F.lit(False)
    for i in range(most):
        lo, hi = F.get("_lo", F.lit(i)), F.get("_hi", F.lit(i))
        part = part + F.when(F.col("_v") > hi, 1).otherwise(0)
        inside = inside | F.coalesce(F.col("_v").between(lo, hi), F.lit(False))
    counts = (values.join(F.broadcast(bounds), "_g")
              .select("_g", part.alias("_part"), F.when(inside, F.col("_v")).alias("_v"))
              .groupBy("_g", "_part", "_v").agg(F.count(F.lit(1)).alias("_c"))).persist(REUSE)
    try:
        sizes = {(r[0], r[1]): (r[2], r[3]) for r in counts.groupBy("_g", "_part").agg(
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c"))), F.lit(0))).collect()}
        targets = []
        for g, positions in wanted.items():
            start = 0
            for i in range(len(brackets[g]) + 1):
                outside, within = sizes.get((g, i), (0, 0))
                start += outside
                targets += [(g, i, k, k - start) for k in positions if start <= k < start + within]
                start += within
        if not targets:
            return {}
        ranked = running_totals(counts.where("_v is not null"), ["_g", "_part"], ["_v"], ["_c"], rows_per_bucket=rows_per_bucket)
        picks = spark.createDataFrame(targets, f"_g {types['_g']}, _part INT, _position LONG, _k LONG")
        hit = ranked.join(F.broadcast(picks), ["_g", "_part"]).where("cum__c - _c <= _k and _k < cum__c")
        return {(r[0], r[1]): r[2] for r in hit.select("_g", "_position", "_v").collect()}
    finally:
        counts.unpersist()


def smallest_k(df: DataFrame, group_cols: list[str], key_col: str, tie_col: str, quota: DataFrame | dict | int,
               rows_per_bucket: int | None = None) -> DataFrame:
    """Rows with the ``quota`` smallest ``(key_col, tie_col)`` within each group.

    ``key_col`` is a uniform draw in [0, 1), so the ranges are fixed cuts.
    ``quota`` is an int for all groups, a dict from group value (single
    group column) to count, or a DataFrame of group columns plus ``_quota``.
    Adds ``_rank`` (1-based position by key within the group).
    """
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_totals(ones, group_cols, [key_col, tie_col], ["_one"], rows_per_bucket=rows_per_bucket,
                            uniform=True, prefix="_cum")
    ranked = ranked.withColumnRenamed("_cum_one", "_rank").drop("_one")
    if isinstance(quota, int):
        return ranked.where(F.col("_rank") <= F.lit(quota))
    if isinstance(quota, dict):
        spark = df.sparkSession
        gtype = df.schema[group_cols[0]].dataType.simpleString()
        quota = spark.createDataFrame(list(quota.items()), f"{group_cols[0]} {gtype}, _quota LONG")
    # quota has one row per group, a handful of rows.
    return ranked.join(F.broadcast(quota), group_cols).where(F.col("_rank") <= F.col("_quota")).drop("_quota")


def global_rank(df: DataFrame, group_cols: list[str], key_col: str, tie_col: str,
                rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``_rank``: 1-based position by uniform ``key_col`` (ties by ``tie_col``) within each group."""
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_totals(ones, group_cols, [key_col, tie_col], ["_one"], rows_per_bucket=rows_per_bucket,
                            uniform=True, prefix="_cum")
    return ranked.withColumnRenamed("_cum_one", "_rank").drop("_one")
