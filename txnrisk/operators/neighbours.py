"""Exact k-nearest-neighbour join over ``ARRAY<DOUBLE>`` feature columns.

``knn(queries, candidates, k)`` returns ``(query_id, neighbour_id, distance, rank)``
with Euclidean distances computed from coordinate differences, and distance
ties broken by the smaller neighbour id. ``neighbour_lists`` returns the same
neighbours as one row for each query, which is far less to store and move.

Two plans, chosen by a checked size:

* **Broadcast.** When the candidate side is at most ``broadcast_rows`` rows it
  is shipped once to every task, and each task scores its own queries.
* **Cells.** Otherwise planes cut the space into cells with about equally many
  candidates, at most some ten thousand. A query is first compared inside its
  own cell. The distance to its k-th neighbour there says which other cells can
  hold a nearer one, by their bounding boxes, and only those are searched too.
  Queries visiting a cell are cut into blocks, so no task holds an unbounded
  group.

Inside a task, groups of near queries are compared with small groups of near
candidates, again only where the bounding boxes allow a neighbour. So the work
for one query hardly grows with the table. Of identical candidates only the few
of smallest id can ever be neighbours, so the others are left out before the
search. Rows with a missing or infinite coordinate have no neighbours and are none.
"""

from __future__ import annotations

import math
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import uniform
from txnrisk.session import reuse, ship_package

LIST_TYPE = "ARRAY<STRUCT<distance: DOUBLE, neighbour_id: LONG>>"
BROADCAST_ROWS = 20_000
# Candidate rows of a cell, and queries compared with one at a time. Cells are smaller if there are too few for all cores.
BLOCK_ROWS = 1 << 16
LEAST_BLOCK_ROWS = 4096
# Sampled candidates a cell that the planes between the cells are fitted on.
SAMPLE_ROWS = 200
# Near queries, and near candidates, that are treated as one group inside a task.
QUERY_ROWS = 64
LEAF_ROWS = 32
# Bounding boxes span this many principal axes. What lies apart along some axes lies apart in the whole space.
BOX_AXES = 6


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series.values])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Full Euclidean distance matrix between the rows of x and the rows of y."""
    return np.sqrt(sum((x[:, j, None] - y[None, :, j])**2 for j in range(x.shape[1])))


def _cols(table, dim: int) -> np.ndarray:
    """The coordinates ``_x`` of Arrow data as one float matrix (no per-row conversion)."""
    x = table.column("_x")
    x = x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


class _Axes:
    """The principal axes of some rows; boxes along them stay small where columns rise and fall together."""

    def __init__(self, x: np.ndarray):
        self.centre = x.mean(axis=0)
        apart = x - self.centre
        self.directions = np.linalg.eigh(apart.T @ apart)[1][:, :-BOX_AXES - 1:-1]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.directions

    def error(self, x: np.ndarray) -> np.ndarray:
        """More than the rounding error of places near each row."""
        return 1e-12 * np.sqrt(((x - self.centre)**2).sum(axis=1))


def _halves(x: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts near rows together, and the bounds of groups of at most ``size`` rows in it.

    Larger groups are halved at the median of the column in which they are widest.
    """
    order, bounds, open_ = np.arange(len(x)), [0], [(0, len(x))]
    while open_:
        lo, hi = open_.pop()
        if hi - lo <= size:
            bounds.append(hi)
            continue
        part, middle = order[lo:hi], (hi - lo) // 2
        rows = x[part]
        widest = (rows.max(axis=0) - rows.min(axis=0)).argmax()
        order[lo:hi] = part[np.argpartition(rows[:, widest], middle)]
        open_ += [(lo + middle, hi), (lo, lo + middle)]
    return order, np.array(bounds)


def _gaps(low: np.ndarray, high: np.ndarray, box_low: np.ndarray, box_high: np.ndarray) -> np.ndarray:
    """Squared least distances from boxes (rows of ``low`` and ``high``; points have both equal) to other boxes."""
    total = np.zeros((len(low), len(box_low)))
    for j in range(low.shape[1]):
        total += np.maximum(np.maximum(box_low[:, j] - high[:, j, None], low[:, j, None] - box_high[:, j]), 0)**2
    return total


def _nearest(q_ids: np.ndarray, q_x: np.ndarray, bound: np.ndarray, r_ids: np.ndarray, r_x: np.ndarray, k: int,
             exclude_self: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Per query, the k nearest candidate rows by (distance, id) that lie within its bound.

    Returns an order of the queries, the number of neighbours of each in that
    order, all their ids and distances, and how many pairs were compared. The
    nearest candidate groups of a group of queries bound the distances, which
    leaves out most other groups. A matrix product finds the few pairs that may
    be near enough, and only their distances are computed from coordinate
    differences.
    """
    if not len(q_ids) or not len(r_ids):
        return np.arange(len(q_ids)), np.zeros(len(q_ids), np.int64), np.zeros(0, np.int64), np.zeros(0), 0
    need, compared, found = k + exclude_self, 0, []
    axes = _Axes(r_x)
    r_place, q_place, q_error = axes(r_x), axes(q_x), axes.error(q_x)
    inner, first = _halves(r_place, LEAF_ROWS)
    r_ids, r_x, r_place, sizes = r_ids[inner], r_x[inner], r_place[inner], np.diff(first)
    low, high = np.minimum.reduceat(r_place, first[:-1]), np.maximum.reduceat(r_place, first[:-1])
    order, bounds = _halves(q_place, QUERY_ROWS)

    def least(x: np.ndarray, size: np.ndarray, centre: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the leaves, and squared distances to them less more than the product's rounding error."""
        n = sizes[leaves]
        rows = np.arange(n.sum()) + np.repeat(first[leaves] - np.cumsum(n) + n, n)
        r_c = r_x[rows] - centre
        about = x @ (-2 * r_c.T)
        about += (1 - 1e-12) * size[:, None]
        about += (1 - 1e-12) * (r_c**2).sum(axis=1)
        return rows, about

    def kth(about: np.ndarray, size: np.ndarray) -> np.ndarray:
        """No less than the squared distance to the last row needed."""
        return np.maximum(np.partition(about, need - 1, axis=1)[:, need - 1], 0) * (1 + 1e-11) + 1e-11 * size

    for lo, hi in pairwise(bounds):
        at = order[lo:hi]
        x, place, error = q_x[at], q_place[at], q_error[at]
        centre, middle = x.mean(axis=0), place.mean(axis=0)[None]
        q_c = x - centre
        size = (q_c**2).sum(axis=1)
        limit = bound[at]**2 * (1 + 1e-12)
        gap = _gaps(place.min(axis=0)[None], place.max(axis=0)[None], low, high)[0]
        leaves = np.flatnonzero(gap <= ((np.sqrt(limit) + error)**2).max())
        leaves = leaves[np.argsort(_gaps(middle, middle, low[leaves], high[leaves])[0], kind="stable")]
        head = int(np.searchsorted(np.cumsum(sizes[leaves]), 2 * need + len(at))) + 1
        rows, about = least(q_c, size, centre, leaves[:head])
        if len(rows) >= need:
            limit = np.minimum(limit, kth(about, size))
        within, rest = (np.sqrt(limit) + error)**2, leaves[head:]
        rest = rest[gap[rest] <= within.max()]
        rest = rest[(_gaps(place, place, low[rest], high[rest]) <= within[:, None]).any(axis=0)]
        if len(rest):
            more, further = least(q_c, size, centre, rest)
            rows, about = np.concatenate([rows, more]), np.hstack([about, further])
        compared += about.size
        many = np.flatnonzero((about <= limit[:, None]).sum(axis=1) > need + 8)
        if len(many):
            limit[many] = np.minimum(limit[many], kth(about[many], size[many]))
        i, j = np.nonzero(about <= limit[:, None])
        j = rows[j]
        distance = np.sqrt(sum((x[i, c] - r_x[j, c])**2 for c in range(x.shape[1])))
        kept = distance <= bound[at[i]]
        if exclude_self:
            kept &= q_ids[at[i]] != r_ids[j]
        i, j, distance = i[kept], j[kept], distance[kept]
        ranked = np.lexsort((r_ids[j], distance, i))
        i, j, distance = i[ranked], j[ranked], distance[ranked]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((np.bincount(i[best], minlength=len(at)), r_ids[j[best]], distance[best]))
    return order, *(np.concatenate(part) for part in zip(*found)), compared


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _neighbour_column(counts: np.ndarray, ids: np.ndarray, distance: np.ndarray) -> pa.Array:
    return _lists(counts, pa.StructArray.from_arrays([pa.array(distance, pa.float64()), pa.array(ids, pa.int64())],
                                                     ["distance", "neighbour_id"]))


def _possible_neighbours(r: DataFrame, need: int) -> DataFrame:
    """The ``need`` smallest ids of each set of identical rows; ties never go to the others."""
    # Rows are sorted by their hash first, as numbers are compared much faster than arrays.
    same = Window.partitionBy("_hash", "_x").orderBy("_id")
    return r.withColumn("_hash", F.xxhash64("_x")).withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= need).drop("_nth", "_hash")


def _coordinates(df: DataFrame, id_col: str, features: str, dim: int) -> DataFrame:
    """``(_id, _x)`` of the rows whose ``dim`` coordinates are all finite."""
    # One array, since code for many single columns grows too long for the JVM to compile.
    rows = df.select(F.col(id_col).cast("long").alias("_id"), F.col(features).cast("array<double>").alias("_x"))
    # Only finite numbers differ from themselves by 0.
    return rows.where((F.size("_x") == dim) & F.forall("_x", lambda v: v - v == 0))


class Candidates:
    """Rows that are searched for the nearest ``need`` of them, dealt into cells once for several searches."""

    def __init__(self, rows: DataFrame, need: int, id_col: str = "txn_id", features: str = "features",
                 block_rows: int = BLOCK_ROWS, seed: int = 42):
        ship_package(rows.sparkSession)
        first = rows.select(F.size(features).alias("d")).where(F.col("d") >= 0).limit(1).collect()
        self.dim = int(first[0]["d"]) if first else 0
        self.rows = _coordinates(rows, id_col, features, self.dim)
        self.n = self.rows.count() if first else 0
        self.need, self.block_rows, self.seed = need, block_rows, seed

    @cached_property
    def cells(self) -> "_Cells":
        return _Cells(self.rows, self.need, self.block_rows, self.seed, self.dim)


def knn(queries: DataFrame, candidates: DataFrame | Candidates, k: int, id_col: str = "txn_id", features: str = "features",
        exclude_self: bool = False, **search_args) -> DataFrame:
    """Exact k nearest candidate rows of every query row, one row for each neighbour; see :func:`neighbour_lists`."""
    lists = neighbour_lists(queries, candidates, k, id_col, features, exclude_self, **search_args)
    return lists.select("query_id", F.posexplode("near").alias("_pos", "_near")).select(
        "query_id", "_near.neighbour_id", "_near.distance", (F.col("_pos") + 1).alias("rank"))


def neighbour_lists(queries: DataFrame, candidates: DataFrame | Candidates, k: int, id_col: str = "txn_id",
                    features: str = "features", exclude_self: bool = False, broadcast_rows: int = BROADCAST_ROWS,
                    block_rows: int = BLOCK_ROWS, seed: int = 42, probes: int | None = None,
                    compared: Accumulator | None = None) -> DataFrame:
    """``(query_id, near)``: every query row's k nearest candidates, as (distance, neighbour_id) in order.

    ``exclude_self`` skips the pair whose ids are equal, for a set searched
    against itself. ``probes`` turns the search approximate: each query then
    visits at most its ``probes`` nearest cells, however many could hold a
    neighbour. ``compared`` counts the pairs of rows that the search by cells
    measures.
    """
    need = k + exclude_self
    if not isinstance(candidates, Candidates):
        candidates = Candidates(candidates, need, id_col, features, block_rows, seed)
    elif candidates.need < need:
        raise ValueError(f"the candidates are prepared for {candidates.need} neighbours, not for {need}")
    if candidates.n == 0:
        return queries.sparkSession.createDataFrame([], f"query_id LONG, near {LIST_TYPE}")
    q = _coordinates(queries, id_col, features, candidates.dim)
    if candidates.n <= broadcast_rows and probes is None:
        return _lists_broadcast(q, candidates.rows, k, exclude_self, candidates.dim)
    return _lists_by_cell(q, candidates.cells, k, exclude_self, probes, compared)


def _lists_broadcast(q: DataFrame, r: DataFrame, k: int, exclude_self: bool, dim: int) -> DataFrame:
    ref = r.toArrow()
    shared = q.sparkSession.sparkContext.broadcast((ref.column("_id").to_numpy(), _cols(ref, dim)))

    def run(batches):
        for b in batches:
            ids = b.column("_id").to_numpy()
            order, counts, *near, _ = _nearest(ids, _cols(b, dim), np.full(len(ids), np.inf), *shared.value, k, exclude_self)
            yield pa.record_batch({"query_id": ids[order], "near": _neighbour_column(counts, *near)})

    return q.mapInArrow(run, f"query_id LONG, near {LIST_TYPE}")


def _planes(sample: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes that halve the sample until at most ``rows`` are left: column, value, and what lies up to it and beyond.

    The last are numbers of further planes, or of cells as -1, -2 and so on.
    """
    column, value, sides, n_cells, open_ = [], [], [], 0, [(sample, None)]
    while open_:
        x, parent = open_.pop()
        widest = (x.max(axis=0) - x.min(axis=0)).argmax() if len(x) else 0
        ordered = np.sort(x[:, widest])
        if len(x) <= rows or ordered[0] == ordered[-1]:
            n_cells += 1
            here = -n_cells
        else:
            here, cut = len(column), ordered[(len(x) - 1) // 2]
            if cut == ordered[-1]:
                cut = ordered[np.searchsorted(ordered, cut) - 1]
            column.append(widest)
            value.append(cut)
            sides.append([0, 0])
            beyond = x[:, widest] > cut
            open_ += [(x[~beyond], (here, 0)), (x[beyond], (here, 1))]
        if parent:
            sides[parent[0]][parent[1]] = here
    return np.array(column, np.int64), np.array(value, np.float64), np.array(sides, np.int64)


def _cell_of(x: np.ndarray, planes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    column, value, sides = planes
    place = np.full(len(x), 0 if len(column) else -1)
    while len(at := np.flatnonzero(place >= 0)):
        plane = place[at]
        place[at] = sides[plane, (x[at, column[plane]] > value[plane]).astype(np.int64)]
    return -1 - place


def _other_cells(place: np.ndarray, reach: np.ndarray, own: int, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
                 most: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The other cells with rows that may lie within each query's reach: how many for each query, and all of them in order."""
    counts, visited = np.zeros(len(place), np.int64), [np.zeros(0, np.int64)]
    for lo in range(0, len(place), QUERY_ROWS):
        part, within = place[lo:lo + QUERY_ROWS], reach[lo:lo + QUERY_ROWS]**2 * (1 + 1e-12)
        near = np.flatnonzero((_gaps(part.min(axis=0)[None], part.max(axis=0)[None], low, high)[0] <= within.max()) & (ids != own))
        gap = _gaps(part, part, low[near], high[near])
        hit = gap <= within[:, None]
        if most is not None:
            hit &= np.argsort(np.argsort(gap, axis=1, kind="stable"), axis=1) < most
        counts[lo:lo + QUERY_ROWS] = hit.sum(axis=1)
        visited.append(ids[near[np.nonzero(hit)[1]]])
    return counts, np.concatenate(visited)


class _Cells:
    """Candidates with their cells, and the bounding boxes of these."""

    def __init__(self, r: DataFrame, need: int, block_rows: int, seed: int, dim: int):
        sc = r.sparkSession.sparkContext
        r = _possible_neighbours(r, need).transform(reuse)
        n_ref = r.count()
        self.dim, self.block_rows = dim, min(block_rows, max(LEAST_BLOCK_ROWS, n_ref // (4 * sc.defaultParallelism)))
        share = SAMPLE_ROWS / self.block_rows
        sample = r.where(uniform(seed, "cells", F.col("_id")) < share).toArrow() if share < 1 else r.toArrow()
        if not len(sample):
            sample = r.limit(1).toArrow()
        self.axes = _Axes(_cols(sample, dim))
        self.planes = sc.broadcast(_planes(self.axes(_cols(sample, dim)), min(SAMPLE_ROWS, self.block_rows)))
        self.rows = self.place(r).transform(reuse)
        along = [F.col("_place")[j] for j in range(min(dim, BOX_AXES))]
        boxes = np.array(self.rows.groupBy("_cell").agg(*map(F.min, along), *map(F.max, along)).collect(), np.float64)
        self.boxes = sc.broadcast((boxes[:, 0].astype(np.int64), *np.hsplit(boxes[:, 1:], 2)))

    def place(self, rows: DataFrame) -> DataFrame:
        """The rows with their cell and their place along the axes."""
        axes, planes, dim = self.axes, self.planes, self.dim

        def assign(batches):
            for b in batches:
                place = axes(_cols(b, dim))
                yield b.append_column("_cell", pa.array(_cell_of(place, planes.value), pa.int32())).append_column(
                    "_place", pa.FixedSizeListArray.from_arrays(place.ravel(), place.shape[1]).cast(pa.list_(pa.float64())))

        return rows.mapInArrow(assign, "_id LONG, _x ARRAY<DOUBLE>, _cell INT, _place ARRAY<DOUBLE>")


def _lists_by_cell(q: DataFrame, candidates: _Cells, k: int, exclude_self: bool, probes: int | None,
                   compared: Accumulator | None) -> DataFrame:
    spark = q.sparkSession
    cores = spark.sparkContext.defaultParallelism
    axes, cells, ref_cells, block_rows, dim = (candidates.axes, candidates.boxes, candidates.rows, candidates.block_rows, candidates.dim)

    def compare(table: pa.Table) -> tuple:
        is_ref = table.column("_ref").to_numpy()
        ids, x, bound = table.column("_id").to_numpy(), _cols(table, dim), table.column("_ub").to_numpy()
        order, counts, r_ids, distance, n = _nearest(ids[~is_ref], x[~is_ref], bound[~is_ref], ids[is_ref], x[is_ref], k, exclude_self)
        if compared is not None:
            compared.add(n)
        return ids[~is_ref][order], x[~is_ref][order], counts, r_ids, distance

    def own_cell(table: pa.Table) -> pa.Table:
        ids, x, counts, r_ids, distance = compare(table)
        reach = np.full(len(ids), np.inf)
        full = counts == k
        reach[full] = distance[np.cumsum(counts)[full] - 1]
        own = table.column("_cell")[0].as_py()
        n_cells, visited = _other_cells(axes(x), reach + axes.error(x), own, *cells.value, None if probes is None else probes - 1)
        return pa.table({"query_id": ids, "near": _neighbour_column(counts, r_ids, distance),
                         "_x": _lists(np.full(len(x), dim), pa.array(x.ravel())), "_ub": reach, "_cells": _lists(n_cells, pa.array(visited, pa.int32()))})

    def other_cell(table: pa.Table) -> pa.Table:
        ids, _, counts, r_ids, distance = compare(table)
        return pa.table({"query_id": ids, "near": _neighbour_column(counts, r_ids, distance)})

    def search(visits: DataFrame, work, schema: str) -> DataFrame:
        """Bring the queries visiting each cell together with its candidates, a block of queries at a time."""
        blocks = [(r["_cell"], math.ceil(r["count"] / block_rows)) for r in visits.groupBy("_cell").count().collect()]
        # One row for each visited cell.
        plan = F.broadcast(spark.createDataFrame(blocks, "_cell INT, _blocks INT"))
        refs = ref_cells.join(plan, "_cell").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        asked = visits.join(plan, "_cell").withColumn("_block", F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int"))
        units = refs.select("_cell", "_block", "_id", "_x", F.lit(0.0).alias("_ub"), F.lit(True).alias("_ref")).unionByName(
            asked.select("_cell", "_block", "_id", "_x", "_ub", F.lit(False).alias("_ref")))
        # Spread the blocks over enough tasks: their cost is CPU, not bytes.
        parts = max(4 * cores, min(4096, 2 * sum(n for _, n in blocks)))
        return units.repartition(parts, "_cell", "_block").groupBy("_cell", "_block").applyInArrow(work, schema)

    first = search(candidates.place(q).drop("_place").withColumn("_ub", F.lit(math.inf)).transform(reuse), own_cell,
                   f"query_id LONG, near {LIST_TYPE}, _x ARRAY<DOUBLE>, _ub DOUBLE, _cells ARRAY<INT>").transform(reuse)
    visits = first.select(F.col("query_id").alias("_id"), "_x", "_ub", F.explode("_cells").alias("_cell"))
    more = search(visits, other_cell, f"query_id LONG, near {LIST_TYPE}")
    complete = F.size("_cells") == 0
    merged = first.where(~complete).select("query_id", "near").unionByName(more).groupBy("query_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return first.where(complete).select("query_id", "near").unionByName(merged)


def pairwise_brute_force(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, exclude_self: bool = False):
    """Plain all-pairs search on small pandas inputs, for checking the distributed join."""
    q_ids, r_ids = (t["id"].to_numpy(dtype=np.int64) for t in (queries, candidates))
    d = _distances(_matrix(queries["x"]), _matrix(candidates["x"]))
    if exclude_self:
        d[q_ids[:, None] == r_ids[None, :]] = np.inf
    order = np.lexsort((np.broadcast_to(r_ids, d.shape), d), axis=1)[:, :k]
    distance = np.take_along_axis(d, order, axis=1)
    real = np.isfinite(distance)
    return pd.DataFrame({"query_id": np.broadcast_to(q_ids[:, None], order.shape)[real], "neighbour_id": r_ids[order][real], "distance": distance[real]})
