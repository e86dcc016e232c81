"""Ranked lexical search for many queries at once, by pipelined term partitioning.

The index is split by term: an *owner stage* holds the posting lists of the terms
of similar document frequency, rarest first. A bundle holds each query's sparse
accumulators, the scores of the documents met so far. It passes the stages one
after another, and each adds what its terms contribute. Rare terms meet few
documents, so bundles stay small on their way, and the frequent terms, which meet
nearly all documents, come last, where only the best documents go on.

Documents lie in blocks of a bounded number of rows, and a stage works on one
block at a time, so no posting list is ever in one place, however frequent its
term is. Contributions are whole numbers, which add up alike in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches
from txnrisk.llm.words import Block, blocks
from txnrisk.session import reuse

#: Stages but the last own the terms that at most this share of all documents has.
STAGE_SHARES = (0.001, 0.01, 0.1)
#: Text of the queries that pass through the stages together.
QUERY_BYTES = 16_000_000

#: Terms are runs of ASCII letters and digits and of characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX = "block long, term long, docs binary, counts binary, sizes binary"


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[int, Block]]:
    return blocks([t and t.lower() for t in texts], separators=SEPARATORS)


def _index(vocabulary: np.ndarray, id_type: pa.DataType):
    """Posting lists of the vocabulary's terms, and the ids and sizes of all documents of each block.

    Arrow batches have a bounded number of rows, so each is a block.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(batches):
            block_id = TaskContext.get().partitionId() << 32 | nth
            sizes, cells, counts = np.zeros(len(batch), "<i8"), [], []
            for offset, block in _blocks(batch.column(1).to_pylist()):
                sizes[offset : offset + len(block.texts)] = block.n_words
                hashes = block.word_hashes().view(np.int64)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                met = vocabulary[place] == hashes
                found, times = np.unique(place[met] << 32 | (block.text_of_words()[met] + offset), return_counts=True)
                cells.append(found)
                counts.append(times)
            cells, counts = np.concatenate([np.empty(0, np.int64), *cells]), np.concatenate([np.empty(0, np.int64), *counts])
            order = np.argsort(cells, kind="stable")
            terms, docs, counts = cells[order] >> 32, (cells[order] & 0xFFFFFFFF).astype("<i4"), counts[order].astype("<i4")
            starts = np.flatnonzero(np.diff(terms, prepend=-1))
            cuts = list(zip(starts, np.append(starts, len(terms))[1:], strict=True))
            listed = sizes[docs].astype("<i4")
            pack = lambda array: [array[a:b].tobytes() for a, b in cuts]
            n = len(cuts) + 1
            ids = pa.ListArray.from_arrays(pa.array([0] * n + [len(batch)], pa.int32()), batch.column(0).cast(id_type))
            yield pa.record_batch({"block": np.full(n, block_id), "term": pa.array([*vocabulary[terms[starts]].tolist(), None], pa.int64()),
                                   "docs": [*pack(docs), b""], "counts": [*pack(counts), b""], "sizes": [*pack(listed), sizes.tobytes()], "ids": ids})
    return work


def _add_up(queries: list[dict[int, int]], n_docs: int, n_terms: int, last: int | None):
    """One stage: each query's accumulators of a block, plus what the stage's terms contribute.

    ``queries`` has the weight of each term, times its repeats. The last stage
    returns the best ``last`` documents of the block with their ids.
    """
    def work(key: tuple[pa.Scalar, ...], bundle: pa.Table, postings: pa.Table) -> pa.Table:
        owned, ids = {}, None
        for row, (term, docs, counts, sizes) in enumerate(zip(*(postings[c].to_pylist() for c in ("term", "docs", "counts", "sizes")), strict=True)):
            if term is None:
                ids = postings["ids"].combine_chunks().slice(row, 1).flatten()
                continue
            count, size = np.frombuffer(counts, "<i4").astype(np.int64), np.frombuffer(sizes, "<i4").astype(np.int64)
            length = 75 + 25 * size * n_docs // n_terms
            owned[term] = np.frombuffer(docs, "<i4"), 1_000_000_000 * count // (1000 * count + 12 * length)
        carried = dict(zip(bundle["query"].to_pylist(), zip(bundle["docs"].to_pylist(), bundle["scores"].to_pylist(), strict=True), strict=True))
        rows = 1 + max([int(d.max()) for d, _ in owned.values()] + [int(np.frombuffer(d, "<i4").max()) for d, _ in carried.values()], default=-1)
        place = np.empty(0, np.int64) if ids is None else np.argsort(pc.sort_indices(ids, null_placement="at_start").to_numpy())
        total, found = np.zeros(rows, np.int64), []
        for nth, weights in enumerate(queries):
            terms = weights.keys() & owned.keys() if len(weights) < len(owned) else [t for t in owned if t in weights]
            if not terms and nth not in carried:
                continue
            total[:] = 0
            if nth in carried:
                docs, scores = carried[nth]
                total[np.frombuffer(docs, "<i4")] = np.frombuffer(scores, "<i8")
            for term in terms:
                docs, shares = owned[term]
                total[docs] += weights[term] * shares
            met = np.flatnonzero(total)
            if last is not None and len(met) > last:
                met = met[total[met] >= np.partition(total[met], -last)[-last]]
                met = met[np.lexsort((place[met], -total[met]))[:last]]
            if len(met):
                found.append((nth, met.astype("<i4"), total[met]))
        if last is None:
            return pa.table({"block": pa.array([key[0].as_py()] * len(found), pa.int64()), "query": pa.array([f[0] for f in found], pa.int32()),
                             "docs": pa.array([f[1].tobytes() for f in found], pa.binary()), "scores": pa.array([f[2].tobytes() for f in found], pa.binary())})
        docs = np.concatenate([np.empty(0, "<i4"), *(f[1] for f in found)])
        return pa.table({"query": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int32()),
                         "doc": ids.take(pa.array(docs)), "score": np.concatenate([np.empty(0, np.int64), *(f[2] for f in found)])})
    return work


def _search(docs: DataFrame, queries: list[tuple[object, bytes]], top: int) -> DataFrame:
    """The best documents for queries of bounded size, as (``query``, ``rank``, ``doc``, ``score``); ``query`` is a position in the list."""
    spark, id_type = docs.sparkSession, docs.schema[0].dataType.simpleString()
    asked = [dict(zip(*(a.tolist() for a in np.unique(block.word_hashes()[a:b].view(np.int64), return_counts=True)), strict=True))
             for _, block in _blocks([q[1] for q in queries]) for a, b in zip(block.first, block.first[1:])]
    vocabulary = np.array(sorted(set().union(*asked)) or [0], np.int64)
    arrow_id = docs.limit(0).toArrow().schema[0].type
    index = reuse(map_batches(docs, _index(vocabulary, arrow_id), f"{INDEX}, ids array<{id_type}>"))

    sizes = index.where("term is null").select(F.col("sizes"))

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8")
            yield pa.record_batch({"docs": [int((every > 0).sum())], "terms": [int(every.sum())]})

    n_docs, n_terms = map_batches(sizes, totals, "docs long, terms long").agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    # One row for each term of the queries, whose size is bounded.
    frequency = dict(index.where("term is not null").groupBy("term").agg((F.sum(F.octet_length("docs")) / 4).cast("long")).collect())
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in frequency.items()}
    queries_by_weight = [{term: weight[term] * n for term, n in terms.items() if weight.get(term)} for terms in asked]

    stage = reduce(lambda rest, i: F.when(F.col("df") <= STAGE_SHARES[i] * n_docs, i).otherwise(rest), reversed(range(len(STAGE_SHARES))), F.lit(len(STAGE_SHARES)))
    owners = spark.createDataFrame(list(frequency.items()), "owned long, df long").select("owned", stage.alias("stage"))
    owned = index.join(F.broadcast(owners), F.col("term") == F.col("owned"), "left").withColumn("stage", F.coalesce("stage", F.lit(len(STAGE_SHARES))))
    bundles = spark.createDataFrame([], "block long, query int, docs binary, scores binary")
    for i in range(len(STAGE_SHARES) + 1):
        is_last = i == len(STAGE_SHARES)
        postings = owned.where(F.col("stage") == i).select(*index.columns)
        bundles = bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(
            _add_up(queries_by_weight, n_docs, max(1, n_terms), top if is_last else None),
            f"query int, doc {id_type}, score long" if is_last else "block long, query int, docs binary, scores binary")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return bundles.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query", "rank", "doc", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents for each row of ``queries``, as ``query_col``, ``rank``, ``id_col`` and ``score``.

    Terms are compared without regard to the case of ASCII letters. Of N
    documents with a term, df have a given one, and L is the length of all in
    terms. A term that a document of n terms has tf times adds
    w * (10^9 tf div (1000 tf + 12 m)) for each of its occurrences in the query,
    where w = floor(1000 ln((2N + 2) / (2df + 1))), m = 75 + (25 n N div L) and
    div rounds down.

    Scores are above 0; a query without such documents has no rows, like one
    without a text. Equal scores go by ``id_col``, null first. Each row of
    either table counts as a document or query of its own, also if it repeats.
    Large query tables are searched for in several passes of bounded size.
    """
    asked = queries.where(F.col(query_text_col).isNotNull()).select(F.col(query_col).alias("id"), F.col(query_text_col).cast("binary").alias("text"))
    passes = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES))
    rows, results = docs.select(F.col(id_col), F.col(text_col).cast("binary")), []
    for i in range(passes):
        part = [(r[0], bytes(r[1])) for r in asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).collect()]
        names = docs.sparkSession.createDataFrame(list(enumerate(q[0] for q in part)), f"nth int, name {asked.schema[0].dataType.simpleString()}")
        found = _search(rows, part, top).join(F.broadcast(names), F.col("query") == F.col("nth"))
        results.append(found.select(F.col("name").alias(query_col), "rank", F.col("doc").alias(id_col), "score"))
    return reduce(DataFrame.union, results)
