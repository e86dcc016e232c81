"""Near-duplicate documents by SimHash fingerprints.

Finding all fingerprints within a few bits of each other is a search in Hamming
space. A table holds the distance of every fingerprint to a fixed set of
reference fingerprints (pivots). By the triangle inequality two fingerprints
can't be nearer than the largest difference between their table rows, so most
pairs are discarded by comparing those few small numbers, and only the
survivors are compared bit by bit.

Pairs meet in groups that share most blocks of bits: with d differing bits at
most, two fingerprints cut into d + 4 blocks agree in at least 4 of them. Copies
are counted once, as one fingerprint, before any pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches
from txnrisk.operators.components import components
from txnrisk.session import reuse

PIVOTS = 16
SHARED_BLOCKS = 4
_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, _SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=True)]
    by_byte = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fp`` of every row."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t or b"", shingle) for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"id": batch.column(0), "fp": pa.array(found, pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, F.col(text_col).cast("binary")), work, f"id {kind}, fp long")


def _pivots() -> list[int]:
    return [int(x) for x in np.random.default_rng(7).integers(-(1 << 63), (1 << 63) - 1, PIVOTS)]


def _distance_table(fp: Column) -> list[Column]:
    """Distances to the pivots, eight to a column, a byte each."""
    near = [F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("long") for p in _pivots()]
    return [reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in enumerate(near[k : k + 8])]) for k in range(0, PIVOTS, 8)]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``distinct`` has one row (``id``, ``fp``) for each fingerprint.
    """
    n = max_bits + SHARED_BLOCKS
    cuts = [64 * i // n for i in range(n + 1)]
    mask = lambda kept: sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in kept)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(signed(mask(kept)))).alias("bits"))
            for i, kept in enumerate(combinations(range(n), SHARED_BLOCKS))]
    table = distinct.select("id", "fp", *[c.alias(f"near{i}") for i, c in enumerate(_distance_table(F.col("fp")))])
    keyed = table.withColumn("key", F.explode(F.array(*keys))).select("id", "fp", "near0", "near1", "key.blocks", "key.bits")
    a, b = keyed.alias("a"), keyed.alias("b")
    at = lambda side, i: F.shiftright(F.col(f"{side}.near{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(127))
    within = reduce(and_, [F.abs(at("a", i) - at("b", i)) <= max_bits for i in range(PIVOTS)])
    exact = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    same = (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fp") < F.col("b.fp"))
    return a.join(b, same & within & exact).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component``, the smallest id that can be reached over pairs whose
    fingerprints differ in ``max_bits`` bits at most. A null or wordless text
    has fingerprint zero and is linked like any other. Repeated rows give
    repeated results. Rows without an id are returned but link nothing.
    Columns other than the two named ones are not read.
    """
    marked = reuse(fingerprints(docs, id_col, text_col, shingle))
    distinct = marked.where("id is not null").groupBy("fp").agg(F.min("id").alias("id"))
    # An id that occurs with several texts is one document and joins their groups.
    several = marked.groupBy("id").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high").select("id")
    own = (marked.join(several, "id", "left_semi").distinct().join(distinct.withColumnRenamed("id", "first"), "fp")
           .select(F.col("first").alias("a"), F.col("id").alias("b")))
    roots = components(near_links(distinct, max_bits).union(own))
    groups = (distinct.join(roots, F.col("id") == F.col("node"), "left")
              .select("fp", F.coalesce("component", "id").alias("component")))
    return marked.join(groups, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component")
