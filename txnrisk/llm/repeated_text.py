"""Removal of passages that occur more than once in a corpus.

Every window of 35 consecutive words is judged: if its word sequence also
starts anywhere else, its words are removed. Comparing all windows would move
the corpus through the network many times over, so a count-min sketch comes
first:

1. Each window is represented by its *anchor*, the smallest hash among its
   12-word parts. Equal windows have equal anchors at different places, so the
   number of places of an anchor is never below the number of its windows, and
   neighbouring windows mostly share one. Every partition counts anchors in a
   sketch of its own, and the sketches are merged cell by cell.
2. Only windows whose anchor the merged sketch estimates at two or more are
   grouped by their own hash. The sketch never underestimates, so no repeated
   window is lost; a window that it overestimates turns out single here.

Windows repeated within one batch of texts are settled there and send one
witness, so that a passage found in a third of all documents gives the
grouping one row for each batch and not for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import list_column, map_batches
from txnrisk.llm.words import Block, blocks, mix, range_hashes

#: The sketch has two rows of 2**SKETCH_BITS cells; the merged sketch takes a
#: bit for each cell, 32 MB in all, on every worker. More cells keep it
#: selective for larger corpora, and results are the same with any number.
SKETCH_BITS = 27
SKETCH_ROWS = 2
SEGMENT_BITS = 20
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xA0761D6478BD642F], np.uint64)

#: Bytes of text within which repeated windows are settled at once.
SETTLED_BYTES = 4_000_000

#: Anchors that a task holds before it sends its counts on.
HELD_ANCHORS = 4_000_000


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def _anchors(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first words of the windows, each window's anchor, and the anchors at their places."""
    words, at = block.word_hashes(), block.windows(size)
    if not len(at):
        return words, at, np.empty(0, np.uint64), np.empty(0, np.uint64)
    span = max(1, 2 * size // 3 + 1)
    part = size - span + 1
    starts = np.arange(len(words) - part + 1)
    parts = range_hashes(words, starts, starts + part) | np.uint64(1)
    lowest = _slide(parts, span, np.minimum)
    # A place counts if some window of one text has its smallest part there.
    chosen = np.zeros(len(parts) + span - 1, np.uint64)
    chosen[at + span - 1] = lowest[at]
    return words, at, lowest[at], parts[_slide(chosen, span, np.maximum) == parts]


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(anchors * _SPREAD[row]) >> np.uint64(64 - bits)


def _partition_sketch(size: int, bits: int):
    """Counts of one partition as (segment, cells, whether each cell was met twice)."""
    def rows(anchors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        together = np.concatenate(anchors)
        for row in range(SKETCH_ROWS):
            cells, counts = np.unique(_cells(together, row, bits), return_counts=True)
            segments = cells >> np.uint64(SEGMENT_BITS)
            cuts = np.flatnonzero(np.diff(segments, prepend=np.uint64(1 << 63)))
            for lo, hi in zip(cuts, [*cuts[1:], len(cells)], strict=True):
                low = (cells[lo:hi] & np.uint64((1 << SEGMENT_BITS) - 1)).astype("<u4")
                yield pa.record_batch({"segment": pa.array([(row << 32) + int(segments[lo])], pa.int64()),
                                       "cells": [low.tobytes()], "twice": [np.packbits(counts[lo:hi] > 1).tobytes()]})

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, block in blocks(batch.column(0).to_pylist(), SETTLED_BYTES):
                held.append(_anchors(block, size)[3])
                n += len(held[-1])
                if n >= HELD_ANCHORS:
                    yield from rows(held)
                    held, n = [], 0
        if n:
            yield from rows(held)
    return work


def _merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partitions' cells, one segment after another; returns the cells met twice or more as bits."""
    segment, counts = None, None
    done = lambda: pa.record_batch({"segment": pa.array([segment], pa.int64()), "repeated": [np.packbits(counts > 1, bitorder="little").tobytes()]})
    for batch in batches:
        for now, cells, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now != segment:
                if segment is not None:
                    yield done()
                segment, counts = now, np.zeros(1 << SEGMENT_BITS, np.uint8)
            at = np.frombuffer(cells, "<u4")
            more = 1 + np.unpackbits(np.frombuffer(twice, np.uint8), count=len(at))
            counts[at] = np.minimum(2, counts[at] + more)
    if segment is not None:
        yield done()


def repeated_cells(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """The merged sketch of a one-column table of texts: a bit for each cell that counts two or more."""
    parts = map_batches(texts, _partition_sketch(size, bits), "segment long, cells binary, twice binary")
    merged = map_batches(parts.repartition("segment").sortWithinPartitions("segment"), _merge_segments,
                         "segment long, repeated binary")
    sketch = np.zeros((SKETCH_ROWS, max(1, (1 << bits) // 8)), np.uint8)
    for segment, cells in merged.toLocalIterator():
        row, at = segment >> 32, (segment & 0xFFFFFFFF) << (SEGMENT_BITS - 3)
        part = np.frombuffer(cells, np.uint8)[: sketch.shape[1]]
        sketch[row, at : at + len(part)] = part
    return sketch


def _estimated_repeated(anchors: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    repeated = np.ones(len(anchors), bool)
    for row in range(SKETCH_ROWS):
        cells = _cells(anchors, row, bits)
        repeated &= (sketch[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return repeated


def _candidates(size: int, bits: int, sketch):
    """Windows to group: (hash, text key, first word), and words already known to go as (text key, covered)."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            for offset, block in blocks(batch.column(2).to_pylist(), SETTLED_BYTES):
                words, at, anchors, _ = _anchors(block, size)
                at = at[_estimated_repeated(anchors, sketch.value, bits)]
                if not len(at):
                    continue
                hashes = range_hashes(words, at, at + size)
                order = np.argsort(hashes)
                new = np.diff(hashes[order], prepend=hashes[order[0]] - np.uint64(1)) != 0
                counts = np.diff(np.append(np.flatnonzero(new), len(order)))
                known = np.empty(len(order), bool)
                known[order] = np.repeat(counts > 1, counts)
                witness = np.zeros(len(order), bool)
                witness[order[new]] = True
                text = np.searchsorted(block.first, at, side="right") - 1
                sent = witness | ~known
                first = np.where(known, -1, at - block.first[text])[sent].astype(np.int32)
                yield _rows(hashes[sent], [k[offset + text[sent]] for k in keys], first, None)
                covered = cover(at[known], size, len(words))
                for i in np.unique(text[known]):
                    mine = np.packbits(covered[block.first[i] : block.first[i + 1]]).tobytes()
                    own = [k[offset + i : offset + i + 1] for k in keys]
                    yield _rows(own[0].view(np.uint64), own, np.array([-1], np.int32), [mine])
    return work


def _rows(hashes: np.ndarray, keys: list[np.ndarray], first: np.ndarray, covered: list[bytes] | None) -> pa.RecordBatch:
    return pa.record_batch({"hash": hashes.view(np.int64), "key0": keys[0], "key1": keys[1], "first": first,
                            "covered": pa.array(covered or [None] * len(first), pa.binary())})


def cover(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``at``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(size: int):
    """Texts without the words that their marks cover."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, firsts, masks = batch.columns
            values, offsets = list_column(firsts)
            n_words, n_removed, kept = [], [], []
            for i, (text, covered) in enumerate(zip(texts.to_pylist(), masks.to_pylist(), strict=True)):
                words = (text or b"").split()
                gone = cover(values[offsets[i] : offsets[i + 1]], size, len(words))
                for mask in covered:
                    gone |= np.unpackbits(np.frombuffer(mask, np.uint8), count=len(words)).astype(bool)
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                if n_removed[-1]:
                    words = [words[j] for j in np.flatnonzero(~gone)]
                kept.append(b" ".join(words))
            yield pa.record_batch({"id": ids, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return work


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                         sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Each document without the words of windows that occur more than once in the corpus.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space. Windows are judged on the texts as given, not on
    what is left of them. A null text counts as empty; a text shorter than a
    window keeps all its words; repeated rows are copies of one another and lose
    all windows. Columns other than the two named ones are not read.

    Windows are told apart by 64-bit hashes.
    """
    # Two independent hashes name a row's id and text, so equal rows share their marks.
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.xxhash64(id_col, text_col).alias("key0"), F.xxhash64(text_col, F.lit(1), id_col).alias("key1"),
                       text.alias("text"), F.col(id_col).alias("id"))
    sketch = repeated_cells(rows.select("text"), window, sketch_bits)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    found = map_batches(rows.select("key0", "key1", "text"), _candidates(window, sketch_bits, shared),
                        "hash long, key0 long, key1 long, first int, covered binary")
    same = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    marks = (found.withColumn("n", same).where("covered is not null or (n > 1 and first >= 0)")
             .groupBy("key0", "key1").agg(F.collect_list(F.when(F.col("first") >= 0, F.col("first"))).alias("firsts"), F.collect_list("covered").alias("masks")))
    marked = rows.join(marks, ["key0", "key1"], "left").select(
        "id", "text", F.coalesce("firsts", F.array().cast("array<int>")).alias("firsts"),
        F.coalesce("masks", F.array().cast("array<binary>")).alias("masks"))
    kind = docs.schema[id_col].dataType.simpleString()
    out = map_batches(marked, _cut(window), f"id {kind}, n_words long, n_removed long, kept binary")
    return out.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))
