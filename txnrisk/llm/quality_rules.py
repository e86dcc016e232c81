"""Quality rules as a ledger of bits.

Texts are measured once. The ledger keeps each document's measurements and one
number whose bits say which rules it fails. A policy is a named, versioned set of
rules; applying another policy, or asking what a rule would change, reads the
ledger and not the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches
from txnrisk.llm.words import Block, blocks, mix, range_hashes

#: Characters that prose rarely holds.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

#: Bit of the ledger for each rule, and the SQL condition under which a document
#: fails it. Bits keep their meaning for good; new rules take new bits.
RULES = {
    "short": (0, "n_words < 10"),
    "repetitive": (1, "100 * n_repeat_words > 20 * n_words"),
    "symbols": (2, "10 * n_symbols > n_words"),
    "repeated_lines": (3, "3 * n_dup_lines > 2 * n_lines"),
    "word_length": (4, "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    "capitals": (5, "2 * n_capitals > word_chars"),
}

#: Rules that each version of the filter applies.
POLICIES = {
    "base-1": ["short", "repetitive"],
    "strict-1": ["short", "repetitive", "symbols", "repeated_lines", "word_length", "capitals"],
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _per_text(block: Block, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[block.text_at[1:] - 1] - total[block.text_at[:-1]]


def _repeated_words(block: Block, words: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window occurring twice or more in that text."""
    at = block.windows(REPEAT_WINDOW)
    text = block.text_of_words()
    if not len(at):
        return np.zeros(len(block.texts), np.int64)
    hashes = range_hashes(words, at, at + REPEAT_WINDOW) ^ mix(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    twice = np.zeros(len(words) + REPEAT_WINDOW, bool)
    repeated = at[order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]]
    for i in range(REPEAT_WINDOW):
        twice[repeated + i] = True
    return np.bincount(text[twice[: len(words)]], minlength=len(block.texts))


def _line_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and those equal to an earlier line of the text."""
    ends = np.union1d(np.flatnonzero(block.data == 10), block.text_at[1:] - 1)
    starts = np.concatenate(([0], ends[:-1] + 1))
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(block.text_at, starts, side="right") - 1
    hashes = range_hashes(block.data, starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(hashes, return_index=True)
    lines = np.bincount(text, minlength=len(block.texts))
    return lines, lines - np.bincount(text[first], minlength=len(block.texts))


def measure(block: Block) -> dict[str, np.ndarray]:
    """The measurements of every text of a block."""
    n_lines, n_dup_lines = _line_counts(block)
    spaces = np.ones(len(block.data) + 1, np.int64)
    np.add.at(spaces, block.starts, -1)
    np.add.at(spaces, block.ends, 1)
    in_word = np.cumsum(spaces[:-1] - 1) < 0
    return {
        "n_words": block.n_words, "word_chars": _per_text(block, in_word & ~_CONTINUES[block.data]),
        "n_symbols": _per_text(block, _IS_SYMBOL[block.data]), "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeated_words(block, block.word_hashes()), "n_lines": n_lines,
        "n_capitals": _per_text(block, _IS_CAPITAL[block.data]),
    }


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure(block) for _, block in blocks(batch.column(1).to_pylist())]
        columns = {m: np.concatenate([p[m] for p in parts]).astype(np.int64) if parts else np.empty(0, np.int64) for m in MEASURES}
        yield pa.record_batch({"id": batch.column(0), **columns})


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measurements and ``failed``, the bits of the rules that each document fails.

    A null text counts as empty and fails the rule on short texts. Repeated rows
    give repeated results. Columns other than the two named ones are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    measured = map_batches(docs.select(id_col, F.col(text_col).cast("binary")), _measure_batches,
                           f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(fails), 1 << bit).otherwise(0) for bit, fails in RULES.values()]
    return measured.withColumnRenamed("id", id_col).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def policy_bits(policy: str) -> int:
    return sum(1 << RULES[rule][0] for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would stay without it.

    One row for each rule, with ``rule``, ``n_failed`` and ``n_only``; an empty
    ledger gives zeros.
    """
    own = F.col("failed").bitwiseAND(F.lit(policy_bits(policy)))
    counts = ledger.groupBy(own.alias("bits")).count()
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULES[rule][0]).alias("bit")) for rule in POLICIES[policy]]
    sums = [F.struct(r["rule"].alias("rule"), F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(r["bit"]) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
                     F.coalesce(F.sum(F.when(F.col("bits") == r["bit"], F.col("count"))), F.lit(0)).alias("n_only")) for r in rules]
    return counts.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
