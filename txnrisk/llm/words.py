"""Words, word windows and their hashes over whole batches of texts.

A word is a run of bytes other than space, tab and the line-break characters
0x0A to 0x0D. Texts are handled many at a time: a ``Block`` joins them into one
byte array, so that finding words and hashing windows are a few NumPy calls
however short the texts are. Positions never cross from one text into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: True for the bytes that separate words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text that one block holds at most; a longer text gets a block of its own.
BLOCK_BYTES = 1_000_000

_BASE = 0xC2B2AE3D27D4EB4F
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses, for exponents up to ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 2 * len(_powers))
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[lo:hi]`` for each pair of positions, equal for equal contents.

    Uses one running sum for all ranges, so that long and overlapping ranges
    cost no more than short ones.
    """
    powers, inverses = _tables(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=total[1:])
    return mix((total[hi] - total[lo]) * inverses[lo])


class Block:
    """Some texts, their words and where each text's words begin."""

    def __init__(self, texts: list[bytes], separators: np.ndarray = SPACE):
        self.texts = texts
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        #: Position of each text in ``data``; one space stands between two texts.
        self.text_at = np.concatenate(([0], np.cumsum(lengths + 1)))
        self.data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(separators[self.data], prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        #: Text i has the words ``first[i]`` up to, not including, ``first[i + 1]``.
        self.first = np.searchsorted(self.starts, self.text_at)
        self.n_words = np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def text_of_words(self) -> np.ndarray:
        """For each word, the number of its text within the block."""
        return np.repeat(np.arange(len(self.texts)), self.n_words)

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that lie in one text."""
        last = np.repeat(self.first[1:], self.n_words) - size
        at = np.arange(len(last))
        return at[at <= last]


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES, separators: np.ndarray = SPACE) -> Iterator[tuple[int, Block]]:
    """Cut a list of texts (null: empty) into blocks; yields each block's offset in the list."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > start and held + n > limit:
            yield start, Block([t or b"" for t in texts[start:i]], separators)
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, Block([t or b"" for t in texts[start:]], separators)
