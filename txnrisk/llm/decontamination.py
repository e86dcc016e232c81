"""Benchmark texts inside a corpus, also in other words, by latent semantic retrieval.

Short passages of every document and of every benchmark item are placed in one
latent space: TF-IDF vectors of the words, projected on the leading singular
vectors of the corpus. An item's passages are the queries, and every passage of
the corpus with a high cosine to one is a candidate. For each candidate the item
is compared with the text around the passage: their longest common subsequence
of words must cover most of the item, and its answer, the end of the item, must
be there too. Changed, added and dropped words lower both measures a little and
don't hide a copy.

Passages of the corpus don't overlap. Queries begin every few words of an item, so
each passage that lies within a copy is compared with nearly the same words of its
original, wherever the copy begins. Any one of them leads to the copy, which may be
reworded elsewhere. A passage that an item has word for word is also found by its
hash, whatever the latent space makes of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches
from txnrisk.llm.words import Block, blocks, range_hashes

#: Words are counted in 2**TERM_BITS columns by hash.
TERM_BITS = 15
DIMENSIONS = 64
SPARE = 8
#: Documents that the latent space is fitted on, at most; all documents are indexed and searched.
FIT_DOCUMENTS = 20_000
#: Passages of the fit are this long.
FIT_WORDS = 32

LEAST_COSINE = 0.7
#: Share of a candidate passage's words that the item must have too before the texts are aligned.
LEAST_SHARED = 0.5
#: Shares of an item's words, and of its answer's, that must be found in order.
LEAST_COMMON = 0.7
LEAST_ANSWER = 0.5
ANSWER_WORDS = 5

#: Items that are searched for in one pass over the corpus.
ITEMS_PER_PASS = 5000
#: Passages that are compared with all queries at a time.
ROWS = 256
#: Candidates whose words are looked up at a time.
CANDIDATES = 1 << 14
#: Queries that begin within the length of one passage. Neighbours in between overlap with one of them in most words.
QUERIES_A_PASSAGE = 4
#: Least weight of a term, so that texts which every document has can be found too.
LEAST_WEIGHT = 0.1

#: Everything but ASCII letters, digits and the bytes of other alphabets separates words.
SEPARATORS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])


def _terms(block: Block) -> np.ndarray:
    return (block.word_hashes() >> np.uint64(64 - TERM_BITS)).astype(np.int32)


def _lowered(texts: Iterable[bytes | None]) -> list[bytes]:
    return [(t or b"").lower() for t in texts]


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each term occurs; the last number counts the texts."""
    counts = np.zeros((1 << TERM_BITS) + 1, np.int64)
    for batch in batches:
        for _, block in blocks(_lowered(batch.column(0).to_pylist()), separators=SEPARATORS):
            pairs = np.sort(block.text_of_words() << TERM_BITS | _terms(block))
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            counts[:-1] += np.bincount(pairs & ((1 << TERM_BITS) - 1), minlength=1 << TERM_BITS)
            counts[-1] += len(block.texts)
    met = np.flatnonzero(counts)
    yield pa.record_batch({"term": met, "n": counts[met]})


def term_weights(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse document frequency of every term over the whole corpus, and the number of texts."""
    counts = map_batches(texts, _document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros((1 << TERM_BITS) + 1, np.int64)
    for term, n in counts.collect():
        found[term] = n
    return (np.log((1 + found[-1]) / (1 + found[:-1])) + LEAST_WEIGHT).astype(np.float32), int(found[-1])


def _fit_rows(weights: np.ndarray, basis: np.ndarray, gram: bool):
    """One pass of the factorisation: for the passages A of a partition, AᵀAB, or BᵀAᵀAB if ``gram``."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = basis.value * weights[:, None]
        total = np.zeros((table.shape[1] if gram else len(table), table.shape[1]), np.float64)
        for batch in batches:
            for _, block in blocks(_lowered(batch.column(0).to_pylist()), separators=SEPARATORS):
                at, terms = _grid(block, FIT_WORDS), _terms(block)
                for lo in range(0, len(at), ROWS):
                    rows = terms[at[lo : lo + ROWS, None] + np.arange(FIT_WORDS)]
                    size = np.sqrt((weights[rows] ** 2).sum(axis=1, keepdims=True)) + 1e-9
                    placed = table[rows].sum(axis=1) / size
                    if gram:
                        total += placed.T @ placed
                    else:
                        order = np.argsort(rows, axis=None)
                        sorted_terms = rows.ravel()[order]
                        first = np.flatnonzero(np.diff(sorted_terms, prepend=-1))
                        sums = np.add.reduceat((placed / size)[order // FIT_WORDS], first)
                        total[sorted_terms[first]] += sums * weights[sorted_terms[first], None]
        yield pa.record_batch({"part": [total.astype("<f4").tobytes()]})
    return work


def latent_space(texts: DataFrame, weights: np.ndarray, n_texts: int, fit_documents: int) -> np.ndarray:
    """Coordinates of every term: a randomised singular value decomposition of TF-IDF passages.

    Random vectors multiplied by AᵀA lean towards the leading singular vectors of
    A; an orthogonal basis of the results spans them. A second pass measures the
    passages in that basis, which gives the singular values, and every axis is
    scaled to unit variance. Each pass sums one small matrix for each task.
    """
    sc = texts.sparkSession.sparkContext
    share = min(1.0, fit_documents / max(1, n_texts))
    sample = texts.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)).coalesce(8)

    def summed(basis: np.ndarray, gram: bool) -> np.ndarray:
        shared = sc.broadcast(basis.astype(np.float32))
        parts = map_batches(sample, _fit_rows(weights, shared, gram), "part binary").toLocalIterator()
        total = sum((np.frombuffer(r.part, "<f4").astype(np.float64) for r in parts), np.zeros(1)).reshape(-1, basis.shape[1])
        shared.destroy()
        return total

    start = np.random.default_rng(5).standard_normal((len(weights), DIMENSIONS + SPARE))
    basis = np.linalg.qr(summed(start, gram=False) + 1e-9 * start)[0]
    values, turn = np.linalg.eigh(summed(basis, gram=True))
    lead = np.argsort(-values)[:DIMENSIONS]
    scale = 1 / np.sqrt(np.maximum(values[lead], 1e-6 * max(values.max(), 1e-9)))
    return weights[:, None] * _spread_unseen(basis @ (turn[:, lead] * scale))


def _spread_unseen(space: np.ndarray) -> np.ndarray:
    """Give every term that the fit hardly met a random direction of usual length.

    Such terms stand in short texts or behind the last full passage of a text.
    With coordinates near 0, texts made of them would have no place.
    """
    length = np.linalg.norm(space, axis=1)
    usual = np.median(length[length > 1e-3 * length.max()])
    unseen = np.flatnonzero(length < 1e-3 * usual)
    space[unseen] = np.random.default_rng(6).standard_normal((len(unseen), space.shape[1])) * usual / math.sqrt(space.shape[1])
    return space.astype(np.float32)


def _grid(block: Block, size: int) -> np.ndarray:
    """First words of the passages of ``size`` words that cut each text of a block from its start."""
    per_text = block.n_words // size
    nth = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return np.repeat(block.first[:-1], per_text) + nth * size


def _place(terms: np.ndarray, at: np.ndarray, size: int, space: np.ndarray) -> np.ndarray:
    placed = space[terms[at]]
    for i in range(1, size):
        placed += space[terms[at + i]]
    return placed / (np.linalg.norm(placed, axis=1, keepdims=True) + 1e-9)


@dataclass
class Item:
    """A benchmark text: its id, the places of its words, and the same for its answer."""

    id: object
    n: int
    places: dict[int, int]
    n_answer: int
    answer_places: dict[int, int]


@dataclass
class Passages:
    """Passages of one length from all items: vectors of the queries, and hashes of every passage for word-for-word copies."""

    vectors: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    hashes: np.ndarray
    hash_item: np.ndarray
    hash_offset: np.ndarray

    def near(self, placed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``placed`` with the item and offset of each query that is near, in order, some at a time."""
        near = np.flatnonzero(placed @ self.vectors >= LEAST_COSINE)
        for i in range(0, len(near), CANDIDATES):
            row, query = np.divmod(near[i : i + CANDIDATES], len(self.item))
            yield row, self.item[query], self.offset[query]

    def equal(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for passages that an item has word for word."""
        lo, hi = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        row = np.repeat(np.arange(len(hashes)), hi - lo)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[row]
        return row, self.hash_item[nth], self.hash_offset[nth]


class Queries:
    """Passages of the benchmark items, by length."""

    def __init__(self, items: list[tuple[object, bytes]], space: np.ndarray):
        self.items: list[Item] = []
        by_size: dict[int, tuple[list, ...]] = {}
        #: A bit for each item and term, set if the item has the term.
        self.has = np.zeros((len(items), 1 << TERM_BITS >> 3), np.uint8)
        for item_id, text in items:
            block = Block([text.lower()], SEPARATORS)
            n = int(block.n_words[0])
            if not n:
                continue
            words, terms = block.word_hashes().tolist(), _terms(block)
            last = Block([text.strip().rstrip(b".!?").replace(b"\n", b".").rpartition(b". ")[2].lower()], SEPARATORS).n_words[0]
            size = 1 << int(math.log2((n + 1) / 2))
            nth, every = len(self.items), np.arange(n - size + 1)
            asked = every[:: max(1, size // QUERIES_A_PASSAGE)]
            parts = (_place(terms, asked, size, space), np.full(len(asked), nth), asked,
                     range_hashes(block.word_hashes(), every, every + size), np.full(len(every), nth), every)
            for column, part in zip(by_size.setdefault(size, ([], [], [], [], [], [])), parts, strict=True):
                column.append(part)
            np.bitwise_or.at(self.has[nth], terms >> 3, (1 << (terms & 7)).astype(np.uint8))
            answer = min(n, max(ANSWER_WORDS, int(last)))
            self.items.append(Item(item_id, n, word_places(words), answer, word_places(words[-answer:])))
        self.lengths = np.array([item.n for item in self.items], np.int64)
        self.by_size = {}
        for size, columns in by_size.items():
            vectors, item, offset, *hashed = (np.concatenate(c) for c in columns)
            order = np.argsort(hashed[0], kind="stable")
            self.by_size[size] = Passages(vectors.T.copy(), item, offset, *(h[order] for h in hashed))

    def shared(self, item: np.ndarray, terms: tuple[np.ndarray, np.ndarray], lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """How many of the words from ``lo`` to ``hi`` each item has too; ``terms`` are the words' places in ``has``."""
        count = np.zeros(len(item), np.int32)
        row, has, least = item * self.has.shape[1], self.has.ravel(), (hi - lo).min() if len(lo) else 0
        byte, bit = terms
        for i in range((hi - lo).max(initial=0)):
            at = lo + i if i < least else np.minimum(lo + i, len(byte) - 1)
            found = (has[row + byte[at]] & bit[at]) != 0
            count += found if i < least else found & (lo + i < hi)
        return count


def word_places(words: list[int]) -> dict[int, int]:
    """For each word, the places where it stands as the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_words(places: dict[int, int], n: int, other: list[int]) -> int:
    """Longest common subsequence of ``n`` words at ``places`` and another text; a bit for each column of the usual table."""
    full = (1 << n) - 1
    row = full
    for word in other:
        if word in places and (hit := row & places[word]):
            row = (row + hit | row - hit) & full
    return n - row.bit_count()


def _search(queries, space):
    """Compare every passage with all queries, and verify what is near."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, table = queries.value, space.value
        for batch in batches:
            rows = []
            for offset, block in blocks(_lowered(batch.column(1).to_pylist()), separators=SEPARATORS):
                terms, words, text_of, best = _terms(block), block.word_hashes(), block.text_of_words(), {}
                places = terms >> 3, (1 << (terms & 7)).astype(np.uint8)
                for size, passages in asked.by_size.items():
                    at = _grid(block, size)
                    row, item, where = passages.equal(range_hashes(words, at, at + size))
                    _check(asked, block, words, places, text_of, size, at[row], item, where, best)
                    for lo in range(0, len(at), ROWS):
                        part = at[lo : lo + ROWS]
                        for row, item, where in passages.near(_place(terms, part, size, table)):
                            _check(asked, block, words, places, text_of, size, part[row], item, where, best)
                rows += [(offset + text, asked.items[item].id, *found) for (text, item), found in best.items()]
            if rows:
                text, item, common, answer, start = zip(*rows, strict=True)
                yield pa.record_batch({"id": batch.column(0).take(pa.array(text)), "item": pa.array(item), "common": pa.array(common, pa.float64()),
                                       "answer": pa.array(answer, pa.float64()), "start_word": pa.array(start, pa.int64())})
    return work


def _check(asked: Queries, block: Block, words: np.ndarray, places: tuple[np.ndarray, np.ndarray], text_of: np.ndarray, size: int,
           passage: np.ndarray, item: np.ndarray, where: np.ndarray, best: dict) -> None:
    """Verify the candidates that have enough words in common with their item."""
    for text, nth, start, lo, hi in _alike(asked, block, places, text_of, size, passage, where, item):
        if best.get((text, nth), (0.0,))[0] < 1:
            _verify(asked.items[nth], (text, nth), start, int(block.first[text]), lo, words[lo:hi].tolist(), best)


def _alike(asked: Queries, block: Block, places: tuple[np.ndarray, np.ndarray], text_of: np.ndarray, size: int,
           passage: np.ndarray, where: np.ndarray, item: np.ndarray) -> set[tuple[int, int, int, int, int]]:
    """Candidates around which enough of the item's words lie, in any order.

    Each has its text, its item, the place where the item would start, and the
    first and last place of the words to compare it with.
    """
    # The queries of an item stand together, and their candidates for one passage share its count.
    first = np.flatnonzero((np.diff(passage, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
    shared = asked.shared(item[first], places, passage[first], passage[first] + size)
    kept = np.repeat(shared >= LEAST_SHARED * size, np.diff(first, append=len(item)))
    passage, where, item = passage[kept], where[kept], item[kept]
    text, start, n = text_of[passage], passage - where, asked.lengths[item]
    slack = n // 4 + 1
    lo, hi = np.maximum(block.first[text], start - slack), np.minimum(block.first[text + 1], start + n + slack)
    # No more words than these can be found in order.
    kept = asked.shared(item, places, lo, hi) / n >= LEAST_COMMON
    return set(zip(*(x[kept].tolist() for x in (text, item, start, lo, hi)), strict=True))


def _verify(item: Item, key: tuple[int, int], start: int, first: int, lo: int, around: list[int], best: dict) -> None:
    """Keep the item's best place in each text, if its words and its answer are there in order."""
    n = item.n
    common = common_words(item.places, n, around) / n
    if common < max(LEAST_COMMON, best.get(key, (0.0,))[0]):
        return
    answer = common_words(item.answer_places, item.n_answer, around[-(item.n_answer + 2 * (n // 4 + 1)) :]) / item.n_answer
    if answer >= LEAST_ANSWER:
        best[key] = (common, answer, max(start, lo) - first)


def _asked(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str, fit_documents: int) -> Iterator[tuple]:
    """Queries of each pass and the latent space, ready for the workers."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    weights, n_texts = term_weights(texts)
    space = latent_space(texts, weights, n_texts, fit_documents)
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(item_col, F.col(item_text_col).cast("binary"))
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    shared = spark.sparkContext.broadcast(space)
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(passes)) == i).collect()
        yield spark.sparkContext.broadcast(Queries([(r[0], bytes(r[1])) for r in part], space)), shared


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Benchmark items that documents contain, also reworded.

    One row for each document and item found: ``id_col``, ``item_col``,
    ``common`` (share of the item's words found in order), ``answer`` (the same
    for its end) and ``start_word``, the match's place in the document. Null and
    wordless texts match nothing, on either side; repeated rows give repeated
    results. Letter case and punctuation don't matter. The benchmark is searched
    for in passes of bounded size over the whole corpus.
    """
    kinds = f"id {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}"
    rows = docs.select(id_col, F.col(text_col).cast("binary"))
    found = [map_batches(rows, _search(*asked), f"{kinds}, common double, answer double, start_word long")
             for asked in _asked(docs, benchmark, text_col, item_col, item_text_col, fit_documents)]
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": id_col, "item": item_col})


def drop_benchmark_texts(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text", fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` in which ``find_benchmark_texts`` would find nothing, with all their columns."""
    def clean(asked):
        search = _search(*asked)

        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary())
                numbered = pa.record_batch({"id": np.arange(len(batch)), "text": texts})
                keep = np.ones(len(batch), bool)
                for found in search([numbered]):
                    keep[found.column(0).to_numpy()] = False
                yield batch.filter(pa.array(keep))
        return work

    kept = docs
    for asked in _asked(docs, benchmark, text_col, item_col, item_text_col, fit_documents):
        kept = map_batches(kept, clean(asked), docs.schema)
    return kept
