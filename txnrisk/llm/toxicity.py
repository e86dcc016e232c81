"""Toxic texts, told apart by a linear classifier over character n-grams.

Insults vary in ending, spelling and language, but share runs of characters.
Every run of a few characters is a feature. Its weight in a text is how often it
occurs times its *log-count ratio*: the logarithm of how much more often toxic
training texts have it than clean ones do, as in naive Bayes. Each text's
weights are scaled to unit length, so that long texts score like short ones, and
a logistic regression learns what to make of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches
from txnrisk.llm.words import mix
from txnrisk.session import reuse

#: Characters of an n-gram.
SIZES = (5, 6)
#: N-grams are counted in 2**GRAM_BITS columns by hash.
GRAM_BITS = 20
#: Labelled documents that the classifier is fitted on, at most; all documents are scored.
SAMPLE_DOCUMENTS = 10_000
#: An n-gram is a feature if so many training texts have it and its log-count ratio is as far from 0.
LEAST_TEXTS = 10
LEAST_RATIO = 1.5

STEPS = 150
RATE = 0.1
PENALTY = 1e-5
#: Bytes of text that are cut into n-grams at a time; a longer text is cut alone.
CHUNK_BYTES = 1_000_000

#: ASCII characters other than letters and digits count as spaces.
_PLAIN = np.array([c if chr(c).isalnum() else 32 for c in range(128)], np.uint32)


def gram_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The column of every n-gram of some texts, and the number of the text that each lies in.

    A text is lower-cased and stands between two spaces, so that the beginnings
    and endings of words are part of n-grams. Invalid bytes count as one
    replacement character each.
    """
    decoded = [f" {(t or b'').decode('utf-8', 'replace').lower()} " for t in texts]
    points = np.frombuffer("".join(decoded).encode("utf-32-le", "replace"), "<u4")
    points = np.where(points < 128, _PLAIN[np.minimum(points, 127)], points).astype(np.uint64)
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in decoded])
    hashes, owners, rolling = [], [], np.zeros(len(points), np.uint64)
    for n in range(1, max(SIZES) + 1):
        rolling = rolling[: max(0, len(points) - n + 1)] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(1)
        if n in SIZES:
            inside = text_of[: len(rolling)] == text_of[n - 1 :]
            hashes.append(mix(rolling[inside] + np.uint64(n)) >> np.uint64(64 - GRAM_BITS))
            owners.append(text_of[: len(rolling)][inside])
    return np.concatenate(hashes).astype(np.int64), np.concatenate(owners)


def _chunks(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and held + len(text or b"") > CHUNK_BYTES:
            yield texts[start:i]
            start, held = i, 0
        held += len(text or b"")
    if start < len(texts):
        yield texts[start:]


@dataclass
class Features:
    """The n-grams that count, by column, with their log-count ratios."""

    columns: np.ndarray
    ratios: np.ndarray

    def of(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Texts as sparse rows of unit length, some at a time: their number, then row, feature and value of each entry."""
        place = np.full(1 << GRAM_BITS, -1, np.int32)
        place[self.columns] = np.arange(len(self.columns))
        for chunk in _chunks(texts):
            hashes, text = gram_hashes(chunk)
            feature = place[hashes]
            known = feature >= 0
            cells, counts = np.unique(text[known] << GRAM_BITS | feature[known], return_counts=True)
            row, col = cells >> GRAM_BITS, cells & ((1 << GRAM_BITS) - 1)
            value = self.ratios[col] * counts
            length = np.sqrt(np.bincount(row, value**2, len(chunk)))
            yield len(chunk), row, col, value / np.maximum(length, 1e-9)[row]


@dataclass
class ToxicityModel:
    features: Features
    weights: np.ndarray
    offset: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        parts = [np.bincount(row, self.weights[col] * value, n) for n, row, col, value in self.features.of(texts)]
        return _sigmoid(np.concatenate([np.empty(0), *parts]) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each n-gram in the partition: its occurrences in clean and in toxic texts, and how many texts have it."""
    total = np.zeros((3, 1 << GRAM_BITS), np.int64)
    for batch in batches:
        labels, texts = batch.column(1).to_numpy(), batch.column(0).to_pylist()
        done = 0
        for chunk in _chunks(texts):
            hashes, text = gram_hashes(chunk)
            cells, counts = np.unique(text << GRAM_BITS | hashes, return_counts=True)
            gram, toxic = cells & ((1 << GRAM_BITS) - 1), labels[done + (cells >> GRAM_BITS)]
            np.add.at(total, (toxic, gram), counts)
            np.add.at(total[2], gram, 1)
            done += len(chunk)
    met = np.flatnonzero(total[2])
    yield pa.record_batch({"gram": met, "clean": total[0, met], "toxic": total[1, met], "texts": total[2, met]})


def choose_features(sample: DataFrame) -> Features:
    """The telling n-grams of a sample with the columns ``text`` and ``label``.

    Counts are smoothed in proportion to the two classes, so that an n-gram
    which hardly occurs has a ratio near 0.
    """
    grams = map_batches(sample.select("text", "label"), _gram_counts, "gram long, clean long, toxic long, texts long")
    grams = grams.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "texts")])
    clean, toxic = grams.agg(F.sum("clean"), F.sum("toxic")).first()
    share = toxic / (clean + toxic)
    ratio = F.log((F.col("toxic") + share) / toxic) - F.log((F.col("clean") + 1 - share) / clean)
    # At most 2**GRAM_BITS rows of two numbers, however large the sample is.
    chosen = grams.withColumn("ratio", ratio).where((F.col("texts") >= LEAST_TEXTS) & (F.abs("ratio") >= LEAST_RATIO))
    rows = chosen.select("gram", "ratio").orderBy("gram").collect()
    return Features(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows]))


def fit_weights(labels: np.ndarray, row: np.ndarray, col: np.ndarray, value: np.ndarray, n_features: int) -> np.ndarray:
    """Logistic regression on sparse rows by gradient descent; the offset comes last. Both classes weigh the same."""
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    weights, speed, energy = (np.zeros(n_features + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        error = share * (_sigmoid(np.bincount(row, weights[col] * value, len(labels)) + weights[-1]) - labels)
        slope = np.append(np.bincount(col, error[row] * value, n_features), error.sum()) + PENALTY * weights
        speed, energy = 0.9 * speed + 0.1 * slope, 0.99 * energy + 0.01 * slope**2
        weights -= RATE * (speed / (1 - 0.9**step)) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """Fit a classifier on ``sample`` labelled documents at most, chosen by a hash of their id.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 clean). Other labels,
    null ids, ids with both labels and null texts are left out. Returns None
    unless texts of both kinds remain.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col)
    known = known.agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("__most")).where("label = __most")
    chosen = known.select(id_col, "label").orderBy(F.xxhash64(id_col), id_col).limit(sample)
    # The sample has a bounded number of rows with two numbers each.
    rows = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), id_col)
    texts = reuse(rows.select("text", "label"))
    if texts.select("label").distinct().count() < 2:
        return None
    features = choose_features(texts)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, found = 0, batch.column(1).to_numpy()
            for n, row, col, value in features.of(batch.column(0).to_pylist()):
                ends = np.searchsorted(row, np.arange(n + 1))
                pairs = [(col[a:b].astype("<i4").tobytes(), value[a:b].astype("<f4").tobytes()) for a, b in zip(ends, ends[1:])]
                yield pa.record_batch({"label": found[done : done + n], "cols": [p[0] for p in pairs], "vals": [p[1] for p in pairs]})
                done += n

    rows = sorted(map_batches(texts, entries, "label int, cols binary, vals binary").collect())
    sizes = [len(r.cols) // 4 for r in rows]
    col = np.frombuffer(b"".join(r.cols for r in rows), "<i4")
    value = np.frombuffer(b"".join(r.vals for r in rows), "<f4").astype(float)
    weights = fit_weights(np.array([r.label for r in rows]), np.repeat(np.arange(len(rows)), sizes), col, value, len(features.columns))
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability that the whole text is toxic.

    A null text counts as empty. Texts without a telling n-gram all get one
    score. Without a model every score is 0. Repeated rows give repeated results.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1).to_pylist()) if model else np.zeros(len(batch))
            yield pa.record_batch({"id": batch.column(0), "score": scores})

    kind = docs.schema[id_col].dataType.simpleString()
    out = map_batches(docs.select(id_col, F.col(text_col).cast("binary")), work, f"id {kind}, score double")
    return out.withColumnRenamed("id", id_col)
