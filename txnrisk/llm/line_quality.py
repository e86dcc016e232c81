"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. A line's own features and those of its
neighbours give it a score, and a chain over the lines favours runs of the same
kind. The forward-backward algorithm gives every line's probability of being
good; their mean, weighted by the lines' lengths, is calibrated into the
document's score.

Labels exist for documents only, so the lines of a training document all take
its label. What the field learns from them carries over to mixed documents,
since lines are judged one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches
from txnrisk.llm.words import Block, blocks, mix, range_hashes

#: Labelled documents that the field is fitted on, and the most lines that are taken from one of them.
SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 200

STEPS = 150
RATE = 0.1
PENALTY = 1e-3
#: Log-weight of two neighbouring lines being of one kind may not exceed this;
#: training documents never mix kinds, so nothing else would bound it.
MOST_STAY = 1.5

_GROUPS = [b"#*$%&|<>{}[]=\\^~_", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b"0123456789", b".,;:"]
_FLAGS = [np.isin(np.arange(256), list(g)) for g in _GROUPS]


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of a block, the lines' lengths in bytes, and each text's number of lines."""
    ends = np.union1d(np.flatnonzero(block.data == 10), block.text_at[1:] - 1)
    starts = np.concatenate(([0], ends[:-1] + 1))
    text = np.searchsorted(block.text_at, starts, side="right") - 1
    size = ends - starts
    words = block.word_hashes()
    first, last = np.searchsorted(block.starts, starts), np.searchsorted(block.starts, ends)
    n_words = last - first

    def share(flags: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return (total[hi] - total[lo]) / np.maximum(1, hi - lo)

    def earlier(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Whether the same hash came before in the same text."""
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes ^ mix(of.astype(np.uint64) + np.uint64(1)), return_index=True)[1]] = False
        return again

    word_sizes = block.ends - block.starts
    columns = [share(f[block.data], starts, ends) for f in _FLAGS]
    columns += [share(word_sizes, first, last) / 10, share(word_sizes == 1, first, last),
                share(earlier(words, block.text_of_words()), first, last),
                share(np.diff(words, prepend=np.uint64(0)) == 0, first, last),
                earlier(range_hashes(block.data, starts, ends), text) & (n_words > 0), np.log1p(n_words) / 5]
    own = np.stack(columns, axis=1).astype(np.float64)
    before = np.vstack([np.zeros_like(own[:1]), own[:-1]]) * np.concatenate(([False], text[1:] == text[:-1]))[:, None]
    after = np.vstack([own[1:], np.zeros_like(own[:1])]) * np.concatenate((text[:-1] == text[1:], [False]))[:, None]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size, np.bincount(text, minlength=len(block.texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Chains:
    """Chains of different lengths, stepped through together: the longest come first, so each step takes a prefix."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[self.order]
        active = np.searchsorted(-lengths[self.order], -np.arange(lengths.max(initial=0)), side="left")
        self.steps = [starts[:n] + t for t, n in enumerate(active)]

    def marginals(self, logits: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and of being of one kind with the next line (0 for the last)."""
        logits = np.clip(logits, -20, 20)
        good, keep = np.exp(logits), np.exp(stay)
        forward, backward = np.empty(len(logits)), np.full(len(logits), 0.5)
        same = np.zeros(len(logits))
        for t, at in enumerate(self.steps):
            p = forward[self.steps[t - 1][: len(at)]] if t else np.full(len(at), 0.5)
            up, down = good[at] * (p * keep + 1 - p), p + (1 - p) * keep
            forward[at] = up / (up + down) if t else good[at] / (1 + good[at])
        for t in range(len(self.steps) - 2, -1, -1):
            after = self.steps[t + 1]
            at = self.steps[t][: len(after)]
            up, down = good[after] * backward[after], 1 - backward[after]
            to_good, to_bad = keep * up + down, up + keep * down
            backward[at] = to_good / (to_good + to_bad)
            p = forward[at]
            alike = keep * (p * up + (1 - p) * down)
            same[at] = alike / (alike + p * down + (1 - p) * up)
        joint, other = forward * backward, (1 - forward) * (1 - backward)
        return joint / (joint + other), same


@dataclass
class LineField:
    """A fitted field and the calibration of its document scores."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: float
    slope: float = 1.0
    offset: float = 0.0

    def raw_scores(self, features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-odds of the length-weighted mean of each document's line marginals."""
        good, _ = Chains(lengths).marginals((features - self.centre) / self.scale @ self.weights, self.stay)
        text, weight = np.repeat(np.arange(len(lengths)), lengths), sizes + 1.0
        mean = np.bincount(text, good * weight, len(lengths)) / np.bincount(text, weight, len(lengths))
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def scores(self, features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.raw_scores(features, sizes, lengths) + self.offset)


def fit_field(features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit by gradient ascent on the likelihood of the lines' labels, then calibrate on the documents'."""
    centre, scale = features.mean(0, np.float64), features.std(0, np.float64) + 1e-6
    centre[-1], scale[-1] = 0, 1
    x, y = (features - centre) / scale, np.repeat(labels, lengths).astype(float)
    # Every document counts the same, however many lines it has.
    weight = np.repeat(1 / np.maximum(1, lengths), lengths) / len(lengths)
    chains, has_next = Chains(lengths), np.ones(len(y))
    has_next[np.cumsum(lengths) - 1] = 0
    params, speed, energy = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        good, same = chains.marginals(x @ params[:-1], params[-1])
        slope = np.append(x.T @ (weight * (y - good)), weight @ (has_next - same)) - PENALTY * params
        speed, energy = 0.9 * speed + 0.1 * slope, 0.99 * energy + 0.01 * slope**2
        params += RATE * (speed / (1 - 0.9**step)) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
        params[-1] = np.clip(params[-1], 0, MOST_STAY)
    field = LineField(centre, scale, params[:-1], float(params[-1]))

    raw = np.stack([field.raw_scores(features, sizes, lengths), np.ones(len(labels))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = _sigmoid(raw @ line)
        curve = raw.T @ (raw * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        line += np.linalg.solve(curve, raw.T @ (labels - p) - 1e-3 * (line - [1.0, 0.0]))
    field.slope, field.offset = float(line[0]), float(line[1])
    return field


def _training_lines(most: int):
    """Features of each text's lines; of a text with more than ``most``, a run of so many from a place that its content decides."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for offset, block in blocks(batch.column(0).to_pylist()):
                features, sizes, lengths = line_features(block)
                rows = []
                for i, (n, end) in enumerate(zip(lengths, np.cumsum(lengths), strict=True)):
                    at = end - n + (zlib.crc32(block.texts[i]) % (n - most + 1) if n > most else 0)
                    run = slice(at, at + min(n, most))
                    rows.append((labels[offset + i], features[run].astype("<f4").tobytes(), sizes[run].astype("<i8").tobytes()))
                label, lines, size = zip(*rows, strict=True)
                yield pa.record_batch({"label": pa.array(label, pa.int32()), "lines": list(lines), "sizes": list(size)})
    return work


def train_line_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "quality", sample: int = SAMPLE_DOCUMENTS, sample_lines: int = SAMPLE_LINES) -> LineField | None:
    """Fit a field on ``sample`` labelled documents at most, chosen by a hash of their id, and on ``sample_lines`` lines of each.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; others are
    ignored). Returns None if no labelled document has a text.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
              .dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(sample))
    # The sample has a bounded number of rows with two numbers each.
    rows = docs.where(F.col(text_col).isNotNull()).join(F.broadcast(chosen), id_col).select(F.col(text_col).cast("binary"), "label")
    lines = map_batches(rows, _training_lines(sample_lines), "label int, lines binary, sizes binary").collect()
    if not lines:
        return None
    lines.sort()
    sizes = [np.frombuffer(r.sizes, "<i8") for r in lines]
    lengths = np.array([len(s) for s in sizes])
    features = np.frombuffer(b"".join(r.lines for r in lines), "<f4").reshape(lengths.sum(), -1)
    labels = np.array([r.label for r in lines])
    # The collected rows would otherwise stay in memory during the fit.
    lines.clear()
    return fit_field(features, np.concatenate(sizes), lengths, labels)


def _scores(field: LineField | None, texts: list[bytes | None]) -> Iterator[np.ndarray]:
    for _, block in blocks(texts):
        yield field.scores(*line_features(block)) if field else np.full(len(block.texts), 0.5)


def score_quality(docs: DataFrame, field: LineField | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability that the document is good.

    A null text counts as empty and an empty text as one empty line. Without a
    field every score is 0.5. Repeated rows give repeated results.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column(0), "score": np.concatenate([np.empty(0), *_scores(field, batch.column(1).to_pylist())])})

    kind = docs.schema[id_col].dataType.simpleString()
    out = map_batches(docs.select(id_col, F.col(text_col).cast("binary")), work, f"id {kind}, score double")
    return out.withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, field: LineField | None, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` gives at least ``threshold``, with all their columns."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(np.concatenate([np.empty(0), *_scores(field, texts)]) >= threshold))

    return map_batches(docs, work, docs.schema)
