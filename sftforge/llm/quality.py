"""Quality rules: plain text counts and a classifier over hashed n-grams.

The classifier is a logistic regression on hashed word and character n-grams,
trained on labelled documents and calibrated on held-out ones. Texts are
scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import IS_SPACE, SpanHashes, annotate, balanced_sample, byte_table, mix, spans, sums, text_blocks

SYMBOLS = byte_table(b"#*$%&|<>")
BUCKET_BITS = 16
FAMILIES = 3
CHARS = 4


class TextBlock:
    """Word positions and hashes of a block of texts."""

    def __init__(self, starts: np.ndarray, data: np.ndarray):
        self.starts, self.data, self.n = starts, data, len(starts) - 1
        self.hashes = SpanHashes(data)
        self.word_starts, self.word_ends = spans(~IS_SPACE[data])
        self.first_word = np.searchsorted(self.word_starts, starts)
        self.words = self.hashes(self.word_starts, self.word_ends)
        self.word_text = np.repeat(np.arange(self.n), np.diff(self.first_word))

    def statistics(self) -> dict[str, np.ndarray]:
        """The counts that the fixed rules use, one value per text."""
        data, starts = self.data, self.starts
        inside = lambda flags: sums(flags.astype(np.int64), starts[:-1], starts[1:])
        return {
            "n_words": np.diff(self.first_word),
            "word_chars": inside(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": inside(SYMBOLS[data]),
            "n_dup_lines": self._repeated_lines(),
            "n_repeat_words": self._repeated_words(),
        }

    def _repeated_lines(self) -> np.ndarray:
        ends = np.flatnonzero(self.data == 10)
        begins = np.concatenate(([0], ends[:-1] + 1)).astype(np.int64)
        full = np.searchsorted(self.word_starts, begins) < np.searchsorted(self.word_starts, ends)
        begins, ends = begins[full], ends[full]
        text = np.searchsorted(self.starts, begins, "right") - 1
        key = mix(self.hashes(begins, ends) + text.astype(np.uint64) * np.uint64(SpanHashes.BASE))
        _, first = np.unique(key, return_index=True)
        return np.bincount(text, minlength=self.n) - np.bincount(text[first], minlength=self.n)

    def _repeated_words(self) -> np.ndarray:
        w, text = self.words, self.word_text
        if len(w) < 3:
            return np.zeros(self.n, np.int64)
        whole = text[:-2] == text[2:]
        key = mix(mix(mix(w[:-2] + text[:-2].astype(np.uint64)) + w[1:-1]) + w[2:])[whole]
        _, index, count = np.unique(key, return_inverse=True, return_counts=True)
        again = np.zeros(len(w), bool)
        at = np.flatnonzero(whole)[count[index] > 1]
        for k in range(3):
            again[at + k] = True
        return np.bincount(text[again], minlength=self.n)

    def features(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each feature family: hashed n-grams in text order, and each text's range of them."""
        shift = np.uint64(64 - BUCKET_BITS)
        words = self.words
        pairs = mix(words[:-1] + mix(words[1:])) if len(words) > 1 else words[:0]
        n = max(len(self.data) - CHARS + 1, 0)
        grams = np.ndarray((n,), "<u4", self.data, strides=(1,)).astype(np.uint64) * np.uint64(SpanHashes.BASE)
        a, b = self.first_word[:-1], self.first_word[1:]
        c = self.starts[:-1]
        return [
            ((words >> shift).astype(np.int64), a, b),
            ((pairs >> shift).astype(np.int64), a, np.maximum(a, b - 1)),
            ((grams >> shift).astype(np.int64), c, np.maximum(c, self.starts[1:] - CHARS)),
        ]


@dataclass(frozen=True)
class QualityModel:
    """Weights by family and bucket, and the calibrated slope and offset of the margin."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, block: TextBlock) -> np.ndarray:
        margin = np.zeros(block.n)
        for weights, (index, begin, end) in zip(self.weights, block.features()):
            margin += sums(weights[index], begin, end) / np.maximum(end - begin, 1)
        return _sigmoid(self.slope * margin + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _sparse_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and relative frequency of every distinct n-gram of the texts."""
    parts = []
    for first, starts, data in text_blocks(texts):
        block = TextBlock(starts, data)
        for family, (index, begin, end) in enumerate(block.features()):
            size = end - begin
            text = np.repeat(np.arange(block.n), size)
            at = np.repeat(begin - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            key, count = np.unique((text << 20) + (family << BUCKET_BITS) + index[at], return_counts=True)
            text = key >> 20
            parts.append((text + first, key & ((1 << 20) - 1), count / size[text]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _train(texts: pa.Array, good: np.ndarray, weight: np.ndarray, epochs: int = 80, rate: float = 4.0, decay: float = 1e-5) -> QualityModel:
    """Fit on three quarters of the rows by scaled gradient steps; calibrate on the rest."""
    text, feature, value = _sparse_rows(texts)
    n, size = len(good), FAMILIES << BUCKET_BITS
    fit = np.arange(n) % 4 > 0
    balance = np.where(good == 1, 0.5 / max(1, (good[fit] == 1).sum()), 0.5 / max(1, (good[fit] == 0).sum())) * fit
    w, squares, bias = np.zeros(size), np.full(size, 1e-12), 0.0
    for _ in range(epochs):
        margin = np.bincount(text, w[feature] * value, n) + bias
        error = (_sigmoid(margin) - good) * balance
        step = np.bincount(feature, error[text] * value, size) + decay * w
        squares += step**2
        w -= rate * step / np.sqrt(squares)
        bias -= error.sum()
    rest = ~fit
    margin, y, mass = np.bincount(text, w[feature] * value, n)[rest], good[rest], weight[rest]
    slope, offset = 1.0, bias
    for _ in range(50):
        p = _sigmoid(slope * margin + offset)
        x = np.stack([margin, np.ones_like(margin)])
        gradient = x @ (mass * (p - y)) + 1e-2 * np.array([slope - 1, offset])
        hessian = (x * mass * p * (1 - p)) @ x.T + 1e-2 * np.eye(2)
        move = np.linalg.solve(hessian, gradient)
        slope, offset = slope - np.clip(move[0], -1, 1), offset - np.clip(move[1], -1, 1)
    return QualityModel(w.reshape(FAMILIES, -1).astype(np.float32), float(max(slope, 1e-3)), float(offset))


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = 800) -> QualityModel:
    """Train on about ``per_label`` labelled documents of each class, inside one task.

    Rows without a label, and labels without a document, are left out. With
    no labelled documents at all, the model gives every text the probability 1/2.
    """
    marked = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    chosen = balanced_sample(marked, "key", "label", per_label)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if len(table):
            table = table.sort_by([("key", "ascending")]).combine_chunks()
            found = _train(table["text"].chunk(0), table["label"].to_numpy(), table["weight"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [found.weights.tobytes()], "slope": [found.slope], "offset": [found.offset]})

    fitted = rows.select("key", "text", "label", "weight").repartition(1).mapInArrow(run, "weights binary, slope double, offset double").first()
    if fitted is None:
        return QualityModel(np.zeros((FAMILIES, 1 << BUCKET_BITS), np.float32), 1.0, 0.0)
    return QualityModel(np.frombuffer(fitted.weights, np.float32).reshape(FAMILIES, -1), fitted.slope, fitted.offset)


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add the text counts, ``base_failed``, the ``quality`` probability and ``kept`` to every row.

    A text fails the fixed rules with under 50 words, or when over half of its
    words lie in three-word windows that occur twice or more. It is kept when
    it passes them and the model gives it at least ``threshold``. Null and empty
    texts have no words and fail.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(starts: np.ndarray, data: np.ndarray) -> list[pa.Array]:
        block = TextBlock(starts, data)
        found = block.statistics()
        failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        quality = np.round(model.probability(block), 6)
        return [*(pa.array(found[c].astype(np.int64)) for c in counts), pa.array(failed), pa.array(~failed & (quality >= threshold)), pa.array(quality)]

    return annotate(docs, text, f"{', '.join(f'{c} long' for c in counts)}, base_failed boolean, kept boolean, quality double", run)
