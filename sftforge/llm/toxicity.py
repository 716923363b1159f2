"""Toxicity by multiple-instance learning.

Labels mark whole documents, while a few sentences make a document toxic. Each
sentence gets its own probability from its words, and a document's is the
noisy-or of its sentences: that at least one of them is toxic. Training fits
the sentence scores through that formula, which then also finds the sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import SpanHashes, annotate, balanced_sample, byte_table, lower, spans, sums, text_blocks

BUCKET_BITS = 18
GRAM = 5
STOPS = byte_table(b".!?\n")
LETTERS = byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


class SentenceBlock:
    """The sentences of a block of texts and the features at each position.

    Features are the hashed words, and the hashed character n-grams within
    words, where a space stands for the bounds of a word.
    """

    def __init__(self, starts: np.ndarray, data: np.ndarray):
        self.starts, self.data, self.n = starts, data, len(starts) - 1
        plain = np.where(LETTERS[data], lower(data), np.uint8(32))
        self.word_begin, word_end = spans(plain != 32)
        shift = np.uint64(64 - BUCKET_BITS)
        self.words = (SpanHashes(plain)(self.word_begin, word_end) >> shift).astype(np.int64)
        padded = np.concatenate(([np.uint8(32)], plain, np.full(GRAM, 32, np.uint8)))
        codes = np.ndarray((len(plain),), "<u4", padded, strides=(1,)).astype(np.uint64)
        codes |= padded[GRAM - 1 : len(plain) + GRAM - 1].astype(np.uint64) << np.uint64(32)
        self.grams = ((codes * np.uint64(SpanHashes.BASE)) >> shift).astype(np.int64)
        sentence = np.searchsorted(np.flatnonzero(STOPS[data]), self.word_begin)
        new = np.flatnonzero(np.diff(sentence, prepend=-1))
        last = np.append(new[1:], len(sentence)) - 1 if len(new) else new
        self.begin, self.end = self.word_begin[new], word_end[last]
        self.first_sentence = np.searchsorted(self.begin, starts)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights by hash bucket, and the score of a sentence without known features."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, block: SentenceBlock) -> np.ndarray:
        each = self.weights[block.grams].astype(np.float64)
        each[block.word_begin] += self.weights[block.words]
        return sums(each, block.begin, block.end) + self.bias

    def document_scores(self, block: SentenceBlock, scores: np.ndarray) -> np.ndarray:
        return -np.expm1(-sums(_softplus(scores), block.first_sentence[:-1], block.first_sentence[1:]))


def _telling_features(texts: pa.Array, toxic: np.ndarray, least_z: float) -> np.ndarray:
    """Buckets that toxic documents hold more often than others by ``least_z`` standard errors."""
    held = np.zeros((2, 1 << BUCKET_BITS))
    for first, starts, data in text_blocks(texts):
        block = SentenceBlock(starts, data)
        text = np.searchsorted(starts, np.arange(len(data)), "right") - 1
        keys = np.concatenate([(text << BUCKET_BITS) + block.grams, (text[block.word_begin] << BUCKET_BITS) + block.words])
        keys = np.unique(keys)
        label = toxic[first + (keys >> BUCKET_BITS)]
        for value in (0, 1):
            held[value] += np.bincount(keys[label == value] & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
    sizes = np.maximum(np.array([(toxic == 0).sum(), (toxic == 1).sum()]), 1)
    share = (held.sum(0) + 0.5) / (sizes.sum() + 1)
    z = (held[1] / sizes[1] - held[0] / sizes[0]) / np.sqrt(share * (1 - share) * (1 / sizes).sum())
    return z >= least_z


def _train(texts: pa.Array, toxic: np.ndarray, epochs: int = 200, rate: float = 0.2, decay: float = 1e-4, least_z: float = 5.0) -> ToxicityModel:
    """Gradient steps on the noisy-or likelihood, over the features that tell the classes apart."""
    known = _telling_features(texts, toxic, least_z)
    features, owners, text_sizes, count = [], [], [], 0
    for _, starts, data in text_blocks(texts):
        block = SentenceBlock(starts, data)
        at = np.concatenate([np.flatnonzero(known[block.grams]), block.word_begin[known[block.words]]])
        bucket = np.concatenate([block.grams[known[block.grams]], block.words[known[block.words]]])
        sentence = np.searchsorted(block.begin, at, "right") - 1
        inside = (sentence >= 0) & (at < block.end[sentence]) if len(block.end) else np.zeros(len(at), bool)
        features.append(bucket[inside])
        owners.append(sentence[inside] + count)
        text_sizes.append(np.diff(block.first_sentence))
        count += len(block.begin)
    n = len(toxic)
    text = np.repeat(np.arange(n), np.concatenate(text_sizes))
    names, words = np.unique(np.concatenate(features), return_inverse=True)
    sentence = np.concatenate(owners)
    w, bias = np.zeros(len(names)), -5.0
    moment, squares = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    for t in range(1, epochs + 1):
        z = np.bincount(sentence, w[words], len(text)) + bias
        total = np.bincount(text, _softplus(z), n)
        slope = share * np.where(toxic == 1, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        error = slope[text] / (1 + np.exp(-np.clip(z, -60, 60)))
        step = np.append(np.bincount(words, error[sentence], len(names)) + decay * w, error.sum())
        moment = 0.9 * moment + 0.1 * step
        squares = 0.99 * squares + 0.01 * step**2
        move = rate * (moment / (1 - 0.9**t)) / (np.sqrt(squares / (1 - 0.99**t)) + 1e-6)
        w, bias = w - move[:-1], min(bias - move[-1], -3.0)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[names] = w
    return ToxicityModel(weights, float(bias))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_label: int = 1500) -> ToxicityModel:
    """Train on about ``per_label`` labelled documents of each class, inside one task.

    ``labels`` holds only what may be learned from. Without labelled documents
    every sentence keeps a low score.
    """
    marked = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    chosen = balanced_sample(marked, "key", "label", per_label)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if len(table):
            table = table.sort_by([("key", "ascending")]).combine_chunks()
            found = _train(table["text"].chunk(0), table["label"].to_numpy().astype(np.int64))
            yield pa.RecordBatch.from_pydict({"weights": [found.weights.tobytes()], "bias": [found.bias]})

    fitted = rows.select("key", "text", "label").repartition(1).mapInArrow(run, "weights binary, bias double").first()
    if fitted is None:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -5.0)
    return ToxicityModel(np.frombuffer(fitted.weights, np.float32), fitted.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score``, ``predicted`` and the offending ``sentences`` to every row.

    ``sentences`` lists the spans (``start:end`` in code points, end exclusive)
    whose own probability is at least 1/2, comma-joined. A null or empty text
    has no sentence and scores 0.
    """

    def run(starts: np.ndarray, data: np.ndarray) -> list[pa.Array]:
        block = SentenceBlock(starts, data)
        scores = model.sentence_scores(block)
        whole = np.round(np.clip(model.document_scores(block, scores), 0, 1), 6)
        found: list[list[str]] = [[] for _ in range(block.n)]
        bad = np.flatnonzero(scores >= 0)
        if len(bad):
            points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            owner = np.searchsorted(starts, block.begin[bad], "right") - 1
            base = points[starts[owner]]
            for i, a, b in zip(owner, points[block.begin[bad]] - base, points[block.end[bad]] - base):
                found[i].append(f"{a}:{b}")
        return [pa.array(whole), pa.array((whole >= threshold).astype(np.int32)), pa.array([",".join(x) for x in found])]

    return annotate(docs, text, "score double, predicted int, sentences string", run)
