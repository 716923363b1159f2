"""Byte-level BPE: texts to token ids and back, by a two-tier lookup.

A text is cut into words by the usual split pattern of byte-level vocabularies. Most words are tokens
themselves: a minimal perfect hash gives each word the one slot where its token could be, and comparing
the bytes decides. For the others, pairs of neighbouring pieces are merged from single bytes on,
lowest rank first, with a heap over linked pieces.

Ids travel as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from sftforge.llm.common import mix

# Kinds of characters that the split pattern tells apart.
OTHER, LETTER, NUMBER, SPACE = range(4)
# What follows an apostrophe in the contractions that are words of their own: 's 't 'm 'd, and 're 've 'll.
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")
ODD = np.uint64(0x9E3779B97F4A7C15)
MOST_REMEMBERED_BYTES = 64 << 20


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def word_starts(points: np.ndarray, texts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether a word starts at each code point. ``texts`` holds the position of the first code point of every non-empty text.

    A word is a run of letters, of numbers or of other characters, with one space before it if there is one. Of other
    white space before a word, the last character stands alone. A contraction's letters go with its apostrophe.
    """
    n = len(points)
    kind = kinds[points]
    first = np.zeros(n + 1, bool)
    first[texts] = first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero(start[1:] & ~first[1:n] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 32]] = False

    mark = np.flatnonzero(start & (points == ord("'")))
    mark = mark[~first[mark + 1]]
    next_one = points[mark + 1]
    short = mark[np.isin(next_one, [ord(c) for c in ONE_LETTER])]
    mark = mark[~first[np.minimum(mark + 2, n)]]
    pair = points[mark + 1].astype(np.uint64) << np.uint64(32) | points[mark + 2]
    long = mark[np.isin(pair, np.array([ord(a) << 32 | ord(b) for a, b in TWO_LETTERS], np.uint64))]
    start[short + 1] = start[long + 1] = False
    for after in (short + 2, long + 3):
        start[after[after < n]] = True
    return start


def windows(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number, those beyond ``size`` as zero. ``data`` ends in eight spare bytes."""
    found = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[at]
    spare = np.uint64(8) * (np.uint64(8) - np.minimum(size, 8).astype(np.uint64))
    return found & (np.uint64(0xFFFFFFFFFFFFFFFF) >> spare)


def span_hashes(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``data``."""
    found = mix(size.astype(np.uint64) * ODD)
    left = np.arange(len(at))
    for k in range(0, int(size.max(initial=0)), 8):
        left = left[size[left] > k]
        found[left] = mix((found[left] ^ windows(data, at[left] + k, size[left] - k)) * ODD)
    return found


@dataclass
class PerfectHash:
    """A minimal perfect hash: ``n`` keys take the slots 0 to ``n - 1``.

    Keys fall into small groups. Each group has a shift that sends its keys to slots of their own; the largest groups choose first.
    """

    shifts: np.ndarray
    n: int

    @staticmethod
    def _slots(keys: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
        return (mix((keys ^ (shifts.astype(np.uint64) * ODD)) * ODD) % np.uint64(n)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._slots(keys, self.shifts[(keys >> np.uint64(20)) % np.uint64(len(self.shifts))], self.n)

    @classmethod
    def build(cls, keys: np.ndarray, per_group: int = 4) -> PerfectHash:
        """``keys`` are distinct 64-bit hashes."""
        n = len(keys)
        shifts, free = np.zeros(max(1, n // per_group), np.uint32), np.ones(n, bool)
        group = ((keys >> np.uint64(20)) % np.uint64(len(shifts))).astype(np.int64)
        order, sizes = np.argsort(group, kind="stable"), np.bincount(group, minlength=len(shifts))
        ends = np.cumsum(sizes)
        for g in np.argsort(-sizes, kind="stable"):
            own = keys[order[ends[g] - sizes[g] : ends[g]]]
            tried = 0
            while len(own):
                slots = np.sort(cls._slots(own, np.arange(tried, tried + 256)[:, None], n), 1)
                good = free[slots].all(1) & (slots[:, 1:] != slots[:, :-1]).all(1)
                if good.any():
                    shifts[g] = tried + good.argmax()
                    free[slots[good.argmax()]] = False
                    break
                tried += 256
        return cls(shifts, n)


class Vocabulary:
    """Tokens by rank, which is also their id. Every single byte is a token."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens) + bytes(8), np.uint8)
        self.kinds = character_kinds()
        keys = span_hashes(self.data, self.at, self.size)
        self.hash = PerfectHash.build(keys)
        self.ids = np.zeros(len(tokens), np.int64)
        self.ids[self.hash(keys)] = np.arange(len(tokens))

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        data = self.data.tobytes()
        return {data[a : a + n]: i for i, (a, n) in enumerate(zip(self.at.tolist(), self.size.tolist()))}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "ranks"}

    def whole_tokens(self, data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The id of each span that is a token, -1 for the others."""
        found = np.full(len(at), -1)
        left = np.flatnonzero(size <= self.size.max())
        ids = self.ids[self.hash(span_hashes(data, at[left], size[left]))]
        same = self.size[ids] == size[left]
        left, ids = left[same], ids[same]
        found[left] = ids
        for k in range(0, int(size[left].max(initial=0)), 8):
            more = size[left] > k
            left, ids = left[more], ids[more]
            wrong = windows(data, at[left] + k, size[left] - k) != windows(self.data, self.at[ids] + k, self.size[ids] - k)
            found[left[wrong]] = -1
        return found

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word: the pair of lowest rank is merged first, the leftmost among equals."""
        ranks, n = self.ranks, len(word)
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if middle < 0 or middle >= end or after[middle] != end:
                continue  # one of the two pieces has been merged since
            after[i], after[middle] = end, -1
            before[end] = i
            if end < n and (r := ranks.get(word[i : after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
            if i and (r := ranks.get(word[before[i] : end])) is not None:
                heappush(heap, (r, before[i], end))
        found, i = [], 0
        while i < n:
            found.append(ranks[word[i : after[i]]])
            i = after[i]
        return found


class Encoder:
    """Encodes blocks of texts and remembers, up to a size, the words that it had to merge."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[bytes, bytes] = {}
        self.held = 0

    def merge(self, word: bytes) -> bytes:
        ids = np.array(self.vocabulary.merged(word), "<u4").tobytes()
        self.held += len(word) + len(ids) + 150
        if self.held > MOST_REMEMBERED_BYTES:
            self.words, self.held = {}, 0
        self.words[word] = ids
        return ids

    def __call__(self, data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids of texts that lie one after the other in ``data``, and the offsets of each text's bytes of ids."""
        points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        raw = np.frombuffer(data + bytes(8), np.uint8)
        place = np.flatnonzero((raw[:-8] & 0xC0) != 0x80)
        texts = offsets[:-1][offsets[1:] > offsets[:-1]]
        at = place[word_starts(points, np.searchsorted(place, texts), self.vocabulary.kinds)]
        size = np.diff(at, append=len(data))
        ids = self.vocabulary.whole_tokens(raw, at, size)
        missed = np.flatnonzero(ids < 0)
        parts = []
        for a, n in zip(at[missed].tolist(), size[missed].tolist()):
            word = data[a : a + n]
            parts.append(self.words.get(word) or self.merge(word))
        count = np.ones(len(at), np.int64)
        count[missed] = [len(p) // 4 for p in parts]
        ends = np.cumsum(count)
        out = np.repeat(ids, count).astype("<u4")
        out[np.repeat(ids < 0, count)] = np.frombuffer(b"".join(parts), "<u4")
        return out.tobytes(), 4 * np.concatenate(([0], ends))[np.searchsorted(at, offsets)]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a file of base64 tokens and their ranks, which run from 0 without gaps."""
    rows = sorted((int(rank), b64decode(token)) for token, rank in (r[0].split() for r in spark.read.text(path).filter("value <> ''").collect()))
    if [r for r, _ in rows] != list(range(len(rows))) or len({t for _, t in rows if len(t) == 1}) < 256:
        raise ValueError(f"{path} has gaps in its ranks or lacks single bytes")
    return Vocabulary([t for _, t in rows])


def _convert(rows: DataFrame, source: str, to: str, start: Callable[[], Callable[[bytes, np.ndarray], tuple[bytes, np.ndarray]]], block: int = 1 << 20) -> DataFrame:
    """Replace column ``source`` by a binary column ``to``, working on about ``block`` bytes at a time; null counts as empty."""
    kept = [c for c in rows.columns if c not in (source, to)]
    schema = StructType([*(f for f in rows.schema if f.name in kept), StructField(to, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            values = pc.fill_null(batch.column(batch.num_columns - 1).cast(pa.large_binary()), b"")
            ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + block, "right")))
                data, offsets = convert(b"".join(values.slice(first, last - first).to_pylist()), np.concatenate(([0], ends[first:last] - before)))
                found = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:-1], found], names=[*kept, to])
                first = last

    return rows.select(*[F.col(f"`{c}`") for c in kept], F.col(source)).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by the token ids of the whole text.

    ``ids`` takes the place of a column of that name. A null or empty text gives no ids. No special tokens are
    recognised or added. Bytes that are no UTF-8 count as U+FFFD.
    """
    clean = docs.withColumn(text, F.make_valid_utf8(F.col(text).cast(StringType())))
    return _convert(clean, text, ids, lambda: Encoder(vocabulary))


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace the column ``ids`` by the bytes that the ids stand for; null gives no bytes."""

    def decode(data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        found = np.frombuffer(data, "<u4")
        size = vocabulary.size[found]
        ends = np.concatenate(([0], np.cumsum(size)))
        place = np.repeat(vocabulary.at[found] - ends[:-1], size) + np.arange(ends[-1])
        return vocabulary.data[place].tobytes(), ends[offsets // 4]

    return _convert(rows, ids, decoded, lambda: decode)
