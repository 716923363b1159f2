"""Benchmark decontamination by the q-gram lemma.

Every place of a benchmark item starts a window. A stretch of text within
``k`` edits of a window of ``n`` characters shares at least ``n - q + 1 - q * k`` of the
window's q-grams with it, on nearby diagonals. Shared q-grams are counted in
overlapping diagonal bands; windows that reach the bound are then aligned
inside their band to get the true number of edits. Windows that start ``d`` characters
apart differ by at most ``d`` edits, so one of several neighbours is aligned first and
rules out most of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import byte_table, lower, text_blocks

Q = 8
BAND = 16
REACH = 5
FILTER_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LETTERS = byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def normalised(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with one space between words, and each byte's place in ``data``.

    Newlines stay single spaces too, except that the caller's separators are restored afterwards.
    """
    plain = np.where(LETTERS[data], lower(data), np.uint8(32))
    kept = plain != 32
    kept[1:] |= plain[:-1] != 32
    at = np.flatnonzero(kept)
    return plain[at], at


def _codes(plain: np.ndarray) -> np.ndarray:
    return np.ndarray((max(len(plain) - Q + 1, 0),), "<u8", plain, strides=(1,)).astype(np.uint64)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct integers in order, by sorting, which is faster here than numpy's hash table."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


@dataclass(frozen=True)
class BenchmarkIndex:
    """The letters of all benchmark items in a row, and a sorted index of their q-grams.

    For each item: its number, where it begins, where its last window begins, the size and
    most edits of its windows, and whether it is so short that only whole words count.
    """

    letters: np.ndarray
    items: np.ndarray
    begins: np.ndarray
    lasts: np.ndarray
    sizes: np.ndarray
    budgets: np.ndarray
    words: np.ndarray
    names: np.ndarray
    first: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @staticmethod
    def build(texts: list[bytes], window: int, error_rate: float, shortest: int) -> BenchmarkIndex:
        plain = [normalised(np.frombuffer(text + b"\n", np.uint8))[0][:-1] for text in texts]
        items = np.array([i for i, p in enumerate(plain) if len(p) >= Q], np.int64)
        parts = [plain[i] for i in items]
        lengths = np.array([len(p) for p in parts], np.int64)
        begins = np.cumsum(lengths) - lengths
        sizes = np.minimum(lengths, window)
        codes = np.concatenate([np.zeros(0, np.uint64), *map(_codes, parts)])
        count = lengths - Q + 1
        places = np.arange(len(codes)) + np.repeat(begins - (np.cumsum(count) - count), count)
        order = np.argsort(codes, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[(codes * MULTIPLIER) >> np.uint64(64 - FILTER_BITS)] = True
        budgets = np.where(sizes < shortest, 0, np.minimum((sizes * error_rate).astype(np.int64), (sizes - Q) // Q))
        names, first = np.unique(codes[order], return_index=True)
        letters = np.concatenate([np.zeros(0, np.uint8), *parts])
        return BenchmarkIndex(letters, items, begins, begins + lengths - sizes, sizes, budgets, sizes < shortest, names, np.append(first, len(codes)), places[order], present)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The row of the item that holds each place."""
        return np.searchsorted(self.begins, places, "right") - 1

    def shared(self, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every q-gram that the text shares with an item: its place in the text and in the letters."""
        codes = _codes(plain)
        if not len(self.names):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.present[(codes * MULTIPLIER) >> np.uint64(64 - FILTER_BITS)])
        name = np.minimum(np.searchsorted(self.names, codes[at]), len(self.names) - 1)
        known = self.names[name] == codes[at]
        at, name = at[known], name[known]
        low, count = self.first[name], self.first[name + 1] - self.first[name]
        return np.repeat(at, count), self.places[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]

    def whole_words(self, plain: np.ndarray, at: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Short items that stand in the text without edits and as whole words, and where, from the shared q-grams."""
        owner = self.owners(hit)
        starts = (hit == self.begins[owner]) & (at + self.sizes[owner] <= len(plain))
        at, owner = at[starts], owner[starts]
        edge = np.concatenate([[True], plain <= 32, [True]])  # whether a word can begin at each place
        same = edge[at] & edge[at + self.sizes[owner] + 1]
        for i in range(int(self.sizes[owner].max(initial=0))):
            inside = np.minimum(i, self.sizes[owner] - 1)
            same &= plain[at + inside] == self.letters[self.begins[owner] + inside]
        return owner[same], at[same]

    def regions(self, at: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows, by their place, that share enough q-grams with the text, and where their band starts in it."""
        if not len(hit):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        longest, total = int(self.sizes.max()), len(self.letters)
        step = total + longest  # keys of two bands are never within a window of each other
        own = _distinct((at - hit + total) // BAND * step + hit)
        below = own - step  # bands overlap: each spans two steps
        key = _distinct(np.concatenate([own, below[np.searchsorted(own, below - longest) < np.searchsorted(own, below + longest)]]))
        owner = self.owners(key % step)
        last = np.arange(len(key)) + self.sizes[owner] - Q - Q * self.budgets[owner]
        key, owner, last = key[last < len(key)], owner[last < len(key)], key[last[last < len(key)]]
        base = key - key % step
        low = np.maximum(base + self.begins[owner], last - self.sizes[owner] + Q)
        high = np.minimum(base + self.lasts[owner], key) + 1
        low, high = low[low < high], high[low < high]
        low[1:] = np.maximum(low[1:], high[:-1])
        count = high - low
        band, place = np.divmod(np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum()), step)
        return place, band * BAND - total + place

    def align(self, plain: np.ndarray, place: np.ndarray, start: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits of each window within its band of the text, and the diagonal where they end.

        Windows that need more than ``slack`` edits above their budget get a very large number.
        """
        margin, longest = int(self.budgets.max(initial=0)), int(self.sizes.max(initial=0))
        width, before = 2 * BAND + 2 * margin, longest + BAND + REACH
        text = np.concatenate([np.zeros(before + margin, np.uint8), plain, np.zeros(before + width, np.uint8)])
        steps = np.arange(width, dtype=np.int32)
        best, diagonal = np.full(len(place), 1 << 20), np.zeros(len(place), np.int64)
        for part in range(0, len(place), 4096):
            active = np.arange(part, min(part + 4096, len(place)))
            at, base, owner = place[active], start[active] + before, self.owners(place[active])
            size, limit = self.sizes[owner], self.budgets[owner] + slack
            cost = np.zeros((len(active), width), np.int32)
            for i in range(longest):
                if i % 8 == 7:  # costs never fall along a window
                    within = (cost.min(1) <= limit) & (size > i)
                    active, at, base, size, limit, cost = (x[within] for x in (active, at, base, size, limit, cost))
                    if not len(active):
                        break
                wrong = text[base[:, None] + i + steps] != self.letters[np.minimum(at + i, len(self.letters) - 1)][:, None]
                skipped = np.concatenate([cost[:, 1:], np.full((len(active), 1), 1 << 20, np.int32)], 1) + 1
                cost = np.minimum(cost + wrong, skipped)
                cost = np.minimum.accumulate(cost - steps, 1) + steps
                done = size == i + 1
                best[active[done]], diagonal[active[done]] = cost[done].min(1), cost[done].argmin(1)
        return best, start - margin + diagonal

    def near(self, plain: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each window can be within its budget, judged by a window at most ``REACH`` places away."""
        owner = self.owners(place)
        middle = np.clip(place // (2 * REACH + 1) * (2 * REACH + 1) + REACH, self.begins[owner], self.lasts[owner])
        pairs, which = np.unique(np.stack([middle, start + middle - place]), axis=1, return_inverse=True)
        edits = self.align(plain, pairs[0], pairs[1], REACH)[0][which.ravel()]
        return edits - np.abs(middle - place) <= self.budgets[owner]

    def matches(self, starts: np.ndarray, data: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Text, item, start and end in bytes of the block, and fewest edits of a window, by text and item."""
        plain, at = normalised(data)
        ends = np.searchsorted(at, starts[1:] - 1)
        plain = plain.copy()
        plain[np.minimum(ends, len(plain) - 1)[ends < len(plain)]] = 10
        shared, hit = self.shared(plain)
        short = self.words[self.owners(hit)]
        exact, exact_at = self.whole_words(plain, shared[short], hit[short])
        place, start = self.regions(shared[~short], hit[~short])
        if not len(place) and not len(exact):
            return []
        near = self.near(plain, place, start)
        place, start = place[near], start[near]
        edits, diagonal = self.align(plain, place, start)
        owner = self.owners(place)
        good = edits <= self.budgets[owner]
        owner, edits, diagonal = (np.concatenate(x) for x in ((owner[good], exact), (edits[good], np.zeros(len(exact), np.int64)), (diagonal[good], exact_at)))
        begin, end = at[np.maximum(diagonal, 0)], at[np.minimum(diagonal + self.sizes[owner], len(at)) - 1] + 1
        text = np.searchsorted(starts, (begin + end) // 2, "right") - 1
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, a, b, e in zip(*(x.tolist() for x in (text, self.items[owner], begin, end, edits))):
            x = found.get((t, i), (a, b, e))
            found[t, i] = (min(a, x[0]), max(b, x[1]), min(e, x[2]))
        return [(t, i, max(a, starts[t]), min(b, starts[t + 1] - 1), e) for (t, i), (a, b, e) in sorted(found.items())]


def benchmark_indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = 100, error_rate: float = 0.1, shortest: int = 32, part_bytes: int = 8 << 20) -> Iterator[tuple[list, BenchmarkIndex]]:
    """Item keys and an index for each part of the benchmark; a part holds about ``part_bytes`` of text.

    Every part is small enough for a worker. A larger benchmark has more parts,
    each of which is searched for in all documents.
    """
    rows = benchmark.filter(F.col(text).isNotNull()).select(F.col(item).alias("item"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // part_bytes) + 1
    for part in range(parts):
        chosen = rows if parts == 1 else rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        found = chosen.collect()
        yield [r.item for r in found], BenchmarkIndex.build([r.text.encode() for r in found], window, error_rate, shortest)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", **options) -> DataFrame:
    """One row per input row and benchmark item that it holds a passage of.

    Columns: ``key``, ``item``, ``start`` and ``end`` of the passage (code points, end exclusive) and
    ``edits``, the fewest edits of any matching window. A passage counts from ``window`` characters on, or
    as the whole item if that is shorter, with up to ``error_rate`` edits per character; case, punctuation and white
    space don't count. Items under ``shortest`` characters match whole words without edits. Null or
    empty texts match nothing, nor do items of fewer than eight letters, which any text may hold.
    """
    kinds = f"key {docs.schema[key].dataType.simpleString()}, item {benchmark.schema[item].dataType.simpleString()}"
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = None
    for names, index in benchmark_indexes(benchmark, item, **options):

        def run(batches: Iterator[pa.RecordBatch], names: list = names, index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, starts, data in text_blocks(batch.column(1)):
                    hits = index.matches(starts, data)
                    if hits:
                        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                        text, which, a, b, edits = map(np.array, zip(*hits))
                        base = points[starts[text]]
                        columns = [batch.column(0).take(pa.array(text + first)), pa.array([names[i] for i in which]), pa.array(points[a] - base), pa.array(points[b] - base), pa.array(edits.astype(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, names=["key", "item", "start", "end", "edits"])

        part = rows.mapInArrow(run, f"{kinds}, start long, end long, edits long")
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"key": key, "item": item})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    for _, index in benchmark_indexes(benchmark, item, **options):

        def run(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, starts, data in text_blocks(batch.column(batch.schema.get_field_index(text))):
                    clean[[first + hit[0] for hit in index.matches(starts, data)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
