"""Language identification with bit-sliced Bloom filters of character n-grams.

Each cell of one table holds a bit per language, in as many words as the languages need. A lookup reads the cells that
an n-gram hashes to and combines them with AND, which gives all languages whose
filters contain it. The shares of a text's n-grams that each language knows,
less what its filter would accept by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import annotate, balanced_sample, byte_table, lower, sums, text_blocks

CELL_BITS = 18
GRAM = 4
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
NO_LANGUAGE = "und"
ASCII_LETTERS = byte_table(bytes([*range(65, 91), *range(97, 123)]))
IN_WORDS = ASCII_LETTERS | (np.arange(256) >= 128)


def _grams(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of a block as integers, and the start and end of each text's n-grams.

    Texts are lower-cased, and everything but letters becomes a space, so that
    n-grams also tell how words begin and end.
    """
    plain = np.where(IN_WORDS[data], lower(data), np.uint8(32))
    codes = np.ndarray((max(len(plain) - GRAM + 1, 0),), "<u4", plain, strides=(1,)).astype(np.uint64)
    return codes, starts[:-1], np.maximum(starts[:-1], starts[1:] - GRAM + 1)


def _has_letter(starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    found = sums(ASCII_LETTERS[data].astype(np.int64), starts[:-1], starts[1:]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, data[starts[i] : starts[i + 1]].tobytes().decode()))
    return found


def _cells(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint64(m)) >> np.uint64(64 - CELL_BITS) for m in MULTIPLIERS]


@dataclass(frozen=True)
class LanguageFilters:
    """The languages in bit order, the shared table of cells, and the share of
    its n-grams that each language knows in its own texts.

    The table has a row for every 64 languages; up to 64 share one row of the narrowest integers that hold them.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    typical: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilters:
        names = tuple(sorted(grams))
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(t).itemsize * 8 >= min(len(names), 64))
        cells = np.zeros((max(-(-len(names) // 64), 1), 1 << CELL_BITS), width)
        for i, name in enumerate(names):
            for at in _cells(grams[name].astype(np.uint64)):
                cells[i // 64, at] |= width(1 << i % 64)
        return LanguageFilters(names, cells, np.ones(len(names)))

    def chance(self) -> np.ndarray:
        """For each language, how often its filter contains an n-gram that was never added."""
        return np.array([self._holds(self.cells[i // 64], i).mean() ** len(MULTIPLIERS) for i in range(len(self.languages))])

    def _holds(self, words: np.ndarray, language: int) -> np.ndarray:
        """The bit of a language in words from its row of the table."""
        return (words >> words.dtype.type(language % 64)) & words.dtype.type(1)

    def shares(self, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams in each language, less chance and relative to typical texts; texts by languages."""
        a, b = _cells(codes)
        hits = np.zeros((len(begin), len(self.languages)), np.int64)
        for i in range(len(self.languages)):
            if i % 64 == 0:
                found = self.cells[i // 64][a] & self.cells[i // 64][b]
            hits[:, i] = sums(self._holds(found, i).astype(np.int64), begin, end)
        chance = self.chance()
        return np.clip((hits / np.maximum(end - begin, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9), 0, 1) / self.typical


def fit_language_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 400, most_grams: int = 20_000, least_share: float = 0.02) -> LanguageFilters:
    """Learn each language's n-grams from about ``per_language`` of its documents.

    A filter holds up to ``most_grams`` n-grams that occur in at least
    ``least_share`` of the sampled documents, the most widespread first. Every
    language that has a label is learned.
    """
    marked = docs.filter(F.col(lang).isNotNull())
    if marked.isEmpty():
        return LanguageFilters.build({})
    rows = marked.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).cast("string").alias("text"))
    rows = balanced_sample(rows, "key", "lang", per_language).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the documents of one task's rows that hold each n-gram."""
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for first, starts, data in text_blocks(batch.column(1)):
                codes, begin, end = _grams(starts, data)
                of = names[first : first + len(begin)]
                for name in sorted(set(of)):
                    each = [np.unique(codes[a:b]) for a, b in zip(begin[of == name], end[of == name])]
                    grams, count = np.unique(np.concatenate(each), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(count)], names=["lang", "gram", "n"])

    counts = rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    limits = rows.groupBy("lang").count().collect()
    enough = F.element_at(F.create_map(*[F.lit(x) for r in limits for x in (r[0], max(1.0, least_share * r[1]))]), F.col("lang"))
    best = counts.filter(F.col("n") >= enough).groupBy("lang").agg(F.expr(f"slice(sort_array(collect_list(struct(-n AS less, gram))), 1, {most_grams}).gram").alias("grams"))
    filters = LanguageFilters.build({r.lang: np.array(r.grams, np.int64) for r in best.collect()})
    if not filters.languages:
        return filters

    def own_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {name: i for i, name in enumerate(filters.languages)}
        for batch in batches:
            of = np.array([bits.get(x, -1) for x in batch.column(0).to_pylist()])
            for first, starts, data in text_blocks(batch.column(1)):
                codes, begin, end = _grams(starts, data)
                own = of[first : first + len(begin)]
                share = filters.shares(codes, begin, end)[np.arange(len(own)), own]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(share)], names=["bit", "share"])

    typical = dict(rows.mapInArrow(own_shares, "bit long, share double").groupBy("bit").avg("share").collect())
    return replace(filters, typical=np.array([max(typical.get(i, 1.0), 0.05) for i in range(len(filters.languages))]))


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    ``score`` is the lead of the best language over the second, as a share of
    the best. A null text or one without a letter gives ``und`` and 0. With equal shares, the
    first language by name wins, with score 0.
    """
    names = np.array([*filters.languages, NO_LANGUAGE], object)

    def run(starts: np.ndarray, data: np.ndarray) -> list[pa.Array]:
        n = len(starts) - 1
        best, score = np.full(n, len(names) - 1), np.zeros(n)
        if len(names) > 1:
            shares = filters.shares(*_grams(starts, data))
            known = _has_letter(starts, data)
            order = np.sort(np.column_stack([np.zeros(n), shares]), 1)
            best = np.where(known, shares.argmax(1), best)
            score = np.where(known & (order[:, -1] > 0), 1 - order[:, -2] / np.maximum(order[:, -1], 1e-9), 0.0)
        return [pa.array(names[best], pa.string()), pa.array(np.round(score, 6))]

    return annotate(docs, text, "lang_pred string, score double", run)
