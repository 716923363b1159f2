"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sftforge.session import shared_dir, unique_name

SPACE_BYTES = b"\t\n\x0b\x0c\r "


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from durable files: nothing upstream runs again,
    also when executors are lost.
    """
    path = f"{shared_dir(df.sparkSession)}/{unique_name(name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(key: Column) -> Column:
    """Whether a key belongs to the third that no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def balanced_sample(keys: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, chosen by a hash of the key.

    The choice depends on the keys alone, so a repeated run learns from the
    same rows. ``label`` must have few distinct values. The result has an
    extra column ``weight``: the number of rows that each chosen row stands for.
    """
    rates = {r[0]: min(1.0, per_label / r[1]) for r in keys.groupBy(label).count().collect()}
    if not rates:
        return keys.withColumn("weight", F.lit(1.0))
    rate = F.element_at(F.create_map(*[F.lit(x) for kv in rates.items() for x in kv]), F.col(label))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return keys.withColumn("weight", 1.0 / rate).filter(draw < rate)


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table over byte values that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


IS_SPACE = byte_table(SPACE_BYTES)


def text_blocks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of about ``limit`` UTF-8 bytes.

    Yields the index of the first text, the start of every text (with one
    more entry for the end) and the bytes, where each text is followed by
    one newline. A longer text makes a block of its own; null counts as empty.
    """
    items = [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
    first = 0
    while first < len(items):
        size, last = len(items[first]) + 1, first + 1
        while last < len(items) and size + len(items[last]) < limit:
            size += len(items[last]) + 1
            last += 1
        part = items[first:last]
        starts = np.zeros(len(part) + 1, np.int64)
        np.cumsum([len(x) + 1 for x in part], out=starts[1:])
        yield first, starts, np.frombuffer(b"\n".join([*part, b""]), np.uint8)
        first = last


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 capitals in lower case; lengths stay."""
    out = ASCII_LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] <= 0x9E) & (data[after] != 0x97)]
    out[capital] += np.uint8(32)
    return out


def annotate(docs: DataFrame, text: str, fields: str, run: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """Add columns computed from the whole text of every row, in Arrow batches.

    ``fields`` is the schema of the new columns, which replace columns of
    the same names. ``run`` gets a block as :func:`text_blocks` yields it and
    returns one array per new column.
    """
    new = StructType.fromDDL(fields)
    rows = kept = docs.drop(*[f for f in new.names if f != text])
    in_place = text not in new.names and docs.schema[text].dataType == StringType()
    if not in_place:
        rows = kept.withColumn("text to read", F.col(text).cast("string"))
    if text in new.names:
        kept, rows = kept.drop(text), rows.drop(text)
    at, width = kept.columns.index(text) if in_place else len(kept.columns), len(kept.columns)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, starts, data in text_blocks(batch.column(at)):
                part = batch.slice(first, len(starts) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *run(starts, data)], names=[*batch.schema.names[:width], *new.names])

    return rows.mapInArrow(each, StructType([*kept.schema.fields, *new.fields]))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over half-open ranges; an empty range gives zero."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[np.maximum(ends, starts)] - total[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


class SpanHashes:
    """64-bit hashes of arbitrary spans of a byte array, from one prefix sum.

    A span's hash depends on its bytes alone. Powers of an odd base can be
    inverted modulo 2^64, which moves every span to position zero.
    """

    BASE = 0x9E3779B97F4A7C15
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(SpanHashes._powers) <= n:
            for name, base in (("_powers", self.BASE), ("_inverses", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(max(n, 1 << 20) + 1, base, np.uint64)
                steps[0] = 1
                setattr(SpanHashes, name, np.cumprod(steps, dtype=np.uint64))
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[:n], out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self._inverses[starts])
