"""Token ids in directly addressable binary files.

An id is split into 8-bit chunks. Level 0 holds the lowest chunk of every id;
a bitmap says which ids go on, and level 1 holds the next chunk of those, and so
on. The position of an id's next chunk is the number of bits set before it,
which a rank directory gives without reading the level. Any token is thus read
with a few small reads and no decoding of its neighbours.

A file is: the chunks, bitmap and rank directory of each level, the start of
every document, a JSON directory of these sections, its length as 8 bytes, and the mark ``DACT``.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sftforge.llm.common import stored
from sftforge.llm.files import new_file, open_random
from sftforge.session import shared_dir, unique_name

MARK = b"DACT"
RANK_BYTES = 64
MOST_REMEMBERED_BYTES = 64 << 20
BLOCK_BYTES = 8 << 20
# White space as the byte-level split pattern sees it (Unicode White_Space).
RARE_WHITE = "\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE = " \n" + RARE_WHITE
UNITS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
UNUSUAL = f"[ \n][ \n]|[{RARE_WHITE}]"
# Latin, Greek and Cyrillic letters, with the full stop or comma that may end a word.
PLAIN_WORD = "^[A-Za-zªµºÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯ]+[.,]?$"
# Byte-level vocabularies write some bytes as the characters from U+0100 on, and every other byte as the character of its number.
BYTE_CHARACTERS = {b: b for b in range(256)} | {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``; ``ends`` counts bytes and starts with 0."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


class UnitEncoder:
    """Encodes texts word by word, and each different word of a block of texts once.

    Byte-level BPE never merges across the start of a word, so the ids of a
    text are those of its words with their leading space. Words of letters go straight
    to the tokenizer's model; others are encoded together, one a line. Texts with a special token's string are encoded whole.
    An encoder serves one task; what it remembers is bounded in bytes and goes with it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        split = json.loads(definition).get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and self.tokenizer.normalizer is None
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.newline = self.encode_whole("\n")
        self.by_word = self.by_word and len(self.newline) == 4
        self.units: dict[str, bytes] = {}
        self.held = 0

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _encode_lines(self, lines: list[str]) -> list[bytes]:
        """The ids of many short texts, which don't end in white space, from few calls."""
        mark, found = np.frombuffer(self.newline, "<u4")[0], []
        for at in range(0, len(lines), 100):
            part = lines[at : at + 100]
            ids = np.frombuffer(self.encode_whole("\n".join(part)), "<u4")
            stops = (4 * np.append(np.flatnonzero(ids == mark), len(ids))).tolist()
            if len(stops) == len(part):
                raw = ids.tobytes()
                found += [raw[a:b] for a, b in zip([0, *(s + 4 for s in stops)], stops)]
            else:
                found += map(self.encode_whole, part)
        return found

    def _merge(self, words: pa.Array) -> pa.Array:
        """The ids of words of letters, each with a space before it. The split pattern leaves them whole."""
        merge, ids, ends = self.tokenizer.model.tokenize, [], [0]
        lines = pc.binary_join(pa.LargeListArray.from_arrays([0, len(words)], words), pa.scalar("\n ", pa.large_string()))[0].as_py()
        pieces = f" {lines}".encode().decode("latin-1").translate(BYTE_CHARACTERS).split(chr(BYTE_CHARACTERS[ord("\n")]))
        for piece in pieces[: len(words)]:
            ids += [t.id for t in merge(piece)]
            ends.append(len(ids))
        return binary_array(np.array(ids, "<u4"), 4 * np.array(ends))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of different words, which follow a space or start with a newline.

        A full stop or comma after letters is a token by itself, so such words share the ids of the letters.
        """
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        ended, others = words.filter(plain), words.filter(pc.invert(plain)).to_pylist()
        letters = pc.utf8_rtrim(ended, ".,").dictionary_encode()
        stops = pa.array([b"", self.encode_whole("."), self.encode_whole(",")], pa.large_binary())
        stop = pc.add(pc.cast(pc.ends_with(ended, "."), pa.int8()), pc.multiply(pc.cast(pc.ends_with(ended, ","), pa.int8()), 2))
        whole = pc.binary_join_element_wise(self._merge(letters.dictionary).take(letters.indices), stops.take(stop), pa.scalar(b"", pa.large_binary()))

        blank = {"": self.encode_whole(" "), "\n": self.newline}
        solid = [w for w in others if w not in blank]
        lines = iter(self._encode_lines([w[1:] if w[0] == "\n" else " " + w for w in solid]))
        rest = [blank[w] if w in blank else self.newline + next(lines) if w[0] == "\n" else next(lines) for w in others]
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([whole, pa.array(rest, pa.large_binary())]).take(pa.array(order))

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        """For texts with single spaces and newlines only; a word after a newline keeps it.

        The first word gets a newline too, whose id is left out again.
        """
        newline, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
        split = pc.split_pattern(pc.binary_join_element_wise(newline, pc.replace_substring(texts, "\n", " \n"), nothing), " ")
        words = split.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2])
        return [bytes(data[a + 4 : b]) for a, b in zip(ends, ends[1:])]

    def _by_units(self, text: str) -> bytes:
        """For texts with any white space."""
        if self.held > MOST_REMEMBERED_BYTES:
            self.units, self.held = {}, 0
        units = UNITS.findall(text)
        new = list(set(units).difference(self.units))
        blank = [u for u in new if u.isspace()]
        solid = [u for u in new if not u.isspace()]
        self.units.update(zip(blank, map(self.encode_whole, blank)))
        self.units.update(zip(solid, self._encode_lines(solid)))
        self.held += 160 * len(new) + sum(map(len, new))
        return b"".join(map(self.units.__getitem__, units))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = np.array([not self.by_word or (self.special is not None and self.special.search(t) is not None) for t in texts], bool)
        column = pa.array(texts, pa.large_string())
        plain = ~whole & ~pc.match_substring_regex(column, UNUSUAL).to_numpy(zero_copy_only=False).astype(bool)
        quick = iter(self._by_words(column.filter(pa.array(plain))) if plain.any() else [])
        return [next(quick) if p else self.encode_whole(t) if w else self._by_units(t) for t, w, p in zip(texts, whole, plain)]


def write_tokens(out, documents: list[bytes]) -> None:
    """Write documents, each given as little-endian 32-bit ids, as one file."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    sections, at = [], 0

    def put(data: np.ndarray) -> int:
        nonlocal at
        out.write(data.tobytes())
        at += data.nbytes
        return at - data.nbytes

    while True:
        more = ids > 0xFF
        chunks, bits = put(ids.astype(np.uint8)), np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bits).astype(np.uint64), np.arange(0, len(bits), RANK_BYTES)) if len(bits) else np.zeros(0, np.uint64)
        sections.append({"size": len(ids), "chunks": chunks, "bits": put(bits), "ranks": put(np.cumsum(blocks, dtype="<u8") - blocks)})
        ids = ids[more] >> 8
        if not len(ids):
            break
    starts = put(np.concatenate(([0], np.cumsum([len(d) // 4 for d in documents]))).astype("<u8"))
    directory = json.dumps({"levels": sections, "starts": starts, "documents": len(documents)}).encode()
    out.write(directory + len(directory).to_bytes(8, "little") + MARK)


class TokenFile:
    """Random access to a token file, given as a seekable binary file."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        tail = self._read(size - 12, 12)
        if tail[8:] != MARK:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:8], "little")
        directory = json.loads(self._read(size - 12 - length, length))
        self.levels, self.documents = directory["levels"], directory["documents"]
        self.starts = np.frombuffer(self._read(directory["starts"], 8 * (self.documents + 1)), "<u8").astype(np.int64)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _rank(self, level: dict, i: int) -> int:
        """Number of ids before the ``i``-th of a level that go on to the next."""
        block = i // (8 * RANK_BYTES)
        before = int.from_bytes(self._read(level["ranks"] + 8 * block, 8), "little")
        bits = np.frombuffer(self._read(level["bits"] + block * RANK_BYTES, -(-i // 8) - block * RANK_BYTES), np.uint8)
        return before + int(np.unpackbits(bits, bitorder="little")[: i - 8 * RANK_BYTES * block].sum())

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids at positions ``start`` to ``end`` (exclusive) of the file."""
        found, place, shift = np.zeros(end - start, np.uint32), np.arange(end - start), 0
        for level in self.levels:
            chunks = np.frombuffer(self._read(level["chunks"] + start, end - start), np.uint8)
            found[place] |= chunks.astype(np.uint32) << np.uint32(shift)
            bits = np.unpackbits(np.frombuffer(self._read(level["bits"] + start // 8, -(-end // 8) - start // 8), np.uint8), bitorder="little")
            more = bits[start % 8 : start % 8 + end - start].astype(bool)
            if not more.any():
                break
            start = self._rank(level, start)
            end, place, shift = start + int(more.sum()), place[more], shift + 8
        return found

    def token(self, i: int) -> int:
        return int(self.tokens(i, i + 1)[0])

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document of the file."""
        return self.tokens(int(self.starts[i]), int(self.starts[i + 1]))


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON file, from any place that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text", order: list[str] | None = None, end_id: int = 2, file_tokens: int = 4_000_000) -> DataFrame:
    """Encode every document, append ``end_id`` and write the ids to token files in order.

    ``order`` lists the columns to sort by, the key by default; ties keep any order. Null counts as an empty
    text, which gives the end id alone. Returns the list of files: ``path``, the ``keys`` of its documents, the number of
    ids (``n_tokens``) and ``start``, the number of ids in all files before it. A file holds about ``file_tokens`` ids
    and lists its documents in one row.
    """
    order = order or [key]
    definition = read_definition(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")
    ranked = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)])
    by = [f"order{i}" for i in range(len(order))]
    kind = docs.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = UnitEncoder(definition).encode, TaskContext.get().partitionId(), 0
        keys, waiting, size = [], [], 0

        def flush() -> pa.RecordBatch:
            with new_file(folder, ".tokens") as (path, out):
                write_tokens(out, waiting)
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([number]), pa.array([path]), pa.array([keys]), pa.array([size])], names=["part", "number", "path", "keys", "n_tokens"])

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")
            block = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for at, until in zip(cuts, cuts[1:]):
                for name, ids in zip(names[at:until], encode(texts.slice(at, until - at).to_pylist())):
                    keys.append(name)
                    waiting.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= file_tokens:
                        yield flush()
                        keys, waiting, size, number = [], [], 0, number + 1
        if waiting:
            yield flush()

    schema = f"part long, number long, path string, keys array<{kind.simpleString()}>, n_tokens long"
    files = stored(ranked.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(run, schema), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "number", "path", "n_tokens").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return files.select("path", "keys").join(starts, "path").select("path", "keys", "n_tokens", "start")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read token files back: one row per document with its ``ids``' place and checksum.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id, and
    ``ids_crc32`` is the checksum of these as little-endian unsigned 32-bit integers.
    """
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, keys, base in zip(*(batch.column(i).to_pylist() for i in range(3))):
                with open_random(path) as file:
                    tokens = TokenFile(file)
                    ids = tokens.tokens(0, int(tokens.starts[-1])).astype("<u4")
                starts = tokens.starts
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(1).type.value_type), pa.array(starts[:-1] + base), pa.array(np.diff(starts)), pa.array(sums, pa.int64())], names=["key", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "keys", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, f"key {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def tokenize_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", order: list[str] | None = None) -> DataFrame:
    """Write the ids of all documents below the shared folder and return what the files hold."""
    folder = f"{shared_dir(docs.sparkSession)}/{unique_name('tokens')}"
    return read_token_files(write_token_files(docs, tokenizer, folder, key, text, order), key)
