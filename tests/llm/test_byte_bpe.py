"""Ids equal those of the tiktoken library, and decode to the text."""

import os
import random

import numpy as np
import pytest
import tiktoken

from sftforge.llm.byte_bpe import PerfectHash, decode_ids, encode_texts, read_vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def check(spark, vocabulary, texts):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    encoded = encode_texts(rows, vocabulary)
    got = {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.id: r.decoded.decode() for r in decode_ids(encoded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_odd_texts(spark, vocabulary):
    """The texts are made up for the test."""
    texts = [
        None, "", " ", "  ", "\n", "a", "'", "''s", "'s", "it's we'll they've I'm he'd 'squad's' 'll", " 's", "\n's", "'re", "'r", "'l", "x'ts'd", "'S 'LL",
        "a  b   c\n\nd \n e\t\tf  ", "  leading", "trailing   ", "123 4567  89a1", "Größe 東京　café 🙂🙂 naïve x y \x1c\x85z", "<|endoftext|> #!?",
        "7" * 20000, "ab" * 9000, " " * 5000 + "x", "é" * 3000, "word " * 60000, "İͅ²Ⅷ",
    ]
    check(spark, vocabulary, texts)


def test_random_texts(spark, vocabulary):
    draw = random.Random(5)
    letters = "aab stlremvd'''  \n\t.,19é東 🙂ST"
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(4000)]
    check(spark, vocabulary, texts)


def test_other_columns_and_empty_tables(spark, vocabulary):
    rows = spark.createDataFrame([(1, "a b", 0.5, b"x")], "id long, text string, score double, ids binary")
    assert encode_texts(rows, vocabulary).columns == ["id", "score", "ids"]
    assert decode_ids(encode_texts(rows, vocabulary), vocabulary, decoded="text").first().text == b"a b"
    assert encode_texts(rows.limit(0), vocabulary).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(5000))
