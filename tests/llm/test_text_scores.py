"""Quality rules, languages and toxicity: brute-force counts, held-out accuracy and odd rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sftforge.llm import language, quality, queries, toxicity


def brute_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count, repeated, seen, lines = collections.Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if count[w] > 1:
            repeated.update((i, i + 1, i + 2))
    for line in text.split("\n"):
        if line.strip(" \t\n\r\x0b\x0c"):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), lines, len(repeated)


def test_text_counts_match_brute_force(spark):
    rng = random.Random(5)
    pieces = ["a", "b", "é", "#", "a b a", "\n", "\n", " ", "\t", "🙂", "x|y", "\x0b"]
    texts = [None, "", "a", "\n\n"] + ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.QualityModel(np.zeros((quality.FAMILIES, 1 << quality.BUCKET_BITS), np.float32), 1.0, 0.0)
    for row in quality.judge_quality(docs, model).collect():
        expected = brute_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0]) and row.kept == (not row.base_failed)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_quality_agrees_with_labels(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = queries.quality_rules(spark, tables).filter("NOT base_failed").join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
    share = {r.good: r.share for r in found.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.05


def test_languages_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, tables).join(docs, "doc_id").filter("held_out AND lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_any_number_of_languages_is_learned(spark):
    rng = random.Random(8)
    words = {f"x{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)] for i in range(150)}  # made-up languages
    rows = [(name, " ".join(rng.choices(words[name], k=40))) for name in words for _ in range(4)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    filters = language.fit_language_filters(docs)
    assert filters.languages == tuple(words)
    assert language.identify_languages(docs, filters).filter("lang_pred <> lang OR score < 0.5").count() == 0


def test_toxicity_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = queries.document_toxicity(spark, tables).filter("held_out").join(labels, "doc_id")
    share = {r.toxic: r.share for r in found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.85 and share[0] < 0.02


def test_offending_sentences(spark):
    """Made-up texts in which one invented word marks the toxic documents."""
    clean = ["The day is fine. We walk home.", "A quiet lake. Birds sing."] * 20
    toxic = ["The day is fine. You zorgwump now. We walk home."] * 20
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 40).cast("int").alias("toxic"))
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id >= 40) for r in found)
    assert {r.sentences for r in found} == {"", "17:33"}


def test_odd_rows(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for docs in (odd_documents, odd_documents.limit(0)):
        n = docs.count()
        filters = language.fit_language_filters(docs)
        found = language.identify_languages(docs, filters)
        assert found.columns == ["doc_id", "text", "lang", "source", "lang_pred", "score"] and found.count() == n
        assert all(r.lang_pred == "und" and r.score == 0 for r in found.collect() if r.doc_id in (1, 2, 3, 7))
        assert quality.judge_quality(docs, quality.fit_quality_model(docs, none)).count() == n
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, none)).collect()
        assert len(scored) == n and all(r.score == 0 for r in scored if r.doc_id in (1, 2, 3))
