"""The stages keep the documents' own columns and drop only what they are for."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "lang_pred", "mix_epoch", "mix_slot", "mix_position", "mix_source"]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "made up benchmark item that no document holds, " * 5)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def clashing(spark, odd_documents):
    docs = odd_documents
    for i, name in enumerate(CLASHING):
        docs = docs.withColumn(name, F.lit(7.5 + i))
    return docs


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns(spark, clashing, base, name, stage):
    found = stage(spark, clashing, base)
    assert found.columns == clashing.columns and found.schema.simpleString() == clashing.schema.simpleString()
    rows = found.collect()
    assert {r.doc_id for r in rows} >= {6} and all(r[c] == 7.5 + i for r in rows for i, c in enumerate(CLASHING))
    assert stage(spark, clashing.limit(0), base).count() == 0


def test_language_stage_drops_only_texts_without_letters(spark, clashing, base):
    kept = corpus_pipeline.keep_known_languages(spark, clashing, base)
    assert sorted(r.doc_id for r in kept.collect()) == [4, 4, 5, 6, 8]


def test_last_stage_describes_every_document(spark, clashing, base, tmp_path):
    clashing.write.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.write_token_ids(spark, spark.read.parquet(str(tmp_path / "docs")), base)
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 3, 4, 4, 5, 6, 7, 8]
