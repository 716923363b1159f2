"""Turn the raw ``documents`` into a mixed, tokenised training corpus.

The stages run in the order of :data:`STAGES`. Each takes a session, the
documents that the stage before it kept and the folder of the tables. Its
result is written to Parquet before the next stage reads it. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftforge.llm import decontaminate, language, mixing, simhash, token_store
from sftforge.llm.common import held_out, stored
from sftforge.session import read_table


def own_names(docs: DataFrame) -> DataFrame:
    """Rename the documents' columns, so that those that an operator adds cannot replace them."""
    return docs.toDF(*[f"own {c}" for c in docs.columns])


def documents(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows derived from :func:`own_names`."""
    return rows.select(*[F.col(f"`own {c}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents whose text is in one of the languages that the corpus has labels for.

    Texts that are null or have no letter go.
    """
    filters = language.fit_language_filters(docs.filter(~held_out(F.col("doc_id"))))
    scored = language.identify_languages(own_names(docs), filters, "own text")
    return documents(docs, scored.filter(F.col("lang_pred") != language.NO_LANGUAGE))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate group: four-word shingles, up to four bits apart."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a passage of the evaluation benchmark."""
    return decontaminate.drop_leaks(docs, read_table(spark, base, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lay the documents out in the order of the mix; small sources come more than once."""
    mixed = mixing.mix_sources(own_names(docs), source="own source", key="own doc_id")
    return documents(docs, mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position"))


def write_token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the token ids in the order of the mix, which is that of the files and rows read, and describe them by document."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    rows = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.tokenize_documents(rows, tokenizer, order=["part", "file", "row"])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages on ``<base>/documents.parquet``; every stage's result is stored in the shared folder."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
