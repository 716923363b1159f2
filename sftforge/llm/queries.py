"""The training-data operators as jobs over a folder of tables.

Every function takes a session and ``base``, a folder with the tables as
``<base>/<name>.parquet``, and returns the job's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftforge.llm import byte_bpe, decontaminate, language, pii, quality, secrets, simhash, token_store, toxicity, warc, whitening
from sftforge.llm.common import held_out
from sftforge.session import read_table


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text counts, the fixed rules and the trained verdict for every document."""
    docs = read_table(spark, base, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, base, "labels"))
    return quality.judge_quality(docs.select("doc_id", "text"), model).drop("text")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, base, "documents")
    filters = language.fit_language_filters(docs.filter(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~held_out(F.col("doc_id"))))
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "sentences")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: four-word shingles, four bits apart."""
    return simhash.near_duplicate_groups(read_table(spark, base, "documents"), shingle_words=4, max_distance=4)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold passages of benchmark items, with the place of each."""
    return decontaminate.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def token_ids(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids in ascending ``doc_id`` order and read them back.

    ``tokenizer`` is a tokenizer's JSON file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.tokenize_documents(read_table(spark, base, "documents"), path)


def byte_pair_ids(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    ``ranks`` is a vocabulary of base64 tokens and ranks; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    vocabulary = byte_bpe.read_vocabulary(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(read_table(spark, base, "documents").select("doc_id", "text"), vocabulary)
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode_ids(counted, vocabulary).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding's coordinates on the four leading components, one row for each, with the quality of the fit."""
    vectors = whitening.whole_steps(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist())) if model else F.array(F.lit(None).cast("double")), F.col("at") + 1)
    return rows.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    return warc.archive_pages(read_table(spark, base, "pages"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.find_secrets(read_table(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """The personal data in every document."""
    return pii.find_personal_data(read_table(spark, base, "documents"), pii.train_trees(spark))
