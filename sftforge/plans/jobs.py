"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and ``base``, a folder holding the tables as
``<base>/<name>.parquet``, and returns the job's result as a DataFrame.
Jobs that write files put them into the folder ``out``, by default one of the
job's name below the cluster's shared checkpoint folder (see :mod:`sftforge.session`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftforge.operators import curate, examples as ex, models, profile, sampling, tags
from sftforge.operators import tokens as tok
from sftforge.plans import corpus
from sftforge.session import job_dir, read_table, write_table
from sftforge.sources import posts as post_src


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "posts")


def _legacy(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "posts_legacy")


def _examples(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(ex.EXAMPLES_SCHEMA).parquet(f"{base.rstrip('/')}/examples.parquet")


# ---------------------------------------------------------------- posts


def check_post_columns(spark: SparkSession, base: str) -> DataFrame:
    return post_src.check_post_columns(_posts(spark, base))


def best_answer(spark: SparkSession, base: str) -> DataFrame:
    return curate.best_answer(_posts(spark, base))


def fill_post_defaults(spark: SparkSession, base: str) -> DataFrame:
    return curate.fill_post_defaults(_posts(spark, base))


def filter_answered_posts(spark: SparkSession, base: str) -> DataFrame:
    return curate.filter_answered(_posts(spark, base))


def filter_min_answer_score(spark: SparkSession, base: str, min_score: int = 10) -> DataFrame:
    return curate.filter_min_score(_posts(spark, base), min_score)


def filter_nonblank_posts(spark: SparkSession, base: str) -> DataFrame:
    return curate.filter_nonblank(_posts(spark, base))


def clean_posts(spark: SparkSession, base: str) -> DataFrame:
    return curate.clean_posts(_posts(spark, base))


def curation_funnel(spark: SparkSession, base: str) -> DataFrame:
    return curate.curation_funnel(_posts(spark, base))


def combine_post_dumps(spark: SparkSession, base: str) -> DataFrame:
    return post_src.combine_post_dumps(_posts(spark, base), _legacy(spark, base))


# ---------------------------------------------------------------- tags


def explode_post_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.explode_tags(_posts(spark, base))


def parse_tag_strings(spark: SparkSession, base: str) -> DataFrame:
    return post_src.parse_legacy_tags(_legacy(spark, base))


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    return tags.tag_counts(curate.clean_posts(_posts(spark, base)))


def top_tag(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    return tags.top_tags(tags.tag_counts(curate.clean_posts(_posts(spark, base))), k)


def filter_posts_by_tag(spark: SparkSession, base: str, tag: str = "python") -> DataFrame:
    return tags.filter_by_tag(_posts(spark, base), tag)


def filter_posts_by_tag_substring(spark: SparkSession, base: str, tag: str = "java") -> DataFrame:
    return tags.filter_by_tag_substring(_legacy(spark, base), tag)


def select_training_scope(
    spark: SparkSession, base: str, tag_threshold: int = tags.DEFAULT_TAG_THRESHOLD
) -> DataFrame:
    clean = curate.clean_posts(_posts(spark, base))
    return tags.select_scope(clean, tag_threshold).select("post_id", "scope")


def approx_tag_counts(spark: SparkSession, base: str, eps: float = 0.001) -> DataFrame:
    return tags.approx_tag_counts(curate.clean_posts(_posts(spark, base)), eps)


# ---------------------------------------------------------------- text, sampling


def format_instruction_text(spark: SparkSession, base: str) -> DataFrame:
    from sftforge.functions.text import format_instruction

    clean = curate.clean_posts(_posts(spark, base), keep=())
    return clean.select(
        "post_id", format_instruction("title", "question_body", "answer_body").alias("text")
    )


def instruction_text_length(spark: SparkSession, base: str) -> DataFrame:
    return format_instruction_text(spark, base).select(
        "post_id", F.length("text").alias("text_length")
    )


def sample_posts(spark: SparkSession, base: str, n: int = sampling.DEFAULT_SAMPLE_SIZE) -> DataFrame:
    clean = curate.clean_posts(_posts(spark, base), keep=())
    return sampling.sample_n(clean.select("post_id"), "post_id", n).select("post_id", "draw")


def assign_splits(spark: SparkSession, base: str) -> DataFrame:
    clean = curate.clean_posts(_posts(spark, base), keep=())
    return sampling.assign_split(clean.select("post_id"), "post_id")


def approx_profile_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return profile.approx_quartiles(corpus.clean_examples(_posts(spark, base)), ["text_length", "score"])


# ---------------------------------------------------------------- preparation
#
# ``out`` is the folder to write to; by default the job's own folder below the
# shared folder. A second run into the same folder replaces what the first wrote.


def prepare_training_corpus(spark: SparkSession, base: str, tag_threshold: int = 100_000, n: int = 100_000, out: str | None = None) -> DataFrame:
    """Prepare the array-tag dump."""
    return corpus.prepare_corpus(_posts(spark, base), out or job_dir(spark, "prepare_training_corpus"), tag_threshold, n).examples


def prepare_training_corpus_tag_string(
    spark: SparkSession, base: str, tag_threshold: int = 100_000, n: int = 100_000, out: str | None = None
) -> DataFrame:
    """Prepare the older dump, whose tags are strings."""
    return corpus.prepare_corpus(_legacy(spark, base), out or job_dir(spark, "prepare_training_corpus_tag_string"), tag_threshold, n).examples


def prepare_corpus_from_both_dumps(
    spark: SparkSession, base: str, tag_threshold: int = 100_000, n: int = 100_000, out: str | None = None
) -> DataFrame:
    """Prepare one corpus from both dumps together."""
    return corpus.prepare_corpus(combine_post_dumps(spark, base), out or job_dir(spark, "prepare_corpus_from_both_dumps"), tag_threshold, n).examples


def length_distribution(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return corpus.profile_corpus(_posts(spark, base), out or job_dir(spark, "length_distribution"), "length")


def split_distribution(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return corpus.profile_corpus(_posts(spark, base), out or job_dir(spark, "split_distribution"), "split")


def chosen_score_distribution(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return corpus.profile_corpus(_posts(spark, base), out or job_dir(spark, "chosen_score_distribution"), "score")


def tags_per_post_distribution(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return corpus.profile_corpus(_posts(spark, base), out or job_dir(spark, "tags_per_post_distribution"), "tags")


# ---------------------------------------------------------------- stored examples


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    return ex.dataset_overview(_examples(spark, base))


def strip_sentinels(spark: SparkSession, base: str) -> DataFrame:
    return ex.with_clean_text(_examples(spark, base))


def parse_instruction_text(spark: SparkSession, base: str) -> DataFrame:
    return ex.parse_examples(_examples(spark, base))


def format_training_prompt(spark: SparkSession, base: str) -> DataFrame:
    return ex.format_training_prompts(_examples(spark, base))


def drop_unparsed_prompts(spark: SparkSession, base: str) -> DataFrame:
    return ex.parsed_prompts(_examples(spark, base))


def eval_head_rows(spark: SparkSession, base: str, n: int = ex.DEFAULT_EVAL_ROWS) -> DataFrame:
    return ex.eval_head(_examples(spark, base), n)


def assign_eval_batches(spark: SparkSession, base: str, size: int = 4) -> DataFrame:
    head = ex.eval_head(_examples(spark, base))
    return ex.assign_eval_batches(head, size).select("split", "row_no", "batch_no", "pos_in_batch")


# ---------------------------------------------------------------- tokens and evaluation


def _eval_batches(spark: SparkSession, base: str, size: int = 4) -> DataFrame:
    return ex.assign_eval_batches(ex.eval_head(_examples(spark, base)), size)


def _train_prompts(spark: SparkSession, base: str) -> DataFrame:
    return ex.parsed_prompts(_examples(spark, base).filter(F.col("split") == F.lit("train")))


def tokenize_prompts(spark: SparkSession, base: str, max_length: int = tok.DEFAULT_MAX_LENGTH) -> DataFrame:
    head = ex.eval_head(_examples(spark, base))
    return tok.tokenize_words(head, "prompt", max_length).select("split", "row_no", "input_ids", "n_ids")


def _padded(spark: SparkSession, base: str, size: int = 4) -> DataFrame:
    ids = tok.tokenize_words(_eval_batches(spark, base, size), "prompt")
    return tok.pad_and_mask(ids, ["split", "batch_no"])


def pad_and_mask_batches(spark: SparkSession, base: str, size: int = 4) -> DataFrame:
    return _padded(spark, base, size).select(
        "split", "row_no", "batch_no", "input_ids", "attention_mask", "labels"
    )


def count_batch_tokens(spark: SparkSession, base: str, size: int = 4) -> DataFrame:
    return tok.count_label_tokens(_padded(spark, base, size), ["split", "batch_no"])


def fit_bigram_model(spark: SparkSession, base: str) -> DataFrame:
    return models.fit_bigram(_train_prompts(spark, base)).table()


def score_example_loss(spark: SparkSession, base: str) -> DataFrame:
    model = models.fit_bigram(_train_prompts(spark, base))
    head = ex.eval_head(_examples(spark, base))
    return models.example_losses(model, head, ["split", "row_no"]).select("split", "row_no", "n_scored", "loss")


def perplexity_from_losses(spark: SparkSession, base: str) -> DataFrame:
    return models.weighted_perplexity(read_table(spark, base, "batch_losses"), ["model_id", "split"])


def evaluate_heldout_perplexity(spark: SparkSession, base: str, size: int = 4) -> DataFrame:
    return models.evaluate_heldout(_train_prompts(spark, base), _eval_batches(spark, base, size))


def _train_token_rows(spark: SparkSession, base: str, shards: int = 64) -> DataFrame:
    rows = read_table(spark, base, "token_rows").filter(
        (F.col("split") == F.lit("train")) & F.col("input_ids").isNotNull()
    )
    return rows.withColumn("shard", F.pmod(F.col("example_id"), F.lit(shards)).cast("int"))


def pack_token_blocks(spark: SparkSession, base: str, max_len: int = tok.DEFAULT_BLOCK_LEN, shards: int = 64) -> DataFrame:
    return tok.pack_blocks(_train_token_rows(spark, base, shards), "shard", "example_id", max_len=max_len)


def assign_train_batches(spark: SparkSession, base: str) -> DataFrame:
    blocks = pack_token_blocks(spark, base)
    return tok.assign_train_batches(blocks, "shard")


def _write_packed(spark: SparkSession, base: str, out: str, max_len: int = tok.DEFAULT_BLOCK_LEN) -> DataFrame:
    """Pack the train prompts, write the blocks of every epoch below ``out`` and read them back."""
    prompts = tok.tokenize_words(_train_prompts(spark, base), "prompt", max_length=None)
    blocks = tok.pack_blocks(prompts, "part_file", "line_no", max_len=max_len)
    tok.write_training_blocks(blocks, "part_file", out)
    return spark.read.parquet(out)


def build_packed_training_set(spark: SparkSession, base: str, max_len: int = tok.DEFAULT_BLOCK_LEN, out: str | None = None) -> DataFrame:
    """Packed train blocks, written with their epoch, step and micro-batch.

    The blocks are written once (Parquet, one folder per epoch) and read back, so the schedule
    and the blocks a trainer streams come from the same files.
    """
    written = _write_packed(spark, base, out or job_dir(spark, "build_packed_training_set"), max_len)
    return written.filter(F.col("epoch") == F.lit(0)).select("part_file", "block_no", "n_tokens", "input_ids")


def export_training_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Everything a trainer needs for a run: the packed blocks in step order, and each step's tokens, learning rate and saves.

    Writes ``blocks/`` and ``steps/`` (Parquet) below ``out`` and returns the steps.
    """
    out = out or job_dir(spark, "export_training_run")
    blocks = _write_packed(spark, base, os.path.join(out, "blocks"))
    return write_table(tok.trainer_steps(blocks), os.path.join(out, "steps"))


def detokenize_ids(spark: SparkSession, base: str, vocabulary: str | None = None, special_ids: tuple[int, ...] = ()) -> DataFrame:
    """The text of every tokenised example, which holds no prompt.

    ``vocabulary`` is a file of base64 tokens and ids; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``,
    which has no special tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = read_table(spark, base, "token_rows").select("example_id", F.lit(0).cast("long").alias("tokenizer_id"), F.lit(0).alias("prompt_len"), F.col("input_ids").alias("token_ids"))
    return tok.detokenize(rows, tok.read_vocabulary(spark, path, special_ids), "example_id")


def detokenize_replies(spark: SparkSession, base: str) -> DataFrame:
    """The text of every model reply, decoded with the vocabulary of the model that wrote it."""
    return tok.detokenize(read_table(spark, base, "reply_ids"), read_table(spark, base, "tokenizers"), "reply_id")


def tag_scope_report(spark: SparkSession, base: str, tag_threshold: int = tags.DEFAULT_TAG_THRESHOLD) -> DataFrame:
    """Audit of the scope choice over the array-tag dump: top tag, counts, threshold, scope."""
    return tags.scope_report(curate.clean_posts(_posts(spark, base)), tag_threshold)
