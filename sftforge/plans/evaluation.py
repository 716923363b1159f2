"""Held-out evaluation of a post dump with the bigram stand-in model, split by split and tag by tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftforge.functions.text import is_blank, training_prompt, with_instruction_parts
from sftforge.operators.curate import CLEAN_POSTS_SQL
from sftforge.operators.examples import EVAL_SPLITS, parsed_text_sql
from sftforge.operators.models import group_perplexity, group_perplexity_sql
from sftforge.operators.sampling import split_label_sql
from sftforge.plans.corpus import FORMAT_INSTRUCTION_TEXT_SQL, clean_examples, write_split_folders
from sftforge.session import job_dir, read_table, write_table
from sftforge.sources.files import read_split_folders


def with_prompts(examples: DataFrame) -> DataFrame:
    """Replace ``text`` by the training ``prompt``, which is empty for texts that don't parse."""
    return with_instruction_parts(examples).withColumn("prompt", training_prompt()).drop("text", "matched", "question", "answer")


def evaluate_split_folders(spark: SparkSession, root: str) -> DataFrame:
    """Fit the model on the train folder below ``root`` and score the two held-out ones.

    Returns ``split, n_examples, n_scored, avg_loss, perplexity``.
    """
    prompts = with_prompts(read_split_folders(spark, root))
    held_out = prompts.filter(F.col("split").isin(*EVAL_SPLITS)).withColumn("splits", F.array("split"))
    return group_perplexity(prompts.filter("split = 'train'"), held_out, "split", "splits", "n_examples")


def train_and_evaluate_corpus(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store every clean post's text in its split folder below ``out``, then evaluate what was stored.

    ``out`` is by default the job's own folder below the shared folder. What an earlier run left there is replaced.
    """
    out = out or job_dir(spark, "train_and_evaluate_corpus")
    write_split_folders(clean_examples(read_table(spark, base, "posts")).select("split", "text"), out)
    return evaluate_split_folders(spark, out)


def perplexity_by_tag(spark: SparkSession, base: str) -> DataFrame:
    """Held-out perplexity for every tag, to find the topics that the model is weak on.

    Tags count as written; a tag repeated in a post counts once, and blank ones are left out.
    The prompts are written once, as the model and the scores both read them.
    """
    usable = F.array_distinct(F.filter("tags", lambda t: ~is_blank(t)))
    prompts = with_prompts(clean_examples(read_table(spark, base, "posts")).select("split", usable.alias("tags"), "text"))
    prompts = write_table(prompts, job_dir(spark, "perplexity_by_tag"))
    return group_perplexity(prompts.filter("split = 'train'"), prompts.filter("split <> 'train'"), "tag", "tags", "n_posts")


# Reference SQL (DuckDB).

_EXAMPLES_SQL = f"""
    SELECT {split_label_sql('post_id')} AS split, 'posts' AS part_file, post_id AS line_no, text FROM ({FORMAT_INSTRUCTION_TEXT_SQL})"""
_PROMPTS_SQL = f"""
    SELECT e.post_id, e.split, e.prompt FROM (
      WITH examples AS ({_EXAMPLES_SQL}) SELECT line_no AS post_id, split, prompt FROM ({parsed_text_sql()})) e"""
_TRAIN_SQL = f"SELECT prompt FROM ({_PROMPTS_SQL}) WHERE split = 'train'"
_TAGGED_SQL = f"""
    SELECT t.tag AS grp, p.prompt FROM ({_PROMPTS_SQL}) p
    JOIN (SELECT DISTINCT post_id, tag FROM (SELECT post_id, unnest(tags) AS tag FROM ({CLEAN_POSTS_SQL})) WHERE trim(tag, ' ') <> '') t USING (post_id)
    WHERE p.split <> 'train'"""
TRAIN_AND_EVALUATE_CORPUS_SQL = group_perplexity_sql(
    _TRAIN_SQL, f"SELECT split AS grp, prompt FROM ({_PROMPTS_SQL}) WHERE split <> 'train'", "split", "n_examples"
)
PERPLEXITY_BY_TAG_SQL = group_perplexity_sql(_TRAIN_SQL, _TAGGED_SQL, "tag", "n_posts")
