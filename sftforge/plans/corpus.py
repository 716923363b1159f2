"""The corpus preparation job: raw post dumps to split instruction examples.

Plan: one scan of the dump cleans the posts, removes copies (one shuffle on
``post_id`` over the narrowed rows), renders the training text, and writes one
table with each example's tags, split and sampling draw. The top tag, the
scope, the sample's cut-off, the per-split JSON Lines and the profile tables
are all taken from that table, whose columns are read only where needed.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sftforge.functions.text import count_nonblank, format_instruction, parse_tag_string
from sftforge.operators.curate import MIN_ANSWER_SCORE, clean_posts
from sftforge.operators.profile import count_by, five_number_summary
from sftforge.operators.sampling import DEFAULT_SAMPLE_SIZE, assign_split, smallest_by_draw, with_draw
from sftforge.operators.tags import DEFAULT_TAG_THRESHOLD, tag_counts, tag_substring_match, top_tag_row
from sftforge.session import write_table
from sftforge.sources.posts import require_columns

CORPUS_COLUMNS = ("post_id", "scope", "split", "score", "text_length", "text")

# Names of the four profile folders, and the column that each describes.
PROFILE_FOLDERS = {
    "length": "length_distribution",
    "split": "split_distribution",
    "score": "chosen_answer_score_distribution",
    "tags": "tag_count_distribution",
}
PROFILE_COLUMNS = {"length": "text_length", "split": "split", "score": "score", "tags": "n_tags"}


def safe_path_part(name: str) -> str:
    """A folder name with path separators, glob and partition characters replaced."""
    return re.sub(r"[^A-Za-z0-9._+-]", "_", name) or "_"


@dataclass
class PreparedCorpus:
    examples: DataFrame
    profiles: dict[str, DataFrame] = field(default_factory=dict)
    scope: str = "all"
    examples_dir: str = ""
    sample_dir: str = ""


def clean_examples(posts: DataFrame, min_score: int = MIN_ANSWER_SCORE, seed: int = 42) -> DataFrame:
    """Every clean post as an example: ``post_id, score, text, text_length, tags, n_tags, split, draw``.

    ``tags`` stay as delivered: an array, one ``<a><b>`` string, or null arrays for a dump without the
    column. ``n_tags`` counts all elements of an array, but only the non-blank tags of a string.
    """
    require_columns(posts, what="posts dump")
    delivered = "tags" in posts.columns
    if not delivered:
        posts = posts.withColumn("tags", F.lit(None).cast("array<string>"))
    clean = clean_posts(posts, min_score, keep=("tags",))
    if tags_are_text(clean):
        n_tags = count_nonblank(parse_tag_string("tags"))
    else:
        n_tags = F.when(F.col("tags").isNotNull(), F.size("tags"))
    rows = clean.select(
        "post_id",
        "score",
        format_instruction("title", "question_body", "answer_body").alias("text"),
        "tags",
        n_tags.cast("int").alias("n_tags"),
    )
    rows = rows.withColumn("text_length", F.length("text"))
    return with_draw(assign_split(rows, "post_id", seed=seed), "post_id", "sample", seed)


def tags_are_text(df: DataFrame) -> bool:
    return isinstance(df.schema["tags"].dataType, StringType)


def tag_array(df: DataFrame) -> Column:
    """The tags of examples as arrays, whatever form they were delivered in."""
    return parse_tag_string("tags") if tags_are_text(df) else F.col("tags")


def choose_scope(examples: DataFrame, tag_threshold: int = DEFAULT_TAG_THRESHOLD) -> DataFrame:
    """The top tag's examples if the tag occurs ``tag_threshold`` times, else all, with their ``scope``.

    Arrays match by exact membership, tag strings by case-insensitive substring. The top tag and its
    count are one row, which the driver reads.
    """
    top = top_tag_row(tag_counts(examples.select(tag_array(examples).alias("tags")))).first()
    if top["_top_n"] is None or top["_top_n"] < tag_threshold:
        return examples.withColumn("scope", F.lit("all"))
    tag = F.lit(top["_top_tag"])
    hit = tag_substring_match(F.col("tags"), tag) if tags_are_text(examples) else F.array_contains("tags", tag)
    return examples.filter(hit).withColumn("scope", F.concat(F.lit("tag_"), tag))


def sample_examples(posts: DataFrame, out_dir: str, tag_threshold: int, n: int, seed: int, *columns: str) -> DataFrame:
    """The sampled examples of the chosen scope, with ``columns`` of :func:`clean_examples` and ``scope``.

    The dump is scanned once, to write ``clean/`` below ``out_dir``.
    """
    needed = dict.fromkeys(["post_id", "tags", "draw", *columns])
    clean = write_table(clean_examples(posts, seed=seed).select(*needed), os.path.join(out_dir, "clean"))
    return smallest_by_draw(choose_scope(clean, tag_threshold), "draw", "post_id", n).select("scope", "post_id", *columns)


def profile(sample: DataFrame, which: str) -> DataFrame:
    """One profile table of a sample: its counts per split, or the five-number summary of a measure."""
    column = PROFILE_COLUMNS[which]
    return count_by(sample, column, "n_examples") if which == "split" else five_number_summary(sample, column)


def write_profile(table: DataFrame, which: str, out_dir: str) -> None:
    """Write a profile table as its headerless CSV folder, replacing an earlier one."""
    table.coalesce(1).write.mode("overwrite").csv(os.path.join(out_dir, PROFILE_FOLDERS[which]))


def profile_corpus(
    posts: DataFrame,
    out_dir: str,
    which: str,
    tag_threshold: int = DEFAULT_TAG_THRESHOLD,
    n: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 42,
) -> DataFrame:
    """One profile table of the sample that :func:`prepare_corpus` would take, without writing its texts."""
    sample = sample_examples(posts, out_dir, tag_threshold, n, seed, PROFILE_COLUMNS[which])
    table = write_table(profile(sample, which), os.path.join(out_dir, f"profile_{which}"))
    write_profile(table, which, out_dir)
    return table


def write_split_folders(examples: DataFrame, out_dir: str, *above: str) -> None:
    """Write ``text`` as JSON Lines, one folder ``split=<split>`` per split, replacing what ``out_dir`` held.

    ``above`` names columns whose values become folders above the splits.
    """
    rows = examples.select(*above, "split", "text").hint("rebalance", *above, "split")
    rows.write.mode("overwrite").partitionBy(*above, "split").json(out_dir)


def prepare_corpus(
    posts: DataFrame,
    out_dir: str,
    tag_threshold: int = DEFAULT_TAG_THRESHOLD,
    n: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 42,
) -> PreparedCorpus:
    """Run the preparation and write its outputs below ``out_dir``.

    Writes ``clean/`` and ``sample/`` (Parquet), ``examples/scope=<scope>/split=*/`` (JSON Lines holding
    only ``text``) and the headerless CSV profile folders; the one for tags per post only if the dump has
    a ``tags`` column. A second run replaces them all, also if its scope differs. Returns the read-back
    sample and profiles.
    """
    measures = [c for c in PROFILE_COLUMNS.values() if c != "split"]
    sample_dir, examples_dir = os.path.join(out_dir, "sample"), os.path.join(out_dir, "examples")
    stored = write_table(sample_examples(posts, out_dir, tag_threshold, n, seed, "split", "text", *measures), sample_dir)
    first = stored.select("scope").first()
    scope = first["scope"] if first else "all"
    write_split_folders(stored.withColumn("scope", F.lit(safe_path_part(scope))), examples_dir, "scope")
    profiles = {which: profile(stored, which) for which in PROFILE_FOLDERS if which != "tags" or "tags" in posts.columns}
    for which, table in profiles.items():
        write_profile(table, which, out_dir)
    return PreparedCorpus(
        examples=stored.select(*CORPUS_COLUMNS),
        profiles=profiles,
        scope=scope,
        examples_dir=examples_dir,
        sample_dir=sample_dir,
    )


def corpus_versions(spark: SparkSession, folder: str) -> list[int]:
    """The complete versions of a stored corpus, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in done)


def refresh_corpus(posts: DataFrame, folder: str) -> DataFrame:
    """Bring the corpus stored in ``folder`` up to date with a newer dump, and return what changed.

    The corpus is every clean post's ``post_id, split, text``. Each refresh writes a new ``version=<n>`` beside the
    last one, which readers may still use; the first stores the whole corpus. Returns ``post_id, change, split, text``:
    ``added``, ``changed`` or ``removed`` (text null). Posts whose text is the same, to the character, give no row.
    """
    spark, found = posts.sparkSession, corpus_versions(posts.sparkSession, folder)
    number = found[-1] + 1 if found else 0
    new = write_table(clean_examples(posts).select("post_id", "split", "text"), os.path.join(folder, f"version={number}"))
    old = spark.read.schema(new.schema).parquet(os.path.join(folder, f"version={found[-1]}")) if found else new.limit(0)
    both = old.select("post_id", F.col("split").alias("old_split"), F.col("text").alias("old")).join(new, "post_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("text").isNull(), "removed").otherwise("changed")
    changed = both.filter(~F.col("old").eqNullSafe(F.col("text")))
    return changed.select("post_id", change.alias("change"), F.coalesce("split", "old_split").alias("split"), "text")


def prepare_dumps(
    dumps: dict[str, DataFrame],
    out_dir: str,
    tag_threshold: int = DEFAULT_TAG_THRESHOLD,
    n: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Prepare several dumps, each by the form of its own ``tags`` column, if it has one.

    Every dump gets a folder of its name below ``out_dir``. All dumps are checked for their required columns
    before any is read. Returns ``dump, post_id, scope, split, score, n_tags, text`` of every sampled post.
    """
    for name, posts in dumps.items():
        require_columns(posts, what=f"dump {name}")
    found = None
    for name, posts in dumps.items():
        prepared = prepare_corpus(posts, os.path.join(out_dir, safe_path_part(name)), tag_threshold, n)
        rows = posts.sparkSession.read.parquet(prepared.sample_dir)
        rows = rows.select(F.lit(name).alias("dump"), "post_id", "scope", "split", "score", "n_tags", "text")
        found = rows if found is None else found.unionByName(rows)
    return found


# Reference SQL (DuckDB) for the preparation job and its parts.


def instruction_text_sql(t: str = "") -> str:
    p = f"{t}." if t else ""
    return (
        f"'<s>[INST] ' || trim({p}title, ' ') || chr(10) || chr(10) || trim({p}question_body, ' ')"
        f" || ' [/INST] ' || trim({p}answer_body, ' ') || ' </s>'"
    )


def combined_posts_sql() -> str:
    """The two dumps as one table with tag arrays, copies removed."""
    from sftforge.operators.tags import PARSE_TAG_STRINGS_SQL

    return f"""
    SELECT * FROM (SELECT DISTINCT ON (post_id) post_id, 'posts' AS source, title, question, answers,
            answers_scores, tags, question_score, created_at FROM posts)
    UNION ALL
    SELECT l.post_id, 'posts_legacy' AS source, l.title, l.question, l.answers, l.answers_scores,
           t.tag_list AS tags, l.question_score, l.created_at
    FROM (SELECT DISTINCT ON (post_id) * FROM posts_legacy) l
    JOIN ({PARSE_TAG_STRINGS_SQL}) t USING (post_id)
    """


def prepared_sql(table: str = "posts", tags: str = "array", threshold: int = 100_000, n: int = 100_000) -> str:
    """Rows of the preparation job; ``tags`` is ``array`` or ``string``."""
    from sftforge.operators.curate import clean_posts_sql
    from sftforge.operators.sampling import split_label_sql, unit_draw_sql
    from sftforge.operators.tags import select_scope_sql, top_tag_sql

    clean = clean_posts_sql(table)
    if tags == "array":
        scoped = select_scope_sql(clean, threshold)
    else:
        parsed = f"""
        SELECT c.* EXCLUDE (tags), c.tags AS raw_tags,
               string_split(replace(regexp_replace(regexp_replace(coalesce(c.tags, ''), '^<', ''), '>$', ''),
                                    '><', '|'), '|') AS tags
        FROM ({clean}) c"""
        scoped = f"""
        WITH c AS ({parsed}), top AS ({top_tag_sql(parsed)}),
        d AS (SELECT (SELECT tag FROM top) AS top_tag,
                     coalesce((SELECT n_occurrences FROM top) >= {threshold}, false) AS use_tag)
        SELECT c.*, CASE WHEN d.use_tag THEN 'tag_' || d.top_tag ELSE 'all' END AS scope
        FROM c, d
        WHERE NOT d.use_tag OR contains(lower(coalesce(c.raw_tags, '')), lower(d.top_tag))"""
    return f"""
    WITH s AS ({scoped}),
    t AS (SELECT post_id, scope, score, tags, {instruction_text_sql()} AS text,
                 {unit_draw_sql('post_id', 'sample')} AS u FROM s),
    k AS (SELECT * FROM t ORDER BY u, post_id LIMIT {n})
    SELECT post_id, scope, {split_label_sql('post_id')} AS split, score,
           length(text)::INT AS text_length, text,
           {'len(tags)' if tags == 'array' else "len(list_filter(tags, lambda x: x IS NOT NULL AND trim(x, ' ') <> ''))"}::INT AS n_tags
    FROM k
    """


def five_number_sql(values_sql: str, column: str) -> str:
    """min, discrete quartiles (value at rank ceil(q·N)) and max of a column."""
    return f"""
    WITH v AS (SELECT CAST({column} AS DOUBLE) AS v FROM ({values_sql}) WHERE {column} IS NOT NULL),
    r AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM v),
    a AS (SELECT min(v) AS mn,
                 min(v) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
                 min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS q2,
                 min(v) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3,
                 max(v) AS mx FROM r)
    SELECT * FROM (
      SELECT 'min' AS stat, mn AS value FROM a UNION ALL SELECT '25%', q1 FROM a
      UNION ALL SELECT '50%', q2 FROM a UNION ALL SELECT '75%', q3 FROM a
      UNION ALL SELECT 'max', mx FROM a) WHERE value IS NOT NULL
    """


def _text_sql() -> str:
    from sftforge.operators.curate import CLEAN_POSTS_SQL

    return f"SELECT post_id, {instruction_text_sql()} AS text FROM ({CLEAN_POSTS_SQL})"


FORMAT_INSTRUCTION_TEXT_SQL = _text_sql()
INSTRUCTION_TEXT_LENGTH_SQL = (
    f"SELECT post_id, length(text)::INT AS text_length FROM ({FORMAT_INSTRUCTION_TEXT_SQL})"
)
PREPARE_TRAINING_CORPUS_SQL = prepared_sql("posts", "array")
PREPARE_TRAINING_CORPUS_TAG_STRING_SQL = prepared_sql("posts_legacy", "string")
PREPARE_CORPUS_FROM_BOTH_DUMPS_SQL = prepared_sql(f"({combined_posts_sql()})", "array")
LENGTH_DISTRIBUTION_SQL = five_number_sql(PREPARE_TRAINING_CORPUS_SQL, "text_length")
CHOSEN_SCORE_DISTRIBUTION_SQL = five_number_sql(PREPARE_TRAINING_CORPUS_SQL, "score")
TAGS_PER_POST_DISTRIBUTION_SQL = five_number_sql(PREPARE_TRAINING_CORPUS_SQL, "n_tags")
SPLIT_DISTRIBUTION_SQL = (
    f"SELECT split, count(*) AS n_examples FROM ({PREPARE_TRAINING_CORPUS_SQL}) GROUP BY split"
)


def _sample_sqls() -> tuple[str, str]:
    from sftforge.operators.curate import CLEAN_POSTS_SQL
    from sftforge.operators.sampling import split_label_sql, unit_draw_sql

    sample = f"""
    SELECT post_id, {unit_draw_sql('post_id', 'sample')} AS draw FROM ({CLEAN_POSTS_SQL})
    ORDER BY draw, post_id LIMIT 100000"""
    splits = f"SELECT post_id, {split_label_sql('post_id')} AS split FROM ({CLEAN_POSTS_SQL})"
    return sample, splits


SAMPLE_POSTS_SQL, ASSIGN_SPLITS_SQL = _sample_sqls()
