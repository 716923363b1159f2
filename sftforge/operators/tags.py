"""Tag explosion, counting, the top tag and the training-scope choice.

Counting is a hash aggregate with map-side partial counts, so a hot tag
(``python`` is on about a tenth of posts) collapses to one row per map task
before the shuffle.  The scope choice keeps the top tag inside the plan: a
global aggregate always yields exactly one row, which reaches every post as
a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sftforge.functions.text import is_blank

# The count the top tag needs to become the training scope.
DEFAULT_TAG_THRESHOLD = 100_000


def explode_tags(posts: DataFrame) -> DataFrame:
    """``post_id, pos, tag``: one row per tag occurrence, as written."""
    return (
        posts.select("post_id", "tags")
        .dropDuplicates(["post_id"])
        .select("post_id", F.posexplode("tags").alias("pos", "tag"))
    )


def tag_counts(clean: DataFrame, tags_col: str = "tags") -> DataFrame:
    """``tag, n_occurrences`` over non-null, non-blank tags, as written, repeats counted."""
    return (
        clean.select(F.explode(tags_col).alias("tag"))
        .filter(~is_blank("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )


def top_tags(counts: DataFrame, k: int = 1) -> DataFrame:
    """``rank, tag, n_occurrences`` of the k most frequent tags; ties to the smaller tag.

    The limit becomes a top-k (``TakeOrderedAndProject``); only k rows per
    map task reach the final task, and the rank is numbered over those.
    """
    order = [F.desc("n_occurrences"), F.asc("tag")]
    return (
        counts.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "tag", "n_occurrences")
    )


def top_tag_row(counts: DataFrame) -> DataFrame:
    """Exactly one row ``_top_tag, _top_n``: nulls when there is no usable tag."""
    best = counts.agg(
        F.min(F.struct((-F.col("n_occurrences")).alias("neg"), F.col("tag").alias("tag"))).alias("b")
    )
    return best.select(
        F.col("b.tag").alias("_top_tag"), (-F.col("b.neg")).alias("_top_n")
    )


def filter_by_tag(posts: DataFrame, tag: str) -> DataFrame:
    """Posts whose tag array holds ``tag`` exactly (case-sensitive, untrimmed)."""
    return (
        posts.filter(F.coalesce(F.array_contains("tags", F.lit(tag)), F.lit(False)))
        .select("post_id", "tags")
        .dropDuplicates(["post_id"])
    )


def tag_substring_match(tags: F.Column, tag: F.Column) -> F.Column:
    """Lower-cased tag string (null as '') contains the lower-cased tag."""
    return F.contains(F.lower(F.coalesce(tags, F.lit(""))), F.lower(tag))


def filter_by_tag_substring(legacy: DataFrame, tag: str) -> DataFrame:
    """Older-dump posts whose tag string contains ``tag``, ignoring case."""
    return (
        legacy.filter(tag_substring_match(F.col("tags"), F.lit(tag)))
        .select("post_id", "tags")
        .dropDuplicates(["post_id"])
    )


def select_scope(
    clean: DataFrame,
    threshold: int = DEFAULT_TAG_THRESHOLD,
    count_col: str = "tags",
    match: str = "exact",
    match_col: str = "tags",
) -> DataFrame:
    """Keep the top tag's posts when it is common enough, else every post.

    Adds ``scope``: ``tag_<tag>`` or ``all``.  ``count_col`` is the array
    the tags are counted from; ``match`` is ``exact`` (array membership on
    ``match_col``) or ``substring`` (case-insensitive containment in the
    string ``match_col``).
    """
    top = top_tag_row(tag_counts(clean, count_col))
    best = top.select(F.struct("_top_tag", "_top_n")).scalar()
    joined = clean.withColumn("_top_tag", best["_top_tag"]).withColumn("_top_n", best["_top_n"])
    use_tag = F.coalesce(F.col("_top_n") >= F.lit(threshold), F.lit(False))
    if match == "exact":
        hit = F.coalesce(F.array_contains(F.col(match_col), F.col("_top_tag")), F.lit(False))
    elif match == "substring":
        hit = tag_substring_match(F.col(match_col), F.col("_top_tag"))
    else:
        raise ValueError(f"unknown match kind {match!r}")
    scope = F.when(use_tag, F.concat(F.lit("tag_"), F.col("_top_tag"))).otherwise(F.lit("all"))
    return (
        joined.filter(~use_tag | hit)
        .withColumn("scope", scope)
        .drop("_top_tag", "_top_n")
    )


def approx_tag_counts(clean: DataFrame, eps: float = 0.001, tags_col: str = "tags") -> DataFrame:
    """``tag, est_occurrences`` for the frequent tags, each within ``eps`` × N.

    One sketch of bounded size per task is merged into the result, however
    many distinct tags exist. Tags at or above 2·eps·N are always returned.
    """
    k = max(1, int(-(-1 // eps)))
    tags = clean.select(F.explode(tags_col).alias("tag")).filter(~is_blank("tag"))
    top = tags.agg(F.expr(f"approx_top_k(tag, {k}, {10 * k})").alias("top"))
    return top.select(F.inline("top")).toDF("tag", "est_occurrences")


# Reference SQL (DuckDB) for the tag operators.

EXPLODE_TAGS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, tags FROM posts)
SELECT post_id, (i - 1)::INT AS pos, tags[i] AS tag
FROM (SELECT post_id, tags, unnest(generate_series(1, len(tags))) AS i FROM p WHERE tags IS NOT NULL)
"""

PARSE_TAG_STRINGS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, tags FROM posts_legacy),
s AS (
  SELECT post_id,
         string_split(replace(regexp_replace(regexp_replace(coalesce(tags, ''), '^<', ''), '>$', ''),
                              '><', '|'), '|') AS tag_list
  FROM p
)
SELECT post_id, tag_list,
       len(list_filter(tag_list, lambda t: t IS NOT NULL AND trim(t, ' ') <> ''))::INT AS n_tags
FROM s
"""

FILTER_BY_TAG_SQL = """
SELECT DISTINCT ON (post_id) post_id, tags FROM posts WHERE list_contains(tags, 'python')
"""

FILTER_BY_TAG_SUBSTRING_SQL = """
SELECT DISTINCT ON (post_id) post_id, tags FROM posts_legacy
WHERE contains(lower(coalesce(tags, '')), 'java')
"""


def tag_counts_sql(clean_sql: str) -> str:
    """Tag counts over the rows of ``clean_sql`` (which has a ``tags`` list)."""
    return f"""
    WITH c AS ({clean_sql}), t AS (SELECT unnest(tags) AS tag FROM c)
    SELECT tag, count(*) AS n_occurrences FROM t
    WHERE tag IS NOT NULL AND trim(tag, ' ') <> '' GROUP BY tag
    """


def top_tag_sql(clean_sql: str, k: int = 1) -> str:
    return f"""
    WITH n AS ({tag_counts_sql(clean_sql)})
    SELECT * FROM (
      SELECT row_number() OVER (ORDER BY n_occurrences DESC, tag ASC)::INT AS rank, tag, n_occurrences
      FROM n) WHERE rank <= {k}
    """


def select_scope_sql(clean_sql: str, threshold: int = DEFAULT_TAG_THRESHOLD) -> str:
    """Clean rows of the chosen scope with a ``scope`` column (array tags)."""
    return f"""
    WITH c AS ({clean_sql}),
    top AS (SELECT tag, n_occurrences FROM ({top_tag_sql(clean_sql)})),
    d AS (SELECT (SELECT tag FROM top) AS top_tag,
                 coalesce((SELECT n_occurrences FROM top) >= {threshold}, false) AS use_tag)
    SELECT c.*, CASE WHEN d.use_tag THEN 'tag_' || d.top_tag ELSE 'all' END AS scope
    FROM c, d
    WHERE NOT d.use_tag OR coalesce(list_contains(c.tags, d.top_tag), false)
    """


def scope_report(clean: DataFrame, threshold: int = DEFAULT_TAG_THRESHOLD, tags_col: str = "tags") -> DataFrame:
    """One row auditing the scope choice before a run.

    ``top_tag`` and ``top_count`` (null without a usable tag), ``n_clean``
    clean posts, ``n_tagged`` clean posts holding the top tag, the
    ``threshold`` and the resulting ``scope``.  Everything stays in one plan:
    the top tag reaches the post scan as a scalar subquery.
    """
    top = top_tag_row(tag_counts(clean, tags_col)).select(F.struct("_top_tag", "_top_n")).scalar()
    has_top = F.coalesce(F.array_contains(F.col(tags_col), top["_top_tag"]), F.lit(False))
    use_tag = F.coalesce(top["_top_n"] >= F.lit(threshold), F.lit(False))
    return clean.agg(
        F.count(F.lit(1)).alias("n_clean"), F.count_if(has_top).alias("n_tagged")
    ).select(
        top["_top_tag"].alias("top_tag"),
        top["_top_n"].alias("top_count"),
        "n_clean",
        "n_tagged",
        F.lit(threshold).cast("long").alias("threshold"),
        F.when(use_tag, F.concat(F.lit("tag_"), top["_top_tag"])).otherwise(F.lit("all")).alias("scope"),
    )


def scope_report_sql(clean_sql: str, threshold: int = DEFAULT_TAG_THRESHOLD) -> str:
    """DuckDB form of :func:`scope_report` (array tags)."""
    return f"""
    WITH c AS ({clean_sql}),
    top AS (SELECT tag, n_occurrences FROM ({top_tag_sql(clean_sql)}))
    SELECT (SELECT tag FROM top) AS top_tag, (SELECT n_occurrences FROM top) AS top_count,
      count(*) AS n_clean,
      count(*) FILTER (WHERE coalesce(list_contains(tags, (SELECT tag FROM top)), false)) AS n_tagged,
      {threshold}::BIGINT AS threshold,
      CASE WHEN coalesce((SELECT n_occurrences FROM top) >= {threshold}, false)
           THEN 'tag_' || (SELECT tag FROM top) ELSE 'all' END AS scope
    FROM c
    """
