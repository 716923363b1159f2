"""Best-answer selection and the curation filters.

Every step is a row-local expression, so the whole chain runs inside one
whole-stage-codegen span.  Copies of a post are exact, so every filter keeps
or drops all copies alike; removing copies therefore happens after the
filters and projections, shuffling only the surviving, narrowed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.functions.text import is_blank

# Scores must be strictly above this to keep a post.
MIN_ANSWER_SCORE = 10


def rank_answers(posts: DataFrame) -> DataFrame:
    """Add ``best``, the post's greatest pair of ``score`` and answer ``text``.

    The shorter array counts as padded with nulls, and a null ranks lowest. A post
    whose answers or scores are null has no pair, hence no best answer.
    """
    pairs = F.arrays_zip(F.col("answers_scores").alias("score"), F.col("answers").alias("text"))
    return posts.withColumn("best", F.array_max(pairs))


def score_or_default() -> F.Column:
    """Score of the best answer; -1 stands for none."""
    return F.coalesce(F.col("best.score").cast("long"), F.lit(-1).cast("long"))


def question_or_empty() -> F.Column:
    return F.coalesce("question", F.lit(""))


def is_answered() -> F.Column:
    """``answers`` is non-null with at least one element (null elements count)."""
    return F.coalesce(F.size("answers") > 0, F.lit(False))


def rules(min_score: int = MIN_ANSWER_SCORE) -> list[F.Column]:
    """The curation rules over ranked posts, in the order they apply."""
    return [is_answered(), score_or_default() > min_score, ~is_blank("title"), ~is_blank("best.text")]


def one_per_post(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["post_id"])


def best_answer(posts: DataFrame) -> DataFrame:
    """``post_id, best_answer, best_score`` for every post, copies counted once."""
    return one_per_post(rank_answers(posts).selectExpr("post_id", "best.text AS best_answer", "CAST(best.score AS BIGINT) AS best_score"))


def fill_post_defaults(posts: DataFrame) -> DataFrame:
    """``post_id, title, question_body, answer_body, score`` for every post."""
    return one_per_post(curated_columns(rank_answers(posts)))


def curated_columns(ranked: DataFrame, *extra: str) -> DataFrame:
    return ranked.select(
        "post_id",
        "title",
        question_or_empty().alias("question_body"),
        F.col("best.text").alias("answer_body"),
        score_or_default().alias("score"),
        *extra,
    )


def filter_answered(posts: DataFrame) -> DataFrame:
    """Posts with at least one answer, with their number of answers."""
    return one_per_post(posts.filter(is_answered()).select("post_id", F.size("answers").alias("n_answers")))


def filter_min_score(posts: DataFrame, min_score: int = MIN_ANSWER_SCORE) -> DataFrame:
    """Posts whose chosen answer's score is strictly above ``min_score``."""
    scored = rank_answers(posts).select("post_id", score_or_default().alias("score"))
    return one_per_post(scored.filter(F.col("score") > min_score))


def filter_nonblank(posts: DataFrame) -> DataFrame:
    """Posts whose title and chosen answer are present and not only spaces."""
    texts = rank_answers(posts).selectExpr("post_id", "title", "best.text AS answer_body")
    return one_per_post(texts.filter(~is_blank("title") & ~is_blank("answer_body")))


def clean_posts(posts: DataFrame, min_score: int = MIN_ANSWER_SCORE, keep=("tags",)) -> DataFrame:
    """The curated post set, one row per post: best answer, defaults, all rules.

    ``keep`` names extra input columns carried through, such as ``tags``.
    """
    ranked = rank_answers(posts)
    for rule in rules(min_score):
        ranked = ranked.filter(rule)
    return one_per_post(curated_columns(ranked, *keep))


# Curation stages in the order they apply.
FUNNEL_STAGES = ("input", "answered", "score_above_10", "title_nonblank", "answer_nonblank")


def curation_funnel(posts: DataFrame, min_score: int = MIN_ANSWER_SCORE) -> DataFrame:
    """Posts remaining and dropped after each curation rule, in order.

    One pass: each distinct post gets the 1-based number of stages it
    survives, and a single aggregate counts them, so the funnel costs one
    scan and one shuffle whatever the number of stages.
    """
    reached = F.lit(len(FUNNEL_STAGES))
    for stage, rule in reversed(list(enumerate(rules(min_score), start=1))):
        reached = F.when(~rule, stage).otherwise(reached)
    tagged = one_per_post(rank_answers(posts).select("post_id", reached.alias("reached")))
    n = len(FUNNEL_STAGES)
    counts = tagged.agg(
        *[F.count_if(F.col("reached") >= F.lit(i)).alias(f"s{i}") for i in range(1, n + 1)]
    )
    stages = F.array(
        *[
            F.struct(
                F.lit(i).alias("stage_no"),
                F.lit(name).alias("stage"),
                F.col(f"s{i}").alias("n_remaining"),
                (F.col(f"s{i - 1}") - F.col(f"s{i}") if i > 1 else F.lit(0).cast("long")).alias(
                    "n_dropped"
                ),
            )
            for i, name in enumerate(FUNNEL_STAGES, start=1)
        ]
    )
    return counts.select(F.inline(stages))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# curation operators return; the tests compare the operators with it.



def best_pair_sql(table: str = "posts") -> str:
    """One row per post: copies removed, pairs padded with nulls, best pair chosen."""
    return f"""
WITH p AS (SELECT DISTINCT ON (post_id) * FROM {table}),
pairs AS (
  SELECT post_id, answers_scores[i] AS s, answers[i] AS a FROM (
    SELECT post_id, answers, answers_scores,
           unnest(generate_series(1, greatest(len(answers), len(answers_scores)))) AS i
    FROM p WHERE answers IS NOT NULL AND answers_scores IS NOT NULL)
),
ranked AS (
  SELECT post_id, s, a,
         row_number() OVER (PARTITION BY post_id ORDER BY s DESC NULLS LAST, a DESC NULLS LAST) AS rn
  FROM pairs
),
best AS (SELECT post_id, a AS answer_body, s AS best_score FROM ranked WHERE rn = 1)
SELECT p.*, b.answer_body, b.best_score, coalesce(b.best_score, -1) AS score,
       coalesce(p.question, '') AS question_body
FROM p LEFT JOIN best b USING (post_id)
"""


BEST_PAIR_SQL = best_pair_sql("posts")

BEST_ANSWER_SQL = f"""
WITH w AS ({BEST_PAIR_SQL})
SELECT post_id, answer_body AS best_answer, best_score FROM w
"""

FILL_POST_DEFAULTS_SQL = f"""
WITH w AS ({BEST_PAIR_SQL})
SELECT post_id, title, question_body, answer_body, score FROM w
"""

FILTER_ANSWERED_SQL = """
SELECT DISTINCT post_id, len(answers) AS n_answers FROM posts WHERE len(answers) > 0
"""

FILTER_MIN_SCORE_SQL = f"""
WITH w AS ({BEST_PAIR_SQL})
SELECT post_id, score FROM w WHERE score > 10
"""

FILTER_NONBLANK_SQL = f"""
WITH w AS ({BEST_PAIR_SQL})
SELECT post_id, title, answer_body FROM w
WHERE title IS NOT NULL AND trim(title, ' ') <> ''
  AND answer_body IS NOT NULL AND trim(answer_body, ' ') <> ''
"""

def clean_posts_sql(table: str = "posts") -> str:
    return f"""
WITH w AS ({best_pair_sql(table)})
SELECT post_id, title, question_body, answer_body, score, tags FROM w
WHERE len(answers) > 0 AND score > 10
  AND title IS NOT NULL AND trim(title, ' ') <> ''
  AND answer_body IS NOT NULL AND trim(answer_body, ' ') <> ''
"""


CLEAN_POSTS_SQL = clean_posts_sql("posts")

CURATION_FUNNEL_SQL = f"""
WITH w AS ({BEST_PAIR_SQL}),
r AS (
  SELECT CASE WHEN coalesce(len(answers), 0) = 0 THEN 1
              WHEN score <= 10 THEN 2
              WHEN title IS NULL OR trim(title, ' ') = '' THEN 3
              WHEN answer_body IS NULL OR trim(answer_body, ' ') = '' THEN 4
              ELSE 5 END AS reached
  FROM w
),
s AS (SELECT i AS stage_no, (SELECT count(*) FROM r WHERE reached >= i) AS n_remaining
      FROM range(1, 6) t(i))
SELECT stage_no::INT AS stage_no,
       ['input', 'answered', 'score_above_10', 'title_nonblank', 'answer_nonblank'][stage_no] AS stage,
       n_remaining,
       coalesce(lag(n_remaining) OVER (ORDER BY stage_no) - n_remaining, 0) AS n_dropped
FROM s
"""
