"""Operators over stored instruction examples: re-templating and heads.

Stored examples are identified by ``(split, part_file, line_no)``; file
order is ``(part_file, line_no)`` within a split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.functions.text import DEFAULT_INSTRUCTION, strip_sentinels, training_prompt, with_instruction_parts
from sftforge.operators.sampling import head_per_group

EXAMPLES_SCHEMA = "split string, part_file string, line_no bigint, text string"
EXAMPLE_KEY = ("split", "part_file", "line_no")
EVAL_SPLITS = ("validation", "test")
DEFAULT_EVAL_ROWS = 500


def with_clean_text(examples: DataFrame) -> DataFrame:
    return examples.select(*EXAMPLE_KEY, strip_sentinels("text").alias("clean_text"))


def parse_examples(examples: DataFrame) -> DataFrame:
    """``matched, question, answer`` of each stored text."""
    return with_instruction_parts(examples).select(*EXAMPLE_KEY, "matched", "question", "answer")


def with_prompt(examples: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """Add the Instruction / Question / Answer ``prompt`` ('' when unparsed)."""
    parsed = with_instruction_parts(examples).withColumn("prompt", training_prompt(instruction))
    return parsed.drop("matched", "question", "answer")


def format_training_prompts(examples: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    return with_prompt(examples, instruction).select(*EXAMPLE_KEY, "prompt")


def drop_unparsed(prompts: DataFrame, keep_text: bool = False) -> DataFrame:
    """Keep rows with a non-empty prompt; the stored text goes unless ``keep_text``."""
    kept = prompts.filter(F.col("prompt") != F.lit(""))
    return kept if keep_text or "text" not in kept.columns else kept.drop("text")


def parsed_prompts(examples: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """``split, part_file, line_no, prompt`` of every example that parses."""
    parsed = with_instruction_parts(examples).filter("matched")
    return parsed.select(*EXAMPLE_KEY, training_prompt(instruction).alias("prompt"))


def dataset_overview(examples: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """Per split: stored rows, parsed rows and the first parsed prompt in file order."""
    p = with_prompt(examples, instruction)
    parsed = F.col("prompt") != F.lit("")
    return p.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(parsed).alias("n_parsed"),
        F.min_by(
            F.when(parsed, F.col("prompt")),
            F.when(parsed, F.struct("part_file", "line_no")),
        ).alias("first_prompt"),
    )


def eval_head(
    examples: DataFrame,
    n: int = DEFAULT_EVAL_ROWS,
    splits=EVAL_SPLITS,
    instruction: str = DEFAULT_INSTRUCTION,
) -> DataFrame:
    """The first ``n`` parsed prompts of each evaluation split, in file order."""
    prompts = parsed_prompts(examples.filter(F.col("split").isin(*splits)), instruction)
    return head_per_group(prompts, "split", ["part_file", "line_no"], n).select(
        "split", "row_no", "part_file", "line_no", "prompt"
    )


def assign_eval_batches(head: DataFrame, size: int = 4) -> DataFrame:
    """Consecutive batches of ``size`` rows per split; the last may be short."""
    return head.withColumn("batch_no", (F.col("row_no") / F.lit(size)).cast("int")).withColumn(
        "pos_in_batch", (F.col("row_no") % F.lit(size)).cast("int")
    )


# Reference SQL (DuckDB) for the stored-example operators.  The white space
# removed at the ends is the 29 code points of Python's str.strip().

def _ws_literal() -> str:
    from sftforge.functions.text import PY_WHITESPACE

    return "'" + PY_WHITESPACE.replace("'", "''") + "'"


def parsed_text_sql(instruction: str = DEFAULT_INSTRUCTION) -> str:
    ws = _ws_literal()
    return f"""
    WITH c AS (SELECT split, part_file, line_no,
                      trim(replace(replace(text, '<s>', ''), '</s>', ''), {ws}) AS clean_text
               FROM examples),
    o AS (SELECT *, strpos(clean_text, '[INST]') AS oi FROM c),
    a AS (SELECT *, CASE WHEN oi > 0 THEN substr(clean_text, oi + 6) END AS after FROM o),
    m AS (SELECT *, strpos(after, '[/INST]') AS ci FROM a),
    p AS (SELECT split, part_file, line_no, clean_text,
                 coalesce(oi > 0 AND ci > 0, false) AS matched,
                 CASE WHEN oi > 0 AND ci > 0 THEN trim(substr(after, 1, ci - 1), {ws}) END AS question,
                 CASE WHEN oi > 0 AND ci > 0 THEN trim(substr(after, ci + 7), {ws}) END AS answer
          FROM m)
    SELECT *, CASE WHEN matched THEN '### Instruction:' || chr(10) || '{instruction}' || chr(10) || chr(10)
                   || '### Question:' || chr(10) || question || chr(10) || chr(10)
                   || '### Answer:' || chr(10) || answer ELSE '' END AS prompt
    FROM p
    """


PARSED_TEXT_SQL = parsed_text_sql()
STRIP_SENTINELS_SQL = f"SELECT split, part_file, line_no, clean_text FROM ({PARSED_TEXT_SQL})"
PARSE_INSTRUCTION_TEXT_SQL = (
    f"SELECT split, part_file, line_no, matched, question, answer FROM ({PARSED_TEXT_SQL})"
)
FORMAT_TRAINING_PROMPT_SQL = f"SELECT split, part_file, line_no, prompt FROM ({PARSED_TEXT_SQL})"
DROP_UNPARSED_SQL = f"SELECT * FROM ({FORMAT_TRAINING_PROMPT_SQL}) WHERE prompt <> ''"
DATASET_OVERVIEW_SQL = f"""
WITH p AS ({FORMAT_TRAINING_PROMPT_SQL}),
f AS (SELECT split, prompt,
             row_number() OVER (PARTITION BY split ORDER BY part_file, line_no) AS rn
      FROM p WHERE prompt <> '')
SELECT s.split, s.n_examples, s.n_parsed, f.prompt AS first_prompt
FROM (SELECT split, count(*) AS n_examples, count(*) FILTER (WHERE prompt <> '') AS n_parsed
      FROM p GROUP BY split) s
LEFT JOIN (SELECT split, prompt FROM f WHERE rn = 1) f USING (split)
"""


def eval_head_sql(n: int = DEFAULT_EVAL_ROWS) -> str:
    return f"""
    SELECT * FROM (
      SELECT split, (row_number() OVER (PARTITION BY split ORDER BY part_file, line_no) - 1)::INT AS row_no,
             part_file, line_no, prompt
      FROM ({DROP_UNPARSED_SQL}) WHERE split IN ('validation', 'test'))
    WHERE row_no < {n}
    """


EVAL_HEAD_SQL = eval_head_sql()
ASSIGN_EVAL_BATCHES_SQL = f"""
SELECT split, row_no, (row_no // 4)::INT AS batch_no, (row_no % 4)::INT AS pos_in_batch
FROM ({EVAL_HEAD_SQL})
"""
