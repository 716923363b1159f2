"""Column functions for the text templates and their parsing.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 29 code points that Python's str.strip() removes: U+0009..U+000D,
# U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)

# The default instruction of the training prompt.
DEFAULT_INSTRUCTION = "Answer the following technical troubleshooting question."

INST_OPEN = "[INST]"
INST_CLOSE = "[/INST]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only (Spark's ``trim``)."""
    return F.trim(col_of(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only U+0020 spaces."""
    c = col_of(c)
    return c.isNull() | (F.length(F.trim(c)) == 0)


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip``."""
    return F.btrim(col_of(c), F.lit(PY_WHITESPACE))


def format_instruction(title: Column | str, question: Column | str, answer: Column | str) -> Column:
    """``<s>[INST] title\\n\\nquestion [/INST] answer </s>``, each part space-trimmed."""
    return F.concat(
        F.lit("<s>[INST] "),
        space_trim(title),
        F.lit("\n\n"),
        space_trim(question),
        F.lit(" [/INST] "),
        space_trim(answer),
        F.lit(" </s>"),
    )


def strip_sentinels(c: Column | str) -> Column:
    """Remove every ``<s>``, then every ``</s>``, then outer white space."""
    c = col_of(c)
    return py_strip(F.replace(F.replace(c, F.lit("<s>")), F.lit("</s>")))


def with_instruction_parts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``matched``, ``question`` and ``answer`` of ``[INST] question [/INST] answer`` texts.

    The first ``[INST]`` and the first ``[/INST]`` after it delimit the question; the answer is
    everything after that. Text before ``[INST]`` is dropped. Unmatched or null text gives
    (false, null, null). Each step is a column of its own, so that it is computed once.
    """
    steps = {
        "_clean": strip_sentinels(text),
        "_open": F.instr("_clean", INST_OPEN),
        "_rest": F.expr(f"substring(_clean, _open + {len(INST_OPEN)})"),
        "_close": F.instr("_rest", INST_CLOSE),
        "matched": F.coalesce((F.col("_open") > 0) & (F.col("_close") > 0), F.lit(False)),
        "question": F.when(F.col("matched"), py_strip(F.expr("substring(_rest, 1, _close - 1)"))),
        "answer": F.when(F.col("matched"), py_strip(F.expr(f"substring(_rest, _close + {len(INST_CLOSE)})"))),
    }
    for name, value in steps.items():
        df = df.withColumn(name, value)
    return df.drop("_clean", "_open", "_rest", "_close")


def training_prompt(instruction: str = DEFAULT_INSTRUCTION) -> Column:
    """The Instruction / Question / Answer prompt of parsed rows, '' for those that don't parse."""
    parts = ["### Instruction:\n" + instruction + "\n\n### Question:\n", "\n\n### Answer:\n"]
    return F.coalesce(F.concat(F.lit(parts[0]), "question", F.lit(parts[1]), "answer"), F.lit(""))


def parse_tag_string(c: Column | str) -> Column:
    """``<a><b>`` to ``[a, b]``: null as '', one outer ``<``/``>`` removed, ``><`` as ``|``, split on ``|``."""
    s = F.coalesce(col_of(c), F.lit(""))
    s = F.regexp_replace(s, F.lit("^<"), F.lit(""))
    s = F.regexp_replace(s, F.lit(">$"), F.lit(""))
    s = F.replace(s, F.lit("><"), F.lit("|"))
    return F.split(s, F.lit(r"\|"), -1)


def count_nonblank(arr: Column | str) -> Column:
    """Number of elements that are not null and not empty after removing U+0020."""
    return F.size(F.filter(col_of(arr), lambda t: ~is_blank(t)))
