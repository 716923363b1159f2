"""Reproducible hash-based draws and word-token ids.

Both are pure functions of a row's own values (never of partitioning or
row order), so a retried task or a re-run job gives the same answer, and
DuckDB can reproduce them exactly: both engines share ``md5`` and base-16
parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sftforge.functions.text import col_of

# 2^52: the first 13 hex digits of an MD5 are a 52-bit integer.
TWO_POW_52 = float(1 << 52)

# Ids 0 and 1 are reserved: 0 pads a batch, 1 ends an example.
PAD_ID = 0
END_ID = 1
FIRST_WORD_ID = 2

# A word token is a maximal run of characters other than space and newline.
WORD_TOKEN_PATTERN = r"[^ \n]+"


def hex_prefix_value(text: Column, digits: int) -> Column:
    """Integer value of the first ``digits`` hex digits of ``md5(text)``."""
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("long")


def unit_draw(key: Column | str, salt: str, seed: int = 42) -> Column:
    """A uniform draw in [0, 1) from ``md5('<seed>:<salt>:<key>')``.

    Distinct salts give independent draws for the same key, so sampling and
    splitting never correlate.
    """
    text = F.concat(F.lit(f"{seed}:{salt}:"), col_of(key).cast("string"))
    return hex_prefix_value(text, 13) / F.lit(TWO_POW_52)


def word_tokens(text: Column | str) -> Column:
    """The word tokens of a text, in order; an empty or null text gives []."""
    return F.coalesce(
        F.regexp_extract_all(col_of(text), F.lit(WORD_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def word_id(token: Column) -> Column:
    """Id of one word token: 2 plus the first 7 hex digits of its MD5."""
    return (hex_prefix_value(token, 7) + F.lit(FIRST_WORD_ID)).cast("int")


def word_token_ids(text: Column | str) -> Column:
    """The word-token ids of a text."""
    return F.transform(word_tokens(text), word_id)
