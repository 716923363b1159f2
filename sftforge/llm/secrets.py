"""Find secrets: known formats, and tokens that pass a battery of randomness tests.

Tokens are tested under their inferred encoding for a uniform alphabet
(chi-squared), for runs above and below the middle of the alphabet, and for serial correlation. Random tokens have
evenly spread p-values while names, paths and words pile up near zero, which
tells for every encoding and length class how many tokens above a p-value are not random. The threshold keeps
that share of false discoveries small. Only SQL functions are used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import stored
from sftforge.llm.matching import let, matches, spans_text

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{20,}+=*"
KINDS = ("assign", "access", "hex", "random")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COMMON_FIRST = "etaoinsrhldcumfpgwybvkxjqz"
# Encodings from the narrowest alphabet to the widest; base64 also stands for its URL form. Those of letters alone
# begin with the common ones, so that words show up as serially correlated.
ALPHABETS = {
    "digits": DIGITS,
    "hex": DIGITS + "abcdef",
    "upper": COMMON_FIRST.upper(),
    "lower": COMMON_FIRST,
    "base32": UPPER + "234567",
    "upper36": DIGITS + UPPER,
    "lower36": DIGITS + LOWER,
    "letters": COMMON_FIRST + COMMON_FIRST.upper(),
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
}


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def _chi_squared_z(value: Column, freedom: Column) -> Column:
    """A chi-squared value as a normal one, by the Wilson-Hilferty cube root."""
    spread = 2 / (9 * freedom)
    return (F.pow(F.greatest(value, F.lit(0.0)) / freedom, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)


def alphabet_of(token: Column) -> Column:
    """The narrowest alphabet that holds all characters of a token."""
    plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
    found = F.lit(ALPHABETS["base64"])
    for alphabet in reversed(list(ALPHABETS.values())[:-1]):
        found = F.when(F.translate(plain, alphabet, "") == "", F.lit(alphabet)).otherwise(found)
    return found


def randomness(token: Column) -> Column:
    """The p-value of a token under the hypothesis that its characters are random draws from its alphabet."""

    def test(x: Column, m: Column) -> Column:
        n, middle = F.size(x).cast("double"), (m + 1) / 2
        same = lambda code: F.size(F.filter(x, lambda y: y == code)).cast("double")
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda acc, code: acc + same(code) * same(code))
        low = F.size(F.filter(x, lambda y: y < middle)).cast("double")
        expected = 2 * low * (n - low) / n + 1
        deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))

        def battery(pairs: Column) -> Column:
            runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] < middle) != (p["b"] < middle)))
            serial = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + (p["a"] - middle) * (p["b"] - middle))
            z = _chi_squared_z(m * squares / n - n, m - 1), (runs - expected) / deviation, serial * 12 / (m * m - 1) / F.sqrt(n - 1)
            return upper_tail(_chi_squared_z(sum((v * v for v in z), F.lit(0.0)), F.lit(3.0)))

        following = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return let(following, battery)

    def coded(alphabet: Column) -> Column:
        plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
        codes = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.position(c, alphabet).cast("double"))
        return let(codes, lambda x: test(x, F.length(alphabet).cast("double")))

    return let(alphabet_of(token), coded)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def length_thresholds(tokens: DataFrame, false_share: float = 0.05, least: int = 30) -> dict[str, float]:
    """For each ``class`` the least p-value above which at most ``false_share`` of the tokens are not random.

    Random tokens have uniform p-values, so twice the number above 1/2 estimates how many there are. A class of fewer than
    ``least`` tokens is judged with the other lengths of its alphabet. Where these are too few as well,
    nothing tells names from random tokens but the p-value itself, which must exceed 0.1. Classes ending
    in ``plain`` hold mostly words and numbers and are always judged by the estimate. Classes are few, as lengths enter by their power of two.
    """
    steps = [0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5]
    counts = [F.sum((F.col("p") >= t).cast("long")).alias(f"above{i}") for i, t in enumerate(steps)]
    classes = {r["class"]: np.array(r[1:]) for r in tokens.groupBy("class").agg(*counts).collect()}
    alphabet = lambda name: (name.split("-")[0], name.endswith("plain"))
    pooled = {a: sum(n for c, n in classes.items() if alphabet(c) == a) for a in map(alphabet, classes)}
    thresholds = {}
    for name, above in classes.items():
        above = above if above[0] >= least else pooled[alphabet(name)]
        if above[0] < least and not name.endswith("plain"):
            thresholds[name] = 0.1
            continue
        fits = [t for t, n in zip(steps[1:-1], above[1:-1]) if n and 1 - 2 * above[-1] * (1 - t) / n <= false_share]
        thresholds[name] = min(fits, default=0.5)
    return thresholds


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.05) -> DataFrame:
    """One row per input row: counts by kind, ``base_sha256`` and ``spans``.

    Known formats are assignments of 8 or more characters to a name like
    ``password``, access keys of 16 or more, and 32 or more lower-case hex digits. Other tokens of 20 or
    more characters are added as ``random`` when they pass the tests and overlap no known secret.
    Spans are ``kind:start:end`` in code points, by start. ``base_sha256`` covers the known formats alone.
    A null or empty text has no secrets.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    assign = F.filter(matches(body, ASSIGN, body.rlike("(?i)passw|secret|token|api_?key")), lambda m: F.length(F.regexp_extract(m["text"], ASSIGNED, 1)) >= 8)
    access = F.filter(matches(body, ACCESS, body.contains("AKIA")), lambda m: F.length(m["text"]) >= 16)
    digits = matches(body, HEX, body.rlike("[0-9a-f]{32}"))
    mixed = lambda token: token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    long = F.filter(matches(body, TOKEN, body.rlike("[A-Za-z0-9+/_-]{20}")), lambda m: m["text"].rlike("[0-9A-Za-z]"))
    tested = F.transform(long, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), randomness(m["text"]).alias("p"),
        F.concat_ws("-", F.length(alphabet_of(m["text"])), F.floor(F.log2(F.length(m["text"]))), F.when(~mixed(m["text"]), "plain")).alias("class"),
    ))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = rows.select("key", _spans(assign, "assign").alias("assign"), _spans(access, "access").alias("access"), _spans(digits, "hex").alias("hex"), tested.alias("tokens"))
    found = stored(found, "secret-candidates")
    limits = length_thresholds(found.select(F.explode("tokens").alias("t")).select("t.*"), false_share)
    table = F.create_map(*[F.lit(x) for kv in (limits or {"": 1.0}).items() for x in kv])
    base = F.array_sort(F.concat("assign", "access", "hex"))
    added = F.filter("tokens", lambda t: (t["p"] > F.element_at(table, t["class"])) & ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return (
        found.withColumn("base", base)
        .withColumn("added", _spans(added, "random"))
        .select(
            F.col("key").alias(key), F.size("assign").cast("long").alias("n_assign"), F.size("access").cast("long").alias("n_access"), F.size("hex").cast("long").alias("n_hex"),
            F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
            spans_text(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_random"),
        )
    )
