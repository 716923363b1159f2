"""Positions of pattern matches, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256
MATCH = "array<struct<start:int,end:int,text:string,before:string,after:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str, gate: Column, context: int = 24) -> Column:
    """All leftmost non-overlapping matches of ``pattern``: ``start``, ``end`` (code points, end exclusive), ``text``, and up to ``context`` characters ``before`` and ``after``.

    Rows for which ``gate`` is false have none and cost no search. Positions
    are running sums of the lengths of matches and of the texts between them,
    taken in chunks so that the time stays near proportional to the number of matches.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    following = let(gaps, lambda g: F.slice(g, 2, F.greatest(F.size(g) - 1, F.lit(0))))
    pieces = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), following.alias("next"))

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["gap"])
        end = start + F.length(p["hit"])
        near = F.right(p["gap"], F.lit(context)), F.left(p["next"], F.lit(context))
        one = F.struct(start.alias("start"), end.alias("end"), p["hit"].alias("text"), near[0].alias("before"), near[1].alias("after"))
        return F.struct(end.alias("at"), F.array_append(acc["found"], one).alias("found"))

    def chunk(pieces: Column) -> Callable[[Column, Column], Column]:
        def run(acc: Column, b: Column) -> Column:
            part = F.slice(pieces, b * CHUNK + 1, CHUNK)
            first = F.struct(acc["at"].alias("at"), F.array().cast(MATCH).alias("found"))
            return let(F.aggregate(part, first, step), lambda r: F.struct(r["at"].alias("at"), F.array_append(acc["parts"], r["found"]).alias("parts")))

        return run

    def positions(pieces: Column) -> Column:
        pieces = F.filter(pieces, lambda p: p["hit"].isNotNull())
        return let(pieces, lambda z: F.aggregate(
            F.when(F.size(z) > 0, F.sequence(F.lit(0), F.floor((F.size(z) - 1) / CHUNK).cast("int"))).otherwise(F.array().cast("array<int>")),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCH}>").alias("parts")),
            chunk(z),
            lambda acc: F.flatten(acc["parts"]),
        ))

    return F.when(gate, positions(pieces)).otherwise(F.array().cast(MATCH))


def spans_text(spans: Column) -> Column:
    """Spans with a ``kind`` as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
