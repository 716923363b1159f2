"""Repair the structure of conversations at the least cost, by parsing them with a weighted grammar.

A sound conversation is an optional system turn, then user and assistant turns in alternation, from user to
assistant; or nothing. Turns may be kept, given another role or deleted, and empty turns inserted, each at a cost.

The grammar is in Chomsky normal form. Its symbols name what a span of turns was repaired to by the roles at its two
ends, and a rule joins two neighbouring spans where these roles may follow each other. A cell holds the cheapest
repair of a span for every symbol. As this language is regular, any one way to cut a span in two finds its best
repairs, so neighbouring spans are joined in pairs of growing length and long conversations stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
STOPS = (".", "!", "?")
FOLLOWS = {"su", "ua", "au"}
RETAG, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# A cell: for each symbol the cost of the cheapest repair and its edits, the least in ASCII order among equals.
Cell = dict[str, tuple[int, str]]
SPANS = ["ss", "su", "sa", "uu", "ua", "au", "aa"]
RULES = {(x, y): x[0] + y[1] for x in SPANS for y in SPANS if x[1] + y[0] in FOLLOWS}
RULES |= {(x, ""): x for x in SPANS} | {("", y): y for y in ["", *SPANS]}
SOUND = ["", "ua", "sa"]
GAP: Cell = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I")}


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Repairs of one span that cost the same never begin with one another, so the least edits of the whole are those of its parts.
    """
    found: Cell = {}
    for x, (cost, edits) in left.items():
        for y, (more, others) in right.items():
            if (to := RULES.get((x, y))) is not None:
                new = (cost + more, edits + others)
                if to not in found or new < found[to]:
                    found[to] = new
    return found


def turn_cell(initial: str, fault: str) -> Cell:
    """The repairs of one turn, with or without an inserted turn before it."""
    one: Cell = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        one |= {"uu": (RETAG + extra, "R"), "aa": (RETAG + extra, "R")}
        if initial in ("s", "u", "a"):
            one[initial * 2] = (extra, "K")
    return join(GAP, one)


def parse(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of turns given as initial and fault: K keeps, R reroles, D deletes, I inserts."""
    cells = [*(turn_cell(*t) for t in turns), GAP]
    while len(cells) > 1:
        cells = [join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(cells[0][s] for s in SOUND if s in cells[0])


def find_faults(turns: list[dict]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or none."""
    seen, found = set(), []
    for t in turns:
        text = t["text"].rstrip(BLANKS)
        same = (t["role"], t["text"])
        found.append("blank" if not text else "duplicate" if same in seen else "" if text.endswith(STOPS) else "truncated")
        seen.add(same)
    return found


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The repaired turns. What may follow the turn before decides a new role."""
    found, left, last = [], iter(turns), ""
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else "assistant" if last == "u" else "user"
        found.append({"role": role, "text": turn["text"]})
        last = role[0]
    return found


def repair(turns: list[dict], parse: Callable[[tuple[tuple[str, str], ...]], tuple[int, str]] = parse) -> dict:
    """Faults and cheapest repair of one conversation's turns, given in order as ``turn, role, text``."""
    turns = [{"turn": t["turn"], "role": t["role"] or "", "text": t["text"] or ""} for t in turns]
    faults, initials = find_faults(turns), [t["role"][:1] for t in turns]
    known = {t["turn"] for t in turns} - {None}
    cost, edits = parse(tuple(zip(initials, faults)))
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": apply_edits(turns, edits),
    }


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Find the faults of every conversation and repair it; ``turns`` holds ``key, turn, role, text``.

    Turns are taken by ``turn``, nulls first, and equal ones by role and text. A null role or text counts as empty. Returns for every
    ``key``: ``gaps`` (turn numbers left out), the number of ``blank``, ``duplicate`` and ``truncated`` turns, by first fault, of ``illegal``
    successions of roles, the ``cost`` of the repair, its edits (``audit``) and the ``repaired`` turns. A conversation is one
    row, so it must fit in a task; its texts are held once.
    """
    order = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")))
    schema = (
        f"`{key}` {turns.schema[key].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
    )
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = lru_cache(maxsize=50_000)(parse)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = [repair(t, short if len(t) <= 16 else parse) for t in part.column(1).to_pylist()]
                counts = [pa.array([r[n] for r in rows], pa.int64()) for n in names]
                audit = pa.array([r["audit"] for r in rows], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, audit, pa.array([r["repaired"] for r in rows], repaired)], names=[key, *names, "audit", "repaired"])

    return turns.groupBy(key).agg(order.alias("turns")).mapInArrow(run, schema)
