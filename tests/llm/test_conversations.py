"""Repairs equal those of a search through all edits. All turns are made up for the tests."""

import itertools
import random
import re

from sftforge.llm.conversations import parse, repair, repair_conversations


def every_repair(turns):
    """Cost and edits of every repair with up to two inserted turns in each gap."""
    gaps = [(2 * len(x), "I" * len(x), x) for n in range(3) for x in map("".join, itertools.product("ua", repeat=n))]
    options = [gaps]
    for initial, fault in turns:
        own = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [(extra, "K", initial or "?"), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        options += [own, gaps]
    for choice in itertools.product(*options):
        if re.fullmatch("(s?(ua)+)?", "".join(c[2] for c in choice)):
            yield sum(c[0] for c in choice), "".join(c[1] for c in choice)


def test_cheapest_repairs():
    faults = ["", "blank", "duplicate", "truncated"]
    kinds = [(i, f) for i in ("s", "u", "a", "", "t") for f in faults]
    draw = random.Random(2)
    cases = [(), *[(k,) for k in kinds], *itertools.product(kinds, repeat=2), *[tuple(draw.choices(kinds[:12], k=3)) for _ in range(60)]]
    for turns in cases:
        assert parse(turns) == min(every_repair(turns)), turns


def test_long_conversations():
    """Longer ones are compared with a plain search over states."""
    draw = random.Random(3)
    for n in (4, 7, 50, 333):
        turns = tuple((draw.choice("suuaa"), draw.choice(["", "", "", "truncated", "blank"])) for _ in range(n))
        best = {"": (0, "")}

        def insert(states):
            out = dict(states)
            for last, (cost, edits) in states.items():
                for role in "ua":
                    if (last or "s") + role in ("su", "ua", "au"):
                        out[role] = min(out.get(role, (1 << 60, "")), (cost + 2, edits + "I"))
            return out

        best = insert(best)
        for initial, fault in turns:
            new = {}
            for last, (cost, edits) in best.items():
                options = [(last, 3, "D")]
                if fault != "blank":
                    extra = fault == "truncated"
                    options += [(r, c + extra, e) for r, c, e in ((initial, 0, "K"), ("u", 2, "R"), ("a", 2, "R")) if (not last and r == "s") or (last or "s") + r in ("su", "ua", "au")]
                for to, more, edit in options:
                    new[to] = min(new.get(to, (1 << 60, "")), (cost + more, edits + edit))
            best = insert(new)
        assert parse(turns) == min(best[s] for s in ("", "a") if s in best)


def test_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "user", "Hi?"), (1, 4, "assistant", "Hello"),
        (2, None, "assistant", "Yes."), (2, 5, None, None),
        (3, 1, "tool", "x."), (3, 1, "tool", "x."), (4, None, None, " \t"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumnRenamed("conv_id", "id")
    got = {r.id: r for r in repair_conversations(rows, "id").collect()}
    assert [(t.role, t.text) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello")]
    assert (got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal, got[1].cost, got[1].audit) == (1, 1, 1, 1, 4, "KKDK")
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 5, "IKD")
    assert (got[3].duplicate, got[3].cost, got[3].audit) == (1, 6, "DD")
    assert got[4].audit == "D" and got[4].repaired == [] and got[4].gaps == 0
    assert repair_conversations(rows.limit(0), "id").count() == 0
    assert repair([])["audit"] == ""
