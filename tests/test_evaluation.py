"""Held-out perplexity equals a plain calculation over every scored token."""

import math
from collections import Counter, defaultdict

import pytest

from sftforge.operators.models import group_perplexity
from sftforge.plans.evaluation import evaluate_split_folders, train_and_evaluate_corpus
from sftforge.sources.files import read_split_folders


def brute_force(train, scored):
    pairs, firsts, words = Counter(), Counter(), set()
    for text in train:
        toks = [t for t in text.replace("\n", " ").split(" ") if t]
        words.update(toks)
        pairs.update(zip(toks, toks[1:]))
        firsts.update(toks[:-1])
    size, losses, rows = len(words) + 1, defaultdict(list), Counter()
    for groups, text in scored:
        toks = [t for t in (text or "").replace("\n", " ").split(" ") if t]
        for g in groups or []:
            rows[g] += 1
            losses[g] += [-math.log((pairs[v, w] + 1) / (firsts[v] + size)) for v, w in zip(toks, toks[1:])]
    return {g: (n, len(losses[g]), sum(losses[g]) / len(losses[g]) if losses[g] else None) for g, n in rows.items()}


def test_group_perplexity(spark):
    train = ["a b a b c", "b a\nb", "", "lone", "c\tc c"]
    scored = [(["x"], "a b c"), (["x", "y"], "a b a z\na"), (["y"], "never seen words"), (["z"], "one"), (["z"], None), ([], "a b"), (None, "a b"), (["x"], "a b c")]
    got = group_perplexity(
        spark.createDataFrame([(t,) for t in train], "prompt string"),
        spark.createDataFrame(scored, "groups array<string>, prompt string"),
        "grp", "groups", "n",
    )
    want = brute_force(train, scored)
    found = {r.grp: (r.n, r.n_scored, r.avg_loss) for r in got.collect()}
    assert found.keys() == want.keys()
    for g, (n, scores, loss) in want.items():
        assert found[g][:2] == (n, scores) and found[g][2] == (None if loss is None else pytest.approx(loss))


def test_an_earlier_corpus_is_replaced(spark, sf0001, tmp_path):
    out = tmp_path / "corpus"
    (out / "split=test").mkdir(parents=True)
    (out / "split=test" / "part-old.json").write_text('{"text": "left by an earlier run"}\n')
    rows = train_and_evaluate_corpus(spark, sf0001, str(out)).collect()
    stored = read_split_folders(spark, str(out))
    assert {r.split: r.n_examples for r in rows} == {r.split: r["count"] for r in stored.groupBy("split").count().collect() if r.split != "train"}
    assert stored.filter("text LIKE '%earlier run%'").count() == 0
    assert sorted(p.name for p in out.iterdir() if p.is_dir()) == ["split=test", "split=train", "split=validation"]
    again = stored.repartition(7, "text").select("split", "text")
    again.write.partitionBy("split").json(str(tmp_path / "again"))
    other = {r.split: r.avg_loss for r in evaluate_split_folders(spark, str(tmp_path / "again")).collect()}
    assert other == {r.split: pytest.approx(r.avg_loss) for r in rows}
