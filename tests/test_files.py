"""File round trips: written corpora and trainer folders read back exactly.

The trainer folders are made up for the tests; one state is truncated on purpose.
"""

import json
import os

from pyspark.sql import functions as F
from sftforge.plans.corpus import corpus_versions, prepare_corpus, refresh_corpus
from sftforge.sources.files import number_stored_examples, read_example_folders
from tests.oracle import rows_of_spark


def test_corpus_json_lines_round_trip(spark, sf001, tmp_path):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    prepared = prepare_corpus(posts, str(tmp_path / "run"))
    back = read_example_folders(spark, prepared.examples_dir)
    assert rows_of_spark(back.select("split", "text")) == rows_of_spark(prepared.examples.select("split", "text"))
    # Line numbers count from 0 within each part file, without gaps.
    per_file = back.groupBy("split", "part_file").agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count("*").alias("n"))
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per_file.collect())


def _state(n, nan_at=None):
    log = [{"step": 50 * (i + 1), "loss": float("nan") if i == nan_at else 2.0 - 0.01 * i} for i in range(n)]
    return json.dumps({"log_history": log})


def test_lines_of_a_split_file_are_numbered(spark, tmp_path):
    """Files of many parts, with lines of all lengths, some without a text."""
    texts = {f"part-{i}": [None if n % 7 == 3 else f"{i} {n} " + "x" * (n * 37 % 900) for n in range(400 * i)] for i in range(4)}
    (tmp_path / "in" / "split=train").mkdir(parents=True)
    for name, lines in texts.items():
        (tmp_path / "in" / "split=train" / name).write_text("".join(json.dumps({"text": t} if t else {}) + "\n" for t in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = number_stored_examples(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert spark.read.parquet(str(tmp_path / "work")).select("file", "start").distinct().count() > 20
    assert [r.text for r in sorted(rows, key=lambda r: r.row_no)] == [t for name in sorted(texts) for t in texts[name]]
    assert sorted(r.row_no for r in rows) == list(range(2400))


def test_a_refresh_lists_what_changed(spark, tmp_path):
    """The posts are made up for the test."""
    columns = "post_id long, title string, question string, answers array<string>, answers_scores array<long>"
    post = lambda i, answer="a", score=20: (i, f"t{i}", "q", [answer], [score])
    older = spark.createDataFrame([post(1), post(2), post(3), post(4)], columns)
    newer = spark.createDataFrame([post(1), post(2, "b"), post(3, score=99), post(4, score=1), post(5), post(5)], columns)
    folder = str(tmp_path / "corpus")
    assert {r.change for r in refresh_corpus(older, folder).collect()} == {"added"}
    found = {r.post_id: (r.change, r.text) for r in refresh_corpus(newer, folder).collect()}
    text = "<s>[INST] t{}\n\nq [/INST] {} </s>"
    assert found == {2: ("changed", text.format(2, "b")), 4: ("removed", None), 5: ("added", text.format(5, "a"))}
    assert refresh_corpus(newer, folder).count() == 0 and corpus_versions(spark, folder) == [0, 1, 2]
