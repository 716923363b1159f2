"""Small hand-worked cases with expected values written out. All rows are made up for the tests."""

import os

import pyarrow.parquet as pq
import pytest
import tiktoken

from sftforge.operators import chat, curate, examples, tokens
from sftforge.plans import jobs, streams
from sftforge.plans.corpus import prepare_corpus
from tests.oracle import rows_of_spark

POSTS = "post_id long, title string, question string, answers array<string>, answers_scores array<long>, tags array<string>"


def test_best_answer(spark):
    posts = spark.createDataFrame(
        [
            (1, "t", "q", ["low", "high"], [3, 12], None),
            (2, "t", "q", ["a", "b"], [12, 12], None),
            (3, "t", None, ["a", "b", "c"], [5, None], None),
            (4, "t", "q", ["a"], None, None),
            (5, "t", "q", [], [], None),
            (6, "t", "q", [None, "x"], [20, 11], None),
        ],
        POSTS,
    )
    got = {r.post_id: (r.best_answer, r.best_score) for r in curate.best_answer(posts).collect()}
    assert got == {1: ("high", 12), 2: ("b", 12), 3: ("a", 5), 4: (None, None), 5: (None, None), 6: (None, 20)}
    assert sorted(r.post_id for r in curate.clean_posts(posts).collect()) == [1, 2]
    assert [r.n_remaining for r in curate.curation_funnel(posts).collect()] == [6, 5, 3, 3, 2]


@pytest.mark.parametrize(
    "body,error",
    [
        ('{"model":"m","messages":[{"role":"user","content":"hi"}]}', None),
        ('{"model":"m","messages":[{"role":"user","content":"hi"}]} trailing', "body is not valid JSON"),
        ('{"model":"m","messages":[{"role":"user","content":"hi"}]},{}', "body is not valid JSON"),
        ('{"model":"m","messages":[{"role":"user","content":"hi"}]}],[', "body is not valid JSON"),
        ('{"model":"a","model":"b","messages":[{"role":"user","content":"hi"}]}', None),
        ('{"model":"m","messages":[{"role":"user","content":"hi"}],"max_tokens":3000000000}', "max_tokens is out of range"),
        ("[1]", "body is not a JSON object"),
        ("", "empty body"),
    ],
)
def test_request_validation(spark, body, error):
    row = chat.parse_requests(spark.createDataFrame([(body,)], "body string")).first()
    assert row.error == error and row.valid == (error is None)
    assert row.model == (None if error else "b" if '"b"' in body else "m")


def test_detokenize_returns_the_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    vocab = tokens.read_vocabulary(spark, path, special_ids=(50, 51))
    ranks = {bytes.fromhex(p): i for i, p in enumerate(vocab.first().pieces)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encode = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    text, quoted = "Größe 東京 café, it's 42 naïve 🙂", 'Wow! He said "stop" now'
    emoji = encode("🙂")
    rows = [
        (1, 0, 0, encode(text)), (2, 0, 2, encode("Question: why")), (3, 0, 0, []), (4, 0, 0, None), (5, 0, 0, [999_999]),
        (6, 0, 0, encode(quoted)), (7, 0, 9, [1, 2]), (8, 0, 1, [50, *encode("a b"), 51, 51]), (9, 0, 0, emoji[:-1]), (10, 1, 0, [5]),
    ]
    frame = spark.createDataFrame(rows, "id long, tokenizer_id long, prompt_len int, token_ids array<int>")
    got = {r.id: r.text for r in tokens.detokenize(frame, vocab, "id", group_rows=2).collect()}
    assert got == {1: text, 2: " why", 3: "", 4: None, 5: "\ufffd", 6: quoted, 7: "", 8: "a b", 9: "\ufffd", 10: None}


def test_replies_are_decoded_with_their_own_vocabulary(spark, sf0001):
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).collect()
    known = {t.tokenizer_id: ([bytes.fromhex(p) for p in t.pieces], set(t.special_ids)) for t in read("tokenizers")}
    want = {}
    for r in read("reply_ids"):
        pieces, special = known[r.tokenizer_id]
        ids = None if r.token_ids is None else [i for i in r.token_ids[r.prompt_len:] if i not in special]
        want[r.reply_id] = (None, None) if ids is None else (b"".join(pieces[i] for i in ids).decode(errors="replace"), len(ids))
    assert {r.reply_id: (r.text, r.n_tokens) for r in jobs.detokenize_replies(spark, sf0001).collect()} == want


def test_exported_blocks_follow_the_steps(spark, data_dir, tmp_path):
    """Files read by name, each from top to bottom, give every block step by step."""
    steps = jobs.export_training_run(spark, os.path.join(data_dir, "sf0.01"), str(tmp_path)).orderBy("step").collect()
    found = []
    for epoch in ("epoch=0", "epoch=1"):
        for file in sorted((tmp_path / "blocks" / epoch).glob("*.parquet")):
            found += pq.ParquetFile(file).read().to_pylist()
    assert [r["rank"] for r in found] == [*range(len(found) // 2)] * 2
    assert [r["step"] for r in found] == sorted(r["step"] for r in found)
    assert steps[-1].tokens_seen == sum(len(r["input_ids"]) for r in found) and steps[0].learning_rate == 0
    assert [s.step for s in steps] == [*range(1, found[-1]["step"] + 2)]


def test_learning_rate_over_a_long_run(spark):
    blocks = spark.range(1100).selectExpr("id AS step", "int(id >= 550) AS epoch", "5 AS n_tokens")
    steps = {r.step: r for r in tokens.trainer_steps(blocks).collect()}
    assert [steps[k].learning_rate for k in (1, 51, 101, 601)] == [0, pytest.approx(1e-4), pytest.approx(2e-4), pytest.approx(1e-4)]
    assert steps[1100].tokens_seen == 5500 and [k for k, r in steps.items() if r.saves] and {k for k, r in steps.items() if r.saves} == {500, 1000}


def test_training_prompt_and_head(spark):
    rows = [
        ("test", "p0", 1, "<s>[INST] a\n\nb [/INST] c [/INST] d </s>"),
        ("test", "p0", 0, "no markers"),
        ("test", "p1", 0, "x [INST] q [/INST] a"),
        ("test", "p0", 2, None),
    ]
    stored = spark.createDataFrame(rows, "split string, part_file string, line_no long, text string")
    head = examples.eval_head(stored, 1)
    assert [(r.row_no, r.prompt.split("### Question:\n")[1]) for r in head.collect()] == [(0, "a\n\nb\n\n### Answer:\nc [/INST] d")]
    assert "WindowGroupLimit" in head._jdf.queryExecution().executedPlan().toString()


def test_streams_read_tables_that_are_folders(spark, tmp_path, sf0001):
    table = pq.read_table(os.path.join(sf0001, "chat_requests.parquet"))
    folder = tmp_path / "tables" / "chat_requests.parquet"
    folder.mkdir(parents=True)
    for i in range(3):
        pq.write_table(table.take(list(range(i, table.num_rows, 3))), folder / f"part-{i}.parquet")
    got = streams.stream_request_quarantine(spark, str(tmp_path / "tables"), str(tmp_path / "out"), files_per_trigger=1)
    want = chat.quarantine(spark.read.parquet(str(folder)))
    assert got.count() > 0 and rows_of_spark(got) == rows_of_spark(want)


def test_tag_type_comes_from_the_schema(spark, tmp_path):
    row = ("T", "Q", ["A"], [20])
    columns = "post_id long, title string, question string, answers array<string>, answers_scores array<int>"
    bare = spark.createDataFrame([(1, *row), (2, *row)], columns)
    arrays = spark.createDataFrame([(1, *row, ["x", "y"]), (2, *row, ["z", "x"]), (3, *row, ["z"])], columns + ", tags array<string>")
    strings = spark.createDataFrame([(1, *row, "<x><y>"), (2, *row, "<z><x>"), (3, *row, "<z>"), (4, *row, "<x>")], columns + ", tags string")

    def found(posts):
        prepared = prepare_corpus(posts, str(tmp_path / "out"), tag_threshold=2)
        return sorted((r.post_id, r.scope, r.n_tags) for r in spark.read.parquet(prepared.sample_dir).collect())

    assert found(bare) == [(1, "all", None), (2, "all", None)]
    assert found(arrays.filter("post_id < 3")) == [(1, "tag_x", 2), (2, "tag_x", 2)]
    assert found(strings) == [(1, "tag_x", 2), (2, "tag_x", 2), (4, "tag_x", 1)]
