"""Chat request validation, prompts, settings and completion objects.

The request bodies below are made up for the tests; the odd ones are
deliberately broken.
"""

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sftforge.operators import chat
from tests.oracle import assert_matches, duck
from tests.tables import write_tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 999_999, tzinfo=UTC)


def _msg(role, content):
    return {"role": role, "content": content}


BODIES = {
    1: json.dumps({"model": "m", "messages": [_msg("system", "Be brief."), _msg("user", "Hi"), _msg("assistant", "Hello"), _msg("user", "Bye")]}),
    2: json.dumps({"messages": [_msg("user", "café")], "model": "m", "stream": None, "max_tokens": 0, "temperature": 0, "top_p": 0}),
    3: json.dumps({"model": "m", "messages": [_msg("user", "q"), _msg("tool", "result")], "stream": False, "max_tokens": 64, "temperature": -1.5}),
    4: None,
    5: "",
    6: '{"model": "m", "messages": [{"role": "user", "con',
    7: "[1, 2]",
    8: json.dumps({"messages": [_msg("user", "q")]}),
    9: json.dumps({"model": 7, "messages": [_msg("user", "q")]}),
    10: json.dumps({"model": "m", "messages": "hello"}),
    11: json.dumps({"model": "m", "messages": []}),
    12: json.dumps({"model": "m", "messages": [{"content": "no role"}]}),
    13: json.dumps({"model": "m", "messages": [{"role": "user", "content": None}]}),
    14: json.dumps({"model": "m", "messages": [_msg("user", "q")], "top_p": "0.9"}),
    15: json.dumps({"model": "m", "messages": [_msg("user", "q")], "max_tokens": 1.5}),
    16: json.dumps({"model": "m", "messages": [_msg("User", "shout"), _msg("user", "")], "extra": {"k": 1}}),
    17: json.dumps({"model": "m", "messages": [_msg("user", "こんにちは")], "stream": True}, ensure_ascii=False),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ids = list(BODIES) + [1, 3]  # two redelivered requests
    n = len(ids)
    requests = pa.table(
        {
            "request_id": pa.array(ids, pa.int64()),
            "client_id": pa.array([900001] * n, pa.int64()),
            "sent_at": pa.array([T0] * n, pa.timestamp("us", tz="UTC")),
            "received_at": pa.array([T0 + dt.timedelta(seconds=i) for i in ids], pa.timestamp("us", tz="UTC")),
            "body": pa.array([BODIES[i] for i in ids], pa.string()),
        }
    )
    pieces = pa.table(
        {
            "request_id": pa.array([1, 1, 1, 1, 3, 3, 17, 17, 17], pa.int64()),
            "seq": pa.array([2, 0, 3, 1, 1, 0, 0, 1, 2], pa.int32()),
            "piece": pa.array(["c", "a", "", "b", "\n", "x", "", "é", " y"], pa.string()),
        }
    )
    return write_tables(str(tmp_path_factory.mktemp("chat")), {"chat_requests": requests, "generation_pieces": pieces})


@pytest.fixture(scope="module")
def requests(spark, folder):
    return spark.read.parquet(f"{folder}/chat_requests.parquet")


@pytest.fixture(scope="module")
def pieces(spark, folder):
    return spark.read.parquet(f"{folder}/generation_pieces.parquet")


def test_validity_and_first_error(requests):
    rows = {r.request_id: r for r in chat.parsed_requests(requests).collect()}
    assert len(rows) == len(BODIES)
    valid = {k for k, r in rows.items() if r.valid}
    assert valid == {1, 2, 3, 16, 17}
    assert all(r.error is None for k, r in rows.items() if k in valid)
    assert all(r.error for k, r in rows.items() if k not in valid)
    assert rows[4].error == "empty body" and rows[5].error == "empty body"
    assert rows[6].error == "body is not valid JSON"
    assert rows[7].error == "body is not a JSON object"
    assert rows[8].error == "missing model"
    assert rows[9].model is None and rows[9].messages is None


def test_stream_flag_and_settings(requests):
    rows = {r.request_id: r for r in chat.parsed_requests(requests).collect()}
    assert rows[1].stream is True  # absent
    assert rows[2].stream is False  # explicit null
    assert rows[3].stream is False
    assert rows[2].messages[0].content == "café"
    resolved = {r.request_id: r for r in chat.resolved_params(chat.parsed_requests(requests).filter("valid")).collect()}
    assert (resolved[2].max_tokens, resolved[2].temperature, resolved[2].top_p) == (512, 0.7, 0.9)
    assert (resolved[3].max_tokens, resolved[3].temperature, resolved[3].top_p) == (64, -1.5, 0.9)


def test_prompt_rules(requests):
    df = chat.parsed_requests(requests).filter("valid").select(
        "request_id", chat.label_messages("messages").alias("labelled"), chat.chat_prompt("messages").alias("prompt")
    )
    rows = {r.request_id: r for r in df.collect()}
    assert rows[1].prompt == (
        "### Instruction:\n[System]: Be brief.\n[User]: Hi\n[Assistant]: Hello\n\nBye\n\n### Response:\n"
    )
    # The final role is unknown: the last recognised message is lost from the context.
    assert rows[3].labelled == ["[User]: q"]
    assert rows[3].prompt == "### Instruction:\nresult\n\n### Response:\n"
    # 'User' is not a recognised role; an empty final content stays empty.
    assert rows[16].labelled == ["[User]: "]
    assert rows[16].prompt == "### Instruction:\n\n\n### Response:\n"


def test_parse_matches_sql(spark, folder, requests):
    con = duck(folder)
    assert_matches(chat.parsed_requests(requests), con, chat.PARSE_CHAT_REQUESTS_SQL)
    assert_matches(chat.quarantine(requests), con, chat.CHAT_REQUEST_QUARANTINE_SQL)


@pytest.mark.parametrize("bucket", [1, 2, 4096])
def test_assemble_equals_brute_force(pieces, bucket):
    got = {r.request_id: (r.content, r.n_pieces, r.n_nonempty) for r in chat.assemble_pieces(pieces, bucket).collect()}
    rows = sorted(pieces.collect(), key=lambda r: (r.request_id, r.seq))
    want = {}
    for r in rows:
        c, n, ne = want.get(r.request_id, ("", 0, 0))
        want[r.request_id] = (c + r.piece, n + 1, ne + (r.piece != ""))
    assert got == want


@pytest.mark.parametrize("bucket", [1, 2, 4096])
def test_chunk_numbering_equals_brute_force(pieces, bucket):
    got = sorted((r.request_id, r.chunk_no, r.piece) for r in chat.numbered_nonempty_pieces(pieces, bucket).collect())
    want = []
    for rid in sorted({r.request_id for r in pieces.collect()}):
        mine = sorted((r.seq, r.piece) for r in pieces.collect() if r.request_id == rid and r.piece != "")
        want += [(rid, i, p) for i, (_, p) in enumerate(mine)]
    assert got == sorted(want)


def test_records_and_chunks(requests, pieces):
    served = chat.served_requests(requests)
    records = {r.request_id: r for r in chat.completion_records(served, chat.assemble_pieces(pieces), "srv").collect()}
    assert set(records) == {2, 3}
    assert records[3].content == "x\n" and records[2].content == ""
    assert records[3].id == "chatcmpl-3" and records[3].created == int(T0.timestamp()) + 3
    chunks = chat.completion_chunks(served, pieces, "srv")
    by_req = {}
    for r in chunks.collect():
        by_req.setdefault(r.request_id, []).append(r)
    assert [c.content for c in sorted(by_req[1], key=lambda c: c.chunk_no)] == ["a", "b", "c", None]
    assert [c.content for c in sorted(by_req[17], key=lambda c: c.chunk_no)] == ["é", " y", None]
    assert [c.chunk_no for c in by_req[16]] == [0] and by_req[16][0].finish_reason == "stop"
    stop = json.loads(chat.chunk_json(chunks).filter((F.col("request_id") == 1) & (F.col("chunk_no") == 3)).first().value)
    assert stop["choices"] == [{"index": 0, "delta": {}, "finish_reason": "stop"}]
    first = json.loads(chat.chunk_json(chunks).filter((F.col("request_id") == 1) & (F.col("chunk_no") == 0)).first().value)
    assert first["choices"][0]["delta"] == {"content": "a"} and first["choices"][0]["finish_reason"] is None
    record = json.loads(chat.record_json(chat.completion_records(served, chat.assemble_pieces(pieces), "srv")).filter("request_id = 3").first().value)
    assert record["choices"][0]["message"] == {"role": "assistant", "content": "x\n"}
    assert record["usage"] == {"prompt_tokens": -1, "completion_tokens": -1, "total_tokens": -1}


def test_turns_to_prompts(spark):
    rows = [
        (1, 0, "system", "S"), (1, 1, "user", "U"), (1, 1, "user", "U"), (1, 2, "assistant", "A"),
        (2, 0, "user", "a"), (2, 0, "user", "b"),
        (3, 0, "user", None),
        (4, 1, "tool", "T"), (4, 0, "user", "q"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    df = chat.turns_to_messages(turns).select("conv_id", "n_turns", chat.chat_prompt("messages").alias("prompt"))
    got = {r.conv_id: (r.n_turns, r.prompt) for r in df.collect()}
    assert got == {
        1: (3, "### Instruction:\n[System]: S\n[User]: U\n\nA\n\n### Response:\n"),
        4: (2, "### Instruction:\nT\n\n### Response:\n"),
    }


def test_reply_tokens_do_not_depend_on_the_cuts(spark):
    # Made-up replies; buckets of two pieces cut words, and an empty bucket lies between.
    cuts = {1: ["he", "llo", "", "", " wor", "ld", "!", "\n"], 2: ["hello world!\n"], 3: [" ", "a", " ", "b"], 4: ["", ""], 5: [" "]}
    rows = [(r, i, p) for r, parts in cuts.items() for i, p in enumerate(parts)]
    got = chat.reply_tokens(spark.createDataFrame(rows, "request_id long, seq int, piece string"), bucket=2)
    assert {r.request_id: r.completion_tokens for r in got.collect()} == {1: 2, 2: 2, 3: 2, 5: 0}


def test_threads_of_resent_histories(spark):
    """Made-up histories; brute force over all pairs."""
    a, b, c, n = _msg("user", "Hi there"), _msg("assistant", "Hello"), _msg("user", "Bye\nnow  then"), _msg("tool", None)
    histories = [[a], [a, b], [a], [a, b, c], [c, b], [a, b, c, n, a], [a, b, c, n], [], None, [_msg("user", "Hi"), a], [_msg("userHi", " there")], [b] * 40, [b] * 7]
    rows = [(i % 2, i, h) for i, h in enumerate(histories)]
    frame = spark.createDataFrame(rows, f"client int, id long, messages {chat.MESSAGE_TYPE}")
    tokens = lambda h: sum(len((m["content"] or "").split()) for m in h or [])

    def parent(own):
        older = [(-len(h), client, i) for client, i, h in rows if h and own and len(h) < len(own) and own[: len(h)] == h]
        return min(older)[1:] if older else (None, None)

    found = {r.id: r for r in chat.link_threads(frame, ["client", "id"]).collect()}
    assert len(found) == len(rows)
    for client, i, h in rows:
        r, p = found[i], parent(h)
        assert (r.client, r.n_messages, r.prompt_tokens, r.parent_client, r.parent_id) == (client, len(h or []), tokens(h), *p)
        assert r.known_tokens == (tokens(histories[p[1]]) if p[1] is not None else 0)
    assert chat.link_threads(frame.limit(0), ["client", "id"]).count() == 0
