"""Streaming jobs: the result does not depend on batching, and restarts neither lose nor repeat rows."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sftforge.operators import chat
from sftforge.plans import streams
from sftforge.streaming import incremental
from tests.oracle import rows_of_spark
from tests.tables import write_parts


def _shuffled_parts(n_rows, n_parts, seed):
    idx = list(range(n_rows))
    random.Random(seed).shuffle(idx)
    return [idx[i::n_parts] for i in range(n_parts)]


@pytest.fixture(scope="module")
def pieces_table(sf0001):
    return pq.read_table(os.path.join(sf0001, "generation_pieces.parquet"))


def test_assembly_ignores_batching_and_survives_restart(spark, tmp_path, pieces_table):
    want = rows_of_spark(chat.assemble_pieces(spark.createDataFrame(pieces_table.to_pandas())))
    src = str(tmp_path / "src")
    parts = _shuffled_parts(pieces_table.num_rows, 5, seed=3)
    write_parts(src, "generation_pieces", pieces_table, parts[:2])
    out = str(tmp_path / "out")
    first = streams.stream_assemble_completions(spark, src, out=out)
    assert first.count() > 0
    # More files arrive; the restarted query resumes from its checkpoint.
    for i, idx in enumerate(parts[2:], start=2):
        pq.write_table(pieces_table.take(idx), os.path.join(src, f"generation_pieces-{i:03d}.parquet"))
    got = streams.stream_assemble_completions(spark, src, out=out)
    assert rows_of_spark(got) == want
    # A third start with nothing new changes nothing.
    assert rows_of_spark(streams.stream_assemble_completions(spark, src, out=out)) == want


def test_requests_answered_once_across_batches(spark, tmp_path, sf0001):
    table = pq.read_table(os.path.join(sf0001, "chat_requests.parquet"))
    src = str(tmp_path / "src")
    n = table.num_rows
    # Every request is delivered again in a later file.
    write_parts(src, "chat_requests", table, [list(range(n)), list(range(0, n, 3)), list(range(1, n, 2))])
    pq.write_table(pq.read_table(os.path.join(sf0001, "generation_pieces.parquet")), os.path.join(src, "generation_pieces.parquet"))
    base_requests = spark.read.parquet(os.path.join(sf0001, "chat_requests.parquet"))

    prompts = streams.stream_chat_prompts(spark, src, out=str(tmp_path / "prompts"))
    served = chat.served_requests(base_requests)
    assert rows_of_spark(prompts) == rows_of_spark(
        served.select("request_id", "prompt", "stream", "max_tokens", "temperature", "top_p")
    )
    quarantined = streams.stream_request_quarantine(spark, src, out=str(tmp_path / "quarantine"))
    assert rows_of_spark(quarantined) == rows_of_spark(chat.quarantine(base_requests))

    objects = streams.stream_chat_completions(spark, src, "srv", out=str(tmp_path / "objects"))
    pieces = spark.read.parquet(os.path.join(sf0001, "generation_pieces.parquet"))
    records = chat.completion_records(served, chat.assemble_pieces(pieces), "srv")
    chunks = chat.completion_chunks(served, pieces, "srv")
    want = records.select(
        "request_id", F.lit(0).alias("chunk_no"), "id", "object", "created", "content", "finish_reason"
    ).unionByName(chunks.select(*streams.OBJECT_COLUMNS))
    assert rows_of_spark(objects) == rows_of_spark(want)


def test_late_pieces_complete_the_reply(spark, tmp_path, sf0001, pieces_table):
    requests = pq.read_table(os.path.join(sf0001, "chat_requests.parquet"))
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    parts = _shuffled_parts(pieces_table.num_rows, 2, seed=9)
    write_parts(src, "chat_requests", requests, [list(range(0, requests.num_rows, 2))])
    write_parts(src, "generation_pieces", pieces_table, parts[:1])
    streams.stream_chat_completions(spark, src, out=out)
    # The other half of the requests and of all pieces comes after a restart.
    pq.write_table(requests.take(list(range(1, requests.num_rows, 2))), os.path.join(src, "chat_requests-later.parquet"))
    pq.write_table(pieces_table.take(parts[1]), os.path.join(src, "generation_pieces-later.parquet"))
    got = rows_of_spark(streams.stream_chat_completions(spark, src, out=out))
    assert got == rows_of_spark(streams.stream_chat_completions(spark, sf0001, out=str(tmp_path / "at-once")))
    assert len(got) > 0


def test_a_batch_reads_only_the_folders_of_its_keys(spark, tmp_path):
    rows = pa.table({"request_id": pa.array(range(40), pa.int64()), "seq": pa.array([0] * 40, pa.int32()), "piece": ["x"] * 40})
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_parts(src, "pieces", rows, [list(range(40)), [7]])
    filters = []
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def compute(landed):
        plan = landed._jdf.queryExecution().executedPlan().toString()
        filters.append(" ".join(re.findall(r"PartitionFilters: \[.*?\], PushedFilters", plan)))
        return landed

    stream = incremental.read_stream(spark, f"{src}/*.parquet", incremental.GENERATION_PIECES_SCHEMA, 1)
    incremental.run_until_caught_up(incremental.keyed_refresh(stream, ["request_id"], compute, out))
    assert incremental.current_result(spark, out, ["request_id"]).groupBy("request_id").count().filter("count > 1").collect() == [(7, 2)]
    # The second batch has one key, so it reads one folder of each batch.
    assert "key_bucket" in filters[0] and re.search(r"key_bucket#\d+ = \d+|key_bucket#\d+ IN \(\d+\)", filters[1])
