"""Continuous jobs: the chat endpoint and the loss curves as Structured Streaming queries.

Each function starts its stream over ``<base>/<table>.parquet`` with a fixed
schema, runs it with ``trigger(availableNow=True)`` until everything present
has been processed, and returns the sink's current content as a batch
DataFrame.  Pass ``out`` to resume an earlier run: its checkpoint folder
records which input files were committed, so a restart neither repeats nor
loses rows.  Without ``out`` a fresh folder below the shared checkpoint
folder is used.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftforge.operators import chat
from sftforge.operators import checkpoints as ckpt
from sftforge.session import run_dir
from sftforge.streaming import incremental as inc


def _table(base: str, name: str) -> str:
    """All files and folders of a table: ``<name>.parquet`` and later ``<name>*.parquet``."""
    return f"{base.rstrip('/')}/{name}*.parquet"


def _table_stream(spark: SparkSession, base: str, name: str, schema, files_per_trigger: int | None) -> DataFrame:
    return inc.read_stream(spark, _table(base, name), schema, files_per_trigger)


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or run_dir(spark, name)


def _requests_stream(spark: SparkSession, base: str, files_per_trigger: int | None) -> DataFrame:
    """Arriving requests, each request id once across all batches, parsed.

    ``dropDuplicates`` keeps the seen ids in checkpointed state with no
    watermark, so a redelivery is dropped however late it comes.
    """
    stream = _table_stream(spark, base, "chat_requests", inc.CHAT_REQUESTS_SCHEMA, files_per_trigger)
    return chat.parse_requests(stream.dropDuplicates(["request_id"]))


def _append_parquet(df: DataFrame, out: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", os.path.join(out, "sink"))
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    inc.run_until_caught_up(query)


def stream_request_quarantine(
    spark: SparkSession, base: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving requests that fail validation, appended to their own Parquet sink."""
    out = _out(spark, "stream_request_quarantine", out)
    bad = _requests_stream(spark, base, files_per_trigger).filter(~F.col("valid")).select(
        "request_id", "client_id", "received_at", "body", F.col("error").alias("reason")
    )
    _append_parquet(bad, out)
    return spark.read.parquet(os.path.join(out, "sink"))


def stream_chat_prompts(
    spark: SparkSession, base: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Serving prompts and resolved settings of arriving valid requests."""
    out = _out(spark, "stream_chat_prompts", out)
    good = _requests_stream(spark, base, files_per_trigger).filter(F.col("valid"))
    prompts = chat.resolved_params(
        good.select(
            "request_id", chat.chat_prompt("messages").alias("prompt"), "stream", "max_tokens", "temperature", "top_p"
        )
    )
    _append_parquet(prompts, out)
    return spark.read.parquet(os.path.join(out, "sink"))


OBJECT_COLUMNS = ["request_id", "chunk_no", "id", "object", "created", "content", "finish_reason"]


def answer_requests(rows: DataFrame, model_name: str = chat.DEFAULT_MODEL_NAME) -> DataFrame:
    """Completion objects, with their JSON text, from rows that hold a ``request`` or one ``piece`` of its reply.

    A request delivered twice is answered once. Pieces of requests that are unknown or invalid give nothing.
    """
    requests = rows.filter(F.col("request").isNotNull()).select("request_id", "request.*").dropDuplicates(["request_id"])
    served = chat.parse_requests(requests).filter(F.col("valid")).select("request_id", "received_at", "stream")
    pieces = rows.filter(F.col("piece").isNotNull()).select("request_id", "piece.*").join(served.select("request_id"), "request_id", "left_semi")
    records = chat.record_json(chat.completion_records(served, chat.assemble_pieces(pieces), model_name).withColumn("chunk_no", F.lit(0)))
    chunks = chat.chunk_json(chat.completion_chunks(served, pieces, model_name))
    return records.select(*OBJECT_COLUMNS, F.col("value").alias("json")).unionByName(chunks.select(*OBJECT_COLUMNS, F.col("value").alias("json")))


def stream_chat_completions(
    spark: SparkSession,
    base: str,
    model_name: str = chat.DEFAULT_MODEL_NAME,
    out: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer arriving requests: one record, or a chunk sequence for streaming requests.

    Requests and pieces are one stream, keyed by request. Whichever arrives later, in whatever batch or run,
    brings the request's objects up to date. Invalid requests go to a sink of their own, ``quarantine/``.
    """
    out = _out(spark, "stream_chat_completions", out)
    stream_request_quarantine(spark, base, os.path.join(out, "quarantine"), files_per_trigger)
    request, piece = F.struct("client_id", "sent_at", "received_at", "body"), F.struct("seq", "piece")
    requests = _table_stream(spark, base, "chat_requests", inc.CHAT_REQUESTS_SCHEMA, files_per_trigger).select("request_id", request.alias("request"))
    pieces = _table_stream(spark, base, "generation_pieces", inc.GENERATION_PIECES_SCHEMA, files_per_trigger).select("request_id", piece.alias("piece"))
    query = inc.keyed_refresh(requests.unionByName(pieces, allowMissingColumns=True), ["request_id"], partial(answer_requests, model_name=model_name), out)
    inc.run_until_caught_up(query)
    return inc.current_result(spark, out, ["request_id"]).select(*OBJECT_COLUMNS)


def stream_assemble_completions(
    spark: SparkSession, base: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Each request's reply, kept current as its pieces arrive in any order."""
    out = _out(spark, "stream_assemble_completions", out)
    stream = _table_stream(spark, base, "generation_pieces", inc.GENERATION_PIECES_SCHEMA, files_per_trigger)
    query = inc.keyed_refresh(stream, ["request_id"], chat.assemble_pieces, out)
    inc.run_until_caught_up(query)
    return inc.current_result(spark, out, ["request_id"])


def stream_training_loss_curves(
    spark: SparkSession, base: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Every run's loss curve from its latest checkpoint, kept current as folders arrive.

    A batch that brings a run's newer checkpoint recomputes that run, so its
    rows are replaced; an unreadable latest state leaves the run empty.
    """
    out = _out(spark, "stream_training_loss_curves", out)
    stream = _table_stream(spark, base, "checkpoint_files", inc.CHECKPOINT_FILES_SCHEMA, files_per_trigger)
    query = inc.keyed_refresh(stream, ["run_id"], ckpt.loss_curve, out)
    inc.run_until_caught_up(query)
    return inc.current_result(spark, out, ["run_id"])
