"""Structured Streaming building blocks shared by the continuous jobs.

Every stream reads its table with a fixed schema and records progress in a
checkpoint folder, so a restarted query resumes after the last committed
micro-batch.  Micro-batch sinks write into ``batch_id=<n>`` folders with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.

:func:`keyed_refresh` keeps a per-key result current: each batch lands its
rows, and only the keys the batch touched are recomputed from everything
landed so far.  The latest computation of each key is the current answer,
so the result does not depend on how the input was cut into batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fixed schemas of the streamed tables.
CHAT_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("client_id", LongType(), False),
        StructField("sent_at", TimestampType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("body", StringType(), True),
    ]
)

GENERATION_PIECES_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("seq", IntegerType(), False),
        StructField("piece", StringType(), False),
    ]
)

CHECKPOINT_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("run_id", StringType(), False),
        StructField("entry_name", StringType(), False),
        StructField("modified_at", TimestampType(), False),
        StructField("state_json", StringType(), True),
    ]
)

BATCH_COLUMN = "batch_id"
BUCKET_COLUMN = "key_bucket"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over ``path``, which may be a pattern of files and folders.

    The schema is fixed, so no file is sampled to infer it. Each micro-batch
    takes all new files, or at most ``files_per_trigger``.
    """
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def overwrite_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<n>``, replacing a replayed batch."""
    df.write.mode("overwrite").format(fmt).save(os.path.join(folder, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """All committed micro-batch outputs below ``folder``, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())]))
    return reader.parquet(folder)


def keyed_refresh(
    stream: DataFrame,
    keys: list[str],
    compute: Callable[[DataFrame], DataFrame],
    out: str,
    trigger_available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Keep ``compute`` of the rows landed so far current for every key, incrementally.

    Per micro-batch: the batch's rows are landed under ``out/landed``, in
    folders by a hash of the key; the keys it touched are recorded under ``out/touched``;
    ``compute`` runs over the landed rows of those keys only, from the folders that can hold them, and its
    rows go to ``out/result``, tagged with the batch.  :func:`current_result` reads the latest rows of
    each key.  Progress is kept in ``out/checkpoint``.
    """
    landed_dir = os.path.join(out, "landed")
    touched_dir = os.path.join(out, "touched")
    result_dir = os.path.join(out, "result")
    stored = StructType([*stream.schema.fields, StructField(BUCKET_COLUMN, IntegerType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
        here = os.path.join(landed_dir, f"{BATCH_COLUMN}={batch_id}")
        rows.hint("rebalance", BUCKET_COLUMN).write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(here)
        touched = spark.read.schema(stored).parquet(here).select(*keys, BUCKET_COLUMN).distinct()
        overwrite_batch(touched, touched_dir, batch_id)
        touched = spark.read.schema(touched.schema).parquet(os.path.join(touched_dir, f"{BATCH_COLUMN}={batch_id}"))
        where = [r[0] for r in touched.select(BUCKET_COLUMN).distinct().collect()]
        landed = read_batches(spark, landed_dir, stored).filter((F.col(BATCH_COLUMN) <= F.lit(batch_id)) & F.col(BUCKET_COLUMN).isin(where))
        rows = compute(landed.drop(BATCH_COLUMN, BUCKET_COLUMN).join(touched.drop(BUCKET_COLUMN), keys, "left_semi"))
        overwrite_batch(rows, result_dir, batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", os.path.join(out, "checkpoint")
    )
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_result(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The rows of each key's latest refresh (none if that refresh gave none)."""
    touched = spark.read.parquet(os.path.join(out, "touched"))
    latest = touched.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    result_dir = os.path.join(out, "result")
    result = spark.read.parquet(result_dir)
    return result.join(latest, keys + [BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)
