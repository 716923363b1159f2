"""Token-level operators: word tokens, padding and masks, packing, batches.

The word tokenizer (runs of characters other than space and newline, each
hashed to an id) is a pure column expression, so it stays in the JVM.
Packing is sequential within a shard, so it is expressed per shard: a
running sum of example lengths gives each example its offset, each
example is cut into the pieces that fall in each block, and the blocks are
reassembled by a grouped, ordered concatenation.  No token becomes its own
row, and no shard is sorted in one task beyond its own examples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sftforge.functions.hashing import END_ID, PAD_ID, TWO_POW_52, hex_prefix_value, word_token_ids
from sftforge.operators.sampling import bucketed_prefix_sum, bucketed_rank
from sftforge.session import cut_lineage

DEFAULT_MAX_LENGTH = 1024
DEFAULT_BLOCK_LEN = 512
IGNORE_LABEL = -100


def tokenize_words(df: DataFrame, text: str = "prompt", max_length: int | None = DEFAULT_MAX_LENGTH) -> DataFrame:
    """Add ``input_ids`` (word-token ids, first ``max_length`` kept) and ``n_ids``."""
    ids = word_token_ids(text)
    if max_length is not None:
        ids = F.slice(ids, 1, max_length)
    return df.withColumn("input_ids", ids).withColumn("n_ids", F.size("input_ids"))


def pad_and_mask(df: DataFrame, batch_keys: list[str], pad_id: int = PAD_ID) -> DataFrame:
    """Pad ``input_ids`` on the right to the batch's longest row.

    Adds ``attention_mask`` (1 real, 0 pad) and ``labels`` (the padded ids
    with every pad id replaced by -100).  The batch maximum is a window
    over the batch keys, so rows of one batch meet only with each other.
    """
    longest = F.max(F.size("input_ids")).over(Window.partitionBy(*batch_keys))
    pad_n = longest - F.size("input_ids")
    padded = F.concat(F.col("input_ids"), F.array_repeat(F.lit(pad_id), pad_n))
    mask = F.concat(
        F.array_repeat(F.lit(1), F.size("input_ids")), F.array_repeat(F.lit(0), pad_n)
    )
    return (
        df.withColumn("_padded", padded)
        .withColumn("attention_mask", mask)
        .withColumn(
            "labels",
            F.transform("_padded", lambda x: F.when(x == F.lit(pad_id), F.lit(IGNORE_LABEL)).otherwise(x)),
        )
        .withColumn("input_ids", F.col("_padded"))
        .drop("_padded")
    )


def count_label_tokens(df: DataFrame, batch_keys: list[str]) -> DataFrame:
    """Rows and non-ignored label tokens per batch."""
    return df.groupBy(*batch_keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.size(F.filter("labels", lambda x: x != F.lit(IGNORE_LABEL)))).cast("long").alias("n_tokens"),
    )


def pack_blocks(
    df: DataFrame,
    shard: str,
    order: str,
    ids: str = "input_ids",
    max_len: int = DEFAULT_BLOCK_LEN,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack examples into blocks of ``max_len`` ids per shard.

    Within a shard, examples in ``order`` (numeric) each contribute their
    ids plus the end id; the concatenation is cut every ``max_len`` ids.
    Each example's start position is a bucketed prefix sum of lengths, so
    no task orders a whole shard.  Returns
    ``<shard>, block_no, n_tokens, input_ids``; only a shard's last block
    may be short.
    """
    seq = df.select(
        F.col(shard).alias("_shard"),
        F.col(order).alias("_order"),
        F.concat(F.coalesce(F.col(ids), F.array().cast("array<int>")), F.array(F.lit(end_id))).alias("_ids"),
    ).withColumn("_len", F.size("_ids"))
    seq = bucketed_prefix_sum(seq, "_shard", "_order", "_len", name="_start")
    end = F.col("_start") + F.col("_len") - 1
    first_block = F.floor(F.col("_start") / F.lit(max_len)).cast("long")
    last_block = F.floor(end / F.lit(max_len)).cast("long")
    pieces = seq.select(
        "_shard",
        "_start",
        "_ids",
        F.explode(F.sequence(first_block, last_block)).alias("block_no"),
    )
    lo = F.greatest(F.col("block_no") * F.lit(max_len), F.col("_start"))
    hi = F.least((F.col("block_no") + 1) * F.lit(max_len), F.col("_start") + F.size("_ids"))
    pieces = pieces.select(
        "_shard",
        "block_no",
        F.struct(
            F.col("_start").alias("at"),
            F.slice("_ids", (lo - F.col("_start") + 1).cast("int"), (hi - lo).cast("int")).alias("ids"),
        ).alias("piece"),
    )
    blocks = pieces.groupBy("_shard", "block_no").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("piece")), lambda p: p["ids"])).alias("input_ids")
    )
    return blocks.select(
        F.col("_shard").alias(shard),
        "block_no",
        F.size("input_ids").alias("n_tokens"),
        "input_ids",
    )


def assign_train_batches(
    blocks: DataFrame,
    shard: str = "shard",
    epochs: int = 2,
    size: int = 4,
    accum: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Each block once per epoch, with its shuffled rank, micro-batch and step.

    Blocks are ranked within an epoch by a draw salted with the epoch; the
    rank is global but computed per draw bucket (see
    :func:`sftforge.operators.sampling.bucketed_rank`), so no single task
    orders all blocks.
    """
    per_step = size * accum
    blocks = cut_lineage(blocks.select(shard, "block_no"))
    keyed = blocks.select(
        F.col(shard).alias("_shard_key"),
        "block_no",
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"),
    )
    text = F.concat(
        F.lit(f"{seed}:epoch"),
        F.col("epoch").cast("string"),
        F.lit(":"),
        F.col("_shard_key").cast("string"),
        F.lit(":"),
        F.col("block_no").cast("string"),
    )
    keyed = keyed.withColumn("_u", hex_prefix_value(text, 13) / F.lit(TWO_POW_52))
    ranked = bucketed_rank(keyed, "epoch", "_u", ["_shard_key", "block_no"])
    total = blocks.agg(F.count(F.lit(1)).alias("_b"))
    steps_per_epoch = F.ceil(F.col("_b") / F.lit(per_step))
    return (
        ranked.withColumn("_b", total.select("_b").scalar())
        .select(
            "epoch",
            F.col("_shard_key").alias(shard),
            "block_no",
            "rank",
            F.floor(F.col("rank") / F.lit(size)).cast("long").alias("micro_batch"),
            (F.col("epoch") * steps_per_epoch + F.floor(F.col("rank") / F.lit(per_step))).cast("long").alias("step"),
        )
    )


def write_training_blocks(blocks: DataFrame, shard: str, out: str, epochs: int = 2, size: int = 4, accum: int = 2) -> None:
    """Write each block once per epoch with its step and micro-batch, in the order a trainer takes them.

    Rows and files follow ``(epoch, rank)``: reading the files by name, each from top to bottom,
    gives the blocks step by step. The blocks are checkpointed first, so the schedule and the written
    blocks come from one computation of the packing.
    """
    blocks = cut_lineage(blocks)
    schedule = assign_train_batches(blocks, shard, epochs, size, accum)
    (
        schedule.join(blocks, [shard, "block_no"])
        .select("epoch", "step", "micro_batch", "rank", shard, "block_no", "n_tokens", "input_ids")
        .repartitionByRange("epoch", "rank")
        .sortWithinPartitions("epoch", "rank")
        .write.mode("overwrite")
        .partitionBy("epoch")
        .parquet(out)
    )


def trainer_steps(blocks: DataFrame, peak: float = 2e-4, warmup: int = 100, save_every: int = 500) -> DataFrame:
    """One row per optimizer step of written training blocks: its tokens, learning rate and whether it saves.

    ``step`` counts from 1 through all epochs. The rate rises to ``peak`` over ``warmup`` steps and then falls
    to zero along a cosine. ``tokens_seen`` is a running total over ranges of steps, so no task orders all steps.
    """
    per_step = blocks.groupBy((F.col("step") + 1).alias("step"), "epoch").agg(
        F.count("*").cast("int").alias("n_blocks"), F.sum("n_tokens").cast("long").alias("n_tokens")
    )
    per_step = cut_lineage(per_step)
    last = per_step.agg(F.max("step")).first()[0]
    seen = bucketed_prefix_sum(per_step.withColumn("_all", F.lit(0)), "_all", "step", "n_tokens", name="_before")
    k = F.col("step") - 1
    falling = (F.lit(1.0) + F.cos(F.lit(math.pi) * (k - warmup) / F.lit(float(max((last or 0) - warmup, 1))))) * F.lit(peak / 2)
    return seen.select(
        "step",
        F.col("epoch").cast("int").alias("epoch"),
        "n_blocks",
        "n_tokens",
        (F.col("_before") + F.col("n_tokens")).alias("tokens_seen"),
        F.when(k < warmup, F.lit(peak) * k / F.lit(float(warmup))).otherwise(falling).alias("learning_rate"),
        (F.col("step") % save_every == 0).alias("saves"),
    )


def read_vocabulary(spark: SparkSession, path: str, special_ids: tuple[int, ...] = (), tokenizer_id: int = 0) -> DataFrame:
    """A byte-level vocabulary as one row ``tokenizer_id, pieces, special_ids``.

    ``path`` is a text file of base64 tokens and their ids, which run from 0 without gaps. ``pieces`` holds the
    hexadecimal bytes of each token at the position of its id.
    """
    parts = F.split("value", " ")
    tokens = spark.read.text(path).filter("value <> ''").select(parts[1].cast("int").alias("id"), F.hex(F.unbase64(parts[0])).alias("piece"))
    pieces = F.sort_array(F.collect_list(F.struct("id", "piece")))["piece"]
    gaps = F.raise_error(F.lit(f"the ids of {path} have gaps"))
    special = F.array(*map(F.lit, special_ids)).cast("array<int>")
    return tokens.agg(F.when(F.max("id") + 1 == F.count("*"), pieces).otherwise(gaps).alias("pieces")).select(
        F.lit(tokenizer_id).cast("long").alias("tokenizer_id"), "pieces", special.alias("special_ids")
    )


def detokenize(replies: DataFrame, tokenizers: DataFrame, key: str, group_rows: int = 2048) -> DataFrame:
    """``key, text, n_tokens`` of model replies, without their prompts and special tokens.

    ``replies`` holds ``tokenizer_id, prompt_len, token_ids``; ``tokenizers`` is as :func:`read_vocabulary` returns it,
    with one row for each tokenizer. Tokens are pieces of UTF-8, so their bytes are joined before they are decoded. A character
    that is cut off becomes U+FFFD, as does an id that the vocabulary lacks. A reply without ids is an
    empty text; one with null ids, or of an unknown tokenizer, has a null text.

    An id is looked up by its position in the vocabulary, so no token becomes a row. As a vocabulary is much larger than a
    reply, neighbouring replies of a tokenizer are gathered, ``group_rows`` at most, and each group meets its vocabulary
    once. Where one tokenizer made most replies, its groups are split over tasks as a skewed join.
    """
    near = F.floor(F.monotonically_increasing_id() / F.lit(group_rows))
    row = F.struct(F.col(key).alias("key"), "prompt_len", "token_ids")
    groups = replies.select("tokenizer_id", near.alias("near"), row.alias("r")).groupBy("tokenizer_id", "near").agg(F.collect_list("r").alias("rows"))
    known = groups.join(tokenizers.select("tokenizer_id", "pieces", "special_ids"), "tokenizer_id", "left")

    def reply(r: Column) -> Column:
        ids = F.slice(r["token_ids"], r["prompt_len"] + 1, F.greatest(F.size(r["token_ids"]), F.lit(0)))
        ids = F.filter(ids, lambda i: ~F.array_contains("special_ids", i))
        return F.struct(r["key"].alias("key"), F.transform(ids, lambda i: F.coalesce(F.get("pieces", i), F.lit("EFBFBD"))).alias("hex"))

    found = known.select(F.inline(F.transform("rows", reply)), F.col("pieces").isNotNull().alias("known"))
    text = F.make_valid_utf8(F.unhex(F.array_join("hex", "")).cast("string"))
    return found.select(F.col("key").alias(key), F.when(F.col("known"), text).alias("text"), F.when(F.col("known") & F.col("hex").isNotNull(), F.size("hex")).alias("n_tokens"))


# Reference SQL (DuckDB) for the token operators.

def word_ids_sql(text: str) -> str:
    """DuckDB form of the word-token ids of a text column."""
    return (
        f"list_transform(regexp_extract_all(coalesce({text}, ''), '[^ \\n]+'),"
        " lambda t: (('0x' || substr(md5(t), 1, 7))::BIGINT + 2)::INT)"
    )


def tokenize_sql(head_sql: str, max_length: int = DEFAULT_MAX_LENGTH) -> str:
    return f"""
    SELECT split, row_no, ids AS input_ids, len(ids)::INT AS n_ids FROM (
      SELECT split, row_no, ({word_ids_sql('prompt')})[1:{max_length}] AS ids FROM ({head_sql}))
    """


def pad_and_mask_sql(tokens_sql: str, size: int = 4) -> str:
    return f"""
    WITH b AS (SELECT split, row_no, (row_no // {size})::INT AS batch_no, input_ids,
                      max(len(input_ids)) OVER (PARTITION BY split, row_no // {size}) AS l
               FROM ({tokens_sql}))
    SELECT split, row_no, batch_no,
           list_transform(range(l), lambda i: coalesce(input_ids[i + 1], 0))::INT[] AS input_ids,
           list_transform(range(l), lambda i: CASE WHEN i < len(input_ids) THEN 1 ELSE 0 END)::INT[] AS attention_mask,
           list_transform(range(l), lambda i: CASE WHEN coalesce(input_ids[i + 1], 0) = 0 THEN -100
                                            ELSE input_ids[i + 1] END)::INT[] AS labels
    FROM b
    """


def count_batch_tokens_sql(padded_sql: str) -> str:
    return f"""
    SELECT split, batch_no, count(*) AS n_rows,
           sum(len(list_filter(labels, lambda x: x <> -100)))::BIGINT AS n_tokens
    FROM ({padded_sql}) GROUP BY split, batch_no
    """


def pack_sql(examples_sql: str, max_len: int = DEFAULT_BLOCK_LEN) -> str:
    """Packing over rows ``shard, ord, ids`` (ids without the end id)."""
    return f"""
    WITH e AS (SELECT shard, ord, list_append(coalesce(ids, []::INT[]), 1) AS ids FROM ({examples_sql})),
    s AS (SELECT shard, ids, coalesce(sum(len(ids)) OVER (PARTITION BY shard ORDER BY ord
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM e),
    t AS (SELECT shard, start + i - 1 AS p, ids[i] AS id
          FROM (SELECT shard, start, ids, unnest(generate_series(1, len(ids))) AS i FROM s))
    SELECT shard, (p // {max_len})::BIGINT AS block_no, count(*)::INT AS n_tokens,
           list(id ORDER BY p)::INT[] AS input_ids
    FROM t GROUP BY shard, p // {max_len}
    """


PACK_TOKEN_BLOCKS_SQL = pack_sql(
    "SELECT (example_id % 64)::INT AS shard, example_id AS ord, input_ids AS ids "
    "FROM token_rows WHERE split = 'train' AND input_ids IS NOT NULL"
)


def assign_train_batches_sql(blocks_sql: str, epochs: int = 2, size: int = 4, accum: int = 2) -> str:
    return f"""
    WITH b AS (SELECT shard, block_no FROM ({blocks_sql})),
    n AS (SELECT count(*) AS nb FROM b),
    e AS (SELECT b.*, ep.epoch::INT AS epoch,
                 ('0x' || substr(md5('42:epoch' || ep.epoch || ':' || b.shard || ':' || b.block_no), 1, 13))::BIGINT AS u
          FROM b, range({epochs}) ep(epoch)),
    r AS (SELECT *, row_number() OVER (PARTITION BY epoch ORDER BY u, shard, block_no) - 1 AS rank FROM e)
    SELECT epoch, shard, block_no, rank::BIGINT AS rank, (rank // {size})::BIGINT AS micro_batch,
           (epoch * ceil(n.nb / {size * accum}) + rank // {size * accum})::BIGINT AS step
    FROM r, n
    """


ASSIGN_TRAIN_BATCHES_SQL = assign_train_batches_sql(PACK_TOKEN_BLOCKS_SQL)


def _eval_tokens_sql() -> str:
    from sftforge.operators.examples import EVAL_HEAD_SQL

    return tokenize_sql(EVAL_HEAD_SQL)


def _eval_padded_sql() -> str:
    return pad_and_mask_sql(_eval_tokens_sql())


TOKENIZE_PROMPTS_SQL = _eval_tokens_sql()
PAD_AND_MASK_BATCHES_SQL = _eval_padded_sql()
COUNT_BATCH_TOKENS_SQL = count_batch_tokens_sql(_eval_padded_sql())


def _packed_training_set_sql(max_len: int = DEFAULT_BLOCK_LEN) -> str:
    from sftforge.operators.examples import DROP_UNPARSED_SQL

    rows = (
        f"SELECT part_file AS shard, line_no AS ord, {word_ids_sql('prompt')} AS ids "
        f"FROM ({DROP_UNPARSED_SQL}) WHERE split = 'train'"
    )
    return f"SELECT shard AS part_file, block_no, n_tokens, input_ids FROM ({pack_sql(rows, max_len)})"


BUILD_PACKED_TRAINING_SET_SQL = _packed_training_set_sql()


def trainer_steps_sql(blocks_sql: str) -> str:
    """Steps of blocks with columns ``part_file, block_no, n_tokens``: two epochs, 8 blocks a step, warm-up 100, saves every 500."""
    keys = f"SELECT part_file AS shard, block_no FROM ({blocks_sql})"
    return f"""
    WITH b AS MATERIALIZED ({blocks_sql}),
    s AS (SELECT a.step + 1 AS step, a.epoch, count(*)::INT AS n_blocks, sum(b.n_tokens)::BIGINT AS n_tokens
          FROM ({assign_train_batches_sql(keys)}) a JOIN b ON b.part_file = a.shard AND b.block_no = a.block_no
          GROUP BY ALL)
    SELECT step, epoch, n_blocks, n_tokens, (sum(n_tokens) OVER (ORDER BY step))::BIGINT AS tokens_seen,
           CASE WHEN step <= 100 THEN 2e-4 * (step - 1) / 100
                ELSE 1e-4 * (1 + cos(pi() * (step - 101) / (max(step) OVER () - 100))) END AS learning_rate,
           step % 500 = 0 AS saves
    FROM s
    """


EXPORT_TRAINING_RUN_SQL = trainer_steps_sql(BUILD_PACKED_TRAINING_SET_SQL)
