"""Reproducible sampling, splitting, per-group heads and global ranks.

Draws are keyed hashes (``unit_draw``), so results do not depend on
partitioning.  Nothing here gathers row-level data in one task: the exact
sample finds its cut-off from a histogram of draws, and a global rank is
numbered within hash buckets and shifted by bucket offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sftforge.functions.hashing import unit_draw

DEFAULT_SAMPLE_SIZE = 100_000
SPLIT_BOUNDS = (0.8, 0.9)
SPLIT_NAMES = ("train", "validation", "test")

# Draws are bucketed into this many equal ranges to find a sample's cut-off.
DRAW_BUCKETS = 1 << 20


def with_draw(df: DataFrame, key: str, salt: str, seed: int = 42, name: str = "draw") -> DataFrame:
    return df.withColumn(name, unit_draw(key, salt, seed))


def smallest_by_draw(df: DataFrame, draw: str, tie: str, n: int, buckets: int = DRAW_BUCKETS) -> DataFrame:
    """The ``n`` rows with the smallest ``(draw, tie)``; all rows if fewer.

    Instead of a top-n (which sends up to n rows from every map task to one
    task), a histogram of draw buckets gives the bucket holding the n-th
    row.  Rows below it are kept as they are, distributed; only the rows of
    that one bucket (about N / buckets of them) are ordered exactly.  The
    cut-off is one small row fetched by the driver.
    """
    bucket = F.floor(F.col(draw) * F.lit(buckets)).cast("long")
    hist = df.select(bucket.alias("_b")).groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    cum = hist.withColumn(
        "_cum", F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    )
    cut = cum.filter(F.col("_cum") >= F.lit(n)).orderBy("_b").select("_b", "_cum", "_c").first()
    if cut is None:
        return df
    cut_bucket, cum_at, count_at = cut["_b"], cut["_cum"], cut["_c"]
    before = cum_at - count_at
    below = df.filter(bucket < F.lit(cut_bucket))
    edge = df.filter(bucket == F.lit(cut_bucket)).orderBy(F.col(draw), F.col(tie)).limit(int(n - before))
    return below.unionByName(edge)


def sample_n(df: DataFrame, key: str = "post_id", n: int = DEFAULT_SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """Uniform sample without replacement of exactly ``min(n, rows)`` rows, with ``draw``."""
    return smallest_by_draw(with_draw(df, key, "sample", seed), "draw", key, n)


def split_label(u: F.Column, bounds=SPLIT_BOUNDS) -> F.Column:
    lo, hi = bounds
    return (
        F.when(u < F.lit(lo), F.lit(SPLIT_NAMES[0]))
        .when(u < F.lit(hi), F.lit(SPLIT_NAMES[1]))
        .otherwise(F.lit(SPLIT_NAMES[2]))
    )


def assign_split(df: DataFrame, key: str = "post_id", bounds=SPLIT_BOUNDS, seed: int = 42) -> DataFrame:
    """Add ``split`` from an independent keyed draw: train / validation / test."""
    return df.withColumn("split", split_label(unit_draw(key, "split", seed), bounds))


def head_per_group(df: DataFrame, group: str, order: list[str], n: int, name: str = "row_no") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with 0-based ``name``.

    A row-number filter over a partitioned window becomes a
    ``WindowGroupLimit``: each map task keeps only its own first n rows
    per group before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    first = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return first.withColumn(name, (F.col(name) - 1).cast("int"))


def bucketed_rank(
    df: DataFrame,
    group: str,
    u: str,
    ties: list[str],
    buckets: int = 4096,
    name: str = "rank",
) -> DataFrame:
    """0-based rank by ``(u, *ties)`` within each ``group``, with no one-task window.

    ``u`` is a draw in [0, 1).  Rows are numbered inside (group, bucket of
    u), and each bucket's offset, the number of rows in lower buckets, comes
    from a table of at most groups × buckets counts, which is broadcast.
    """
    b = F.floor(F.col(u) * F.lit(buckets)).cast("int")
    keyed = df.withColumn("_bucket", b)
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(
            Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(group, "_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    w = Window.partitionBy(group, "_bucket").orderBy(F.col(u), *[F.col(t) for t in ties])
    return (
        keyed.join(F.broadcast(offsets), [group, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(w) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def bucketed_prefix_sum(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    buckets: int = 4096,
    name: str = "prefix",
) -> DataFrame:
    """Sum of ``value`` over the rows before each row in ``order`` within ``group``.

    ``order`` is numeric.  Rows fall into ``buckets`` equal ranges of
    ``order`` per group; each bucket's offset is the sum of the lower
    buckets, from a table of at most groups x buckets rows, and the running
    sum runs only inside a bucket, so no task holds a whole group.
    """
    bounds = df.groupBy(group).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")).cast("double") + F.lit(1.0)
    keyed = df.join(bounds, group).withColumn(
        "_bucket",
        F.least(
            F.floor((F.col(order) - F.col("_lo")).cast("double") / width * F.lit(buckets)),
            F.lit(buckets - 1),
        ).cast("int"),
    ).drop("_lo", "_hi")
    sums = keyed.groupBy(group, "_bucket").agg(F.sum(value).alias("_s"))
    lower = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_bucket", F.coalesce(F.sum("_s").over(lower), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(offsets, [group, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))).cast("long"))
        .drop("_bucket", "_offset")
    )


def unit_draw_sql(key: str, salt: str, seed: int = 42) -> str:
    """DuckDB form of :func:`sftforge.functions.hashing.unit_draw`."""
    return f"(('0x' || substr(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"


def split_label_sql(key: str, seed: int = 42) -> str:
    u = unit_draw_sql(key, "split", seed)
    return f"CASE WHEN {u} < 0.8 THEN 'train' WHEN {u} < 0.9 THEN 'validation' ELSE 'test' END"
