"""Profile tables: exact five-number summaries, approximate quartiles, counts.

Exact quartiles count each distinct value once (a partial hash aggregate),
then take cumulative counts over the distinct values only, as a bucketed
prefix sum over value ranges; neither the rows nor all distinct values
meet in one task.  This suits lengths, scores and tag counts,
whose distinct values are few.  For high-cardinality measures use
:func:`approx_quartiles` (Greenwald-Khanna sketches, merged per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.operators.sampling import bucketed_prefix_sum

QUARTILES = (("25%", 0.25), ("50%", 0.5), ("75%", 0.75))
SUMMARY_STATS = ("min", "25%", "50%", "75%", "max")


def five_number_summary(df: DataFrame, value: str) -> DataFrame:
    """``stat, value``: min, discrete quartiles and max of a column, nulls ignored.

    A quartile q is the smallest value v with at least q × N values ≤ v,
    that is the value at 1-based rank ceil(q × N).  No rows for no values.
    """
    v = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    cum = bucketed_prefix_sum(counts.withColumn("_g", F.lit(0)), "_g", "v", "c", name="_before").select(
        "v", "c", (F.col("_before") + F.col("c")).alias("cum")
    )
    total = counts.agg(F.sum("c").alias("n"))
    ranked = cum.withColumn("n", total.select("n").scalar())
    aggs = [F.min("v").alias("min")]
    for stat, q in QUARTILES:
        aggs.append(F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col("v"))).alias(stat))
    aggs.append(F.max("v").alias("max"))
    one = ranked.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(s).alias("stat"), F.col(f"`{s}`").alias("value")) for s in SUMMARY_STATS]
    )
    return one.select(F.inline(rows)).filter(F.col("value").isNotNull())


def approx_quartiles(df: DataFrame, measures: list[str], accuracy: int = 10_000) -> DataFrame:
    """``measure, stat, value``: approximate quartiles of each measure.

    ``percentile_approx`` keeps a mergeable sketch per partition; its rank
    error is at most N / accuracy.
    """
    qs = [q for _, q in QUARTILES]
    one = df.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m)
            for m in measures
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.lit(stat).alias("stat"),
                F.element_at(F.col(m), i + 1).cast("double").alias("value"),
            )
            for m in measures
            for i, (stat, _) in enumerate(QUARTILES)
        ]
    )
    return one.select(F.inline(rows)).filter(F.col("value").isNotNull())


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per value of ``key``; a value that does not occur has no row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
