"""Next-token models over word tokens: the bigram stand-in, losses, perplexity.

The stand-in model is an add-k smoothed bigram count table fitted with
one grouped count over adjacent token pairs.  Scoring joins each scored
pair to the counts; the model table is never collected or broadcast whole,
so it can be as large as the training corpus makes it.  The evaluation
side is small (a head per split), so the joins first cut the model down to
the pairs and tokens the evaluation actually needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.functions.hashing import word_tokens
from sftforge.session import cut_lineage


def token_pairs(df: DataFrame, tokens: str, keys: list[str]) -> DataFrame:
    """One row per adjacent pair: ``*keys, idx, prev_token, next_token`` (idx 1-based)."""
    n = F.size(tokens)
    zipped = F.arrays_zip(
        F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))).alias("prev_token"),
        F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))).alias("next_token"),
    )
    return df.select(*keys, F.posexplode(F.when(n >= 2, zipped)).alias("idx", "pair")).select(
        *keys, "idx", "pair.prev_token", "pair.next_token"
    )


@dataclass
class BigramModel:
    """Pair counts, per-token pair counts and the vocabulary size V (tokens + 1)."""

    pairs: DataFrame  # prev_token, next_token, n_pairs
    prev_counts: DataFrame  # prev_token, n_prev
    vocab: DataFrame  # one row: V
    k: float = 1.0

    def table(self) -> DataFrame:
        """``prev_token, next_token, n_pairs, prob`` for every observed pair."""
        return (
            self.pairs.join(self.prev_counts, "prev_token")
            .withColumn("V", self.vocab.select("V").scalar())
            .select(
                "prev_token",
                "next_token",
                "n_pairs",
                ((F.col("n_pairs") + F.lit(self.k)) / (F.col("n_prev") + F.lit(self.k) * F.col("V"))).alias("prob"),
            )
        )


def fit_bigram(prompts: DataFrame, text: str = "prompt", k: float = 1.0) -> BigramModel:
    """Fit add-k bigram counts over the word tokens of ``text``.

    Pair and token counts are hash aggregates with map-side partial counts,
    so frequent tokens collapse before the shuffle.
    """
    toks = prompts.select(word_tokens(text).alias("toks"))
    pairs = (
        token_pairs(toks, "toks", [])
        .groupBy("prev_token", "next_token")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    prev_counts = pairs.groupBy("prev_token").agg(F.sum("n_pairs").alias("n_prev"))
    vocab = (
        toks.select(F.explode("toks").alias("t"))
        .distinct()
        .agg((F.count(F.lit(1)) + F.lit(1)).alias("V"))
    )
    return BigramModel(pairs, prev_counts, vocab, k)


def score_pairs(model: BigramModel, pairs: DataFrame) -> DataFrame:
    """Add ``nll`` = -ln P(next | prev) to each pair row; unseen counts are 0.

    The model tables are first restricted to the keys present in ``pairs``
    with semi joins, so the outer joins meet only what is needed.
    """
    wanted_pairs = pairs.select("prev_token", "next_token").distinct()
    wanted_prev = pairs.select("prev_token").distinct()
    pc = model.pairs.join(wanted_pairs, ["prev_token", "next_token"], "left_semi")
    vc = model.prev_counts.join(wanted_prev, "prev_token", "left_semi")
    p = (F.coalesce(F.col("n_pairs"), F.lit(0)) + F.lit(model.k)) / (
        F.coalesce(F.col("n_prev"), F.lit(0)) + F.lit(model.k) * F.col("V")
    )
    return (
        pairs.join(pc, ["prev_token", "next_token"], "left")
        .join(vc, "prev_token", "left")
        .withColumn("V", model.vocab.select("V").scalar())
        .withColumn("nll", -F.log(p))
        .drop("n_pairs", "n_prev", "V")
    )


def example_losses(model: BigramModel, rows: DataFrame, keys: list[str], text: str = "prompt", max_length: int = 1024) -> DataFrame:
    """Per row: ``n_tokens``, ``n_scored`` and the mean ``loss`` (null with nothing scored)."""
    toks = rows.select(*keys, F.slice(word_tokens(text), 1, max_length).alias("toks"))
    scored = score_pairs(model, token_pairs(toks, "toks", keys))
    per_row = scored.groupBy(*keys).agg(F.sum("nll").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return (
        toks.select(*keys, F.size("toks").alias("n_tokens"))
        .join(per_row, keys, "left")
        .select(
            *keys,
            "n_tokens",
            F.greatest(F.col("n_tokens") - 1, F.lit(0)).cast("int").alias("n_scored"),
            (F.col("_sum") / F.col("_n")).alias("loss"),
            F.coalesce(F.col("_sum"), F.lit(0.0)).alias("sum_nll"),
        )
    )


def weighted_perplexity(losses: DataFrame, by: list[str], loss: str = "loss", weight: str = "n_tokens") -> DataFrame:
    """Token-weighted mean loss and its exponential per group.

    Rows with a null or NaN loss or a non-positive weight carry no weight.
    """
    used = losses.filter(
        F.col(loss).isNotNull() & ~F.isnan(F.col(loss)) & (F.col(weight) > F.lit(0))
    )
    return (
        used.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.sum(weight).cast("long").alias("n_tokens"),
            F.try_divide(F.sum(F.col(loss) * F.col(weight)), F.sum(weight)).alias("avg_loss"),
        )
        .withColumn("perplexity", F.exp("avg_loss"))
    )


def batch_losses(example_loss: DataFrame, batch_keys: list[str]) -> DataFrame:
    """Per batch: mean loss over every scored token and the token weight."""
    return (
        example_loss.groupBy(*batch_keys)
        .agg(
            F.sum("sum_nll").alias("_sum"),
            F.sum("n_scored").alias("_scored"),
            F.sum("n_tokens").cast("long").alias("n_tokens"),
        )
        .filter(F.col("_scored") > 0)
        .select(*batch_keys, (F.col("_sum") / F.col("_scored")).alias("loss"), "n_tokens")
    )


def evaluate_heldout(train_prompts: DataFrame, batched_head: DataFrame, max_length: int = 1024) -> DataFrame:
    """Perplexity per split of the bigram model fitted on ``train_prompts``.

    ``batched_head`` holds ``split, row_no, batch_no, prompt``.  A batch's
    loss averages every scored token of its rows; its weight counts all of
    its tokens; the split's loss is the weighted mean of batch losses.
    """
    model = fit_bigram(train_prompts)
    losses = example_losses(model, batched_head, ["split", "row_no", "batch_no"], max_length=max_length)
    per_batch = batch_losses(losses, ["split", "batch_no"])
    return weighted_perplexity(per_batch, ["split"]).select("split", "n_tokens", "avg_loss", "perplexity")


def group_perplexity(train: DataFrame, scored: DataFrame, group: str, groups: str, n_rows: str, k: float = 1.0) -> DataFrame:
    """Perplexity of the bigram model of ``train`` over groups of whole scored prompts.

    ``train`` holds ``prompt``; ``scored`` holds ``prompt`` and the array ``groups`` of the groups that a row
    counts for. Returns ``group``, the rows of each (``n_rows``), ``n_scored``, ``avg_loss`` and ``perplexity``;
    the last two are null where nothing is scored.

    Adjacent tokens are counted per group before they meet the model, so each distinct pair is joined once
    and frequent pairs are no hot keys. A loss is ln(c(v) + k V) - ln(c(v, w) + k), and its two parts are
    added up one after the other, by pair and by first token. A prompt's last token counts as a pair without
    a second, which makes every token a first one, so the same counts give V. In ``scored``, one pair of nulls per row counts the rows.
    """
    toks = word_tokens("prompt")
    pair = "struct<v: string, w: string>"
    followed = train.select(toks.alias("toks")).select(F.explode(F.arrays_zip(F.col("toks").alias("v"), F.expr("slice(toks, 2, size(toks))").alias("w"))).alias("p"))
    counts = cut_lineage(followed.groupBy("p.v", "p.w").agg(F.count("*").alias("n")))
    firsts = counts.groupBy("v").agg(F.coalesce(F.sum(F.when(F.col("w").isNotNull(), F.col("n"))), F.lit(0)).alias("n_v"))
    size = counts.agg((F.count_distinct("v") + 1).alias("V")).first()["V"]

    inner = F.arrays_zip(F.expr("slice(toks, 1, greatest(size(toks) - 1, 0))").alias("v"), F.expr("slice(toks, 2, size(toks))").alias("w"))
    row = F.array(F.struct(F.lit(None).alias("v"), F.lit(None).alias("w")).cast(pair))
    pairs = scored.select(F.col(groups).alias("g"), toks.alias("toks")).select("g", F.explode(F.concat(row, inner.cast(f"array<{pair}>"))).alias("p"))
    wanted = pairs.select(F.explode("g").alias(group), "p.v", "p.w").groupBy(group, "v", "w").agg(F.count("*").alias("h"))

    by_first = (
        wanted.join(counts, ["v", "w"], "left")
        .groupBy(group, "v")
        .agg(F.sum("h").alias("h"), F.sum(F.col("h") * F.log(F.coalesce("n", F.lit(0)) + F.lit(k))).alias("gain"))
    )
    loss = F.col("h") * F.log(F.coalesce("n_v", F.lit(0)) + F.lit(k * size)) - F.col("gain")
    is_row = F.col("v").isNull()
    return (
        by_first.join(firsts, "v", "left")
        .groupBy(group)
        .agg(
            F.sum(F.when(is_row, F.col("h"))).alias(n_rows),
            F.coalesce(F.sum(F.when(~is_row, F.col("h"))), F.lit(0)).alias("n_scored"),
            F.sum(F.when(~is_row, loss)).alias("loss"),
        )
        .select(group, n_rows, "n_scored", F.try_divide("loss", "n_scored").alias("avg_loss"))
        .withColumn("perplexity", F.exp("avg_loss"))
    )


# Reference SQL (DuckDB) for the bigram model and perplexity.

def _toks_sql(text: str, max_length: int | None = None) -> str:
    toks = f"regexp_extract_all(coalesce({text}, ''), '[^ \\n]+')"
    return f"({toks})[1:{max_length}]" if max_length else toks


def bigram_counts_sql(train_sql: str) -> str:
    """``prev_token, next_token, n_pairs, n_prev, V`` over the prompts of ``train_sql``."""
    return f"""
    WITH t AS (SELECT {_toks_sql('prompt')} AS toks FROM ({train_sql})),
    p AS (SELECT toks[i] AS prev_token, toks[i + 1] AS next_token
          FROM (SELECT toks, unnest(generate_series(1, len(toks) - 1)) AS i FROM t)),
    c AS (SELECT prev_token, next_token, count(*) AS n_pairs FROM p GROUP BY ALL),
    v AS (SELECT count(DISTINCT x) + 1 AS V FROM (SELECT unnest(toks) AS x FROM t))
    SELECT c.*, sum(n_pairs) OVER (PARTITION BY prev_token) AS n_prev, v.V FROM c, v
    """


def fit_bigram_sql(train_sql: str) -> str:
    return f"""
    SELECT prev_token, next_token, n_pairs, (n_pairs + 1.0) / (n_prev + V) AS prob
    FROM ({bigram_counts_sql(train_sql)})
    """


def scored_tokens_sql(train_sql: str, head_sql: str, max_length: int = 1024) -> str:
    """Per eval row and scored position: ``split, row_no, nll``; plus token counts."""
    return f"""
    WITH m AS ({bigram_counts_sql(train_sql)}),
    pv AS (SELECT DISTINCT prev_token, n_prev FROM m),
    v AS (SELECT DISTINCT V FROM m),
    vv AS (SELECT coalesce((SELECT V FROM v), 1) AS V),
    h AS (SELECT split, row_no, {_toks_sql('prompt', max_length)} AS toks FROM ({head_sql})),
    p AS (SELECT split, row_no, toks[i] AS prev_token, toks[i + 1] AS next_token
          FROM (SELECT split, row_no, toks, unnest(generate_series(1, len(toks) - 1)) AS i FROM h))
    SELECT p.split, p.row_no,
           -ln((coalesce(m.n_pairs, 0) + 1.0) / (coalesce(pv.n_prev, 0) + vv.V)) AS nll
    FROM p CROSS JOIN vv
    LEFT JOIN m ON m.prev_token = p.prev_token AND m.next_token = p.next_token
    LEFT JOIN pv ON pv.prev_token = p.prev_token
    """


def score_example_loss_sql(train_sql: str, head_sql: str) -> str:
    return f"""
    WITH s AS ({scored_tokens_sql(train_sql, head_sql)}),
    h AS (SELECT split, row_no, len({_toks_sql('prompt', 1024)}) AS n FROM ({head_sql}))
    SELECT h.split, h.row_no, greatest(h.n - 1, 0)::INT AS n_scored, a.loss
    FROM h LEFT JOIN (SELECT split, row_no, avg(nll) AS loss FROM s GROUP BY ALL) a USING (split, row_no)
    """


def evaluate_sql(train_sql: str, head_sql: str, size: int = 4) -> str:
    return f"""
    WITH s AS ({scored_tokens_sql(train_sql, head_sql)}),
    h AS (SELECT split, row_no // {size} AS batch_no, len({_toks_sql('prompt', 1024)}) AS n FROM ({head_sql})),
    w AS (SELECT split, batch_no, sum(n) AS n_b FROM h GROUP BY ALL),
    l AS (SELECT split, row_no // {size} AS batch_no, avg(nll) AS loss_b FROM s GROUP BY ALL),
    b AS (SELECT w.split, w.n_b, l.loss_b FROM w JOIN l USING (split, batch_no))
    SELECT split, sum(n_b)::BIGINT AS n_tokens, sum(loss_b * n_b) / sum(n_b) AS avg_loss,
           exp(sum(loss_b * n_b) / sum(n_b)) AS perplexity
    FROM b GROUP BY split
    """


def group_perplexity_sql(train_sql: str, scored_sql: str, group: str, n_rows: str) -> str:
    """``scored_sql`` has one row per prompt and group: ``id, grp, prompt``."""
    return f"""
    WITH m AS MATERIALIZED ({bigram_counts_sql(train_sql)}),
    pv AS (SELECT DISTINCT prev_token, n_prev FROM m),
    v AS (SELECT count(DISTINCT t) + 1 AS V FROM (SELECT unnest({_toks_sql('prompt')}) AS t FROM ({train_sql}))),
    h AS (SELECT grp, {_toks_sql('prompt')} AS toks FROM ({scored_sql})),
    p AS (SELECT grp, toks[i] AS prev_token, toks[i + 1] AS next_token
          FROM (SELECT grp, toks, unnest(generate_series(1, len(toks) - 1)) AS i FROM h)),
    l AS (SELECT p.grp, count(*) AS n, avg(-ln((coalesce(m.n_pairs, 0) + 1.0) / (coalesce(pv.n_prev, 0) + (SELECT V FROM v)))) AS loss
          FROM p LEFT JOIN m ON m.prev_token = p.prev_token AND m.next_token = p.next_token
          LEFT JOIN pv ON pv.prev_token = p.prev_token GROUP BY p.grp),
    c AS (SELECT grp, count(*) AS n_rows FROM h GROUP BY grp)
    SELECT c.grp AS {group}, c.n_rows AS {n_rows}, coalesce(l.n, 0) AS n_scored, l.loss AS avg_loss, exp(l.loss) AS perplexity
    FROM c LEFT JOIN l USING (grp)
    """


PERPLEXITY_FROM_LOSSES_SQL = """
SELECT model_id, split, count(*) AS n_batches, sum(n_tokens)::BIGINT AS n_tokens,
       sum(loss * n_tokens) / sum(n_tokens) AS avg_loss, exp(sum(loss * n_tokens) / sum(n_tokens)) AS perplexity
FROM batch_losses WHERE loss IS NOT NULL AND NOT isnan(loss) AND n_tokens > 0
GROUP BY model_id, split
"""


def _train_and_head_sql() -> tuple[str, str]:
    from sftforge.operators.examples import DROP_UNPARSED_SQL, EVAL_HEAD_SQL

    return f"SELECT * FROM ({DROP_UNPARSED_SQL}) WHERE split = 'train'", EVAL_HEAD_SQL


TRAIN_PROMPTS_SQL, _HEAD_SQL = _train_and_head_sql()
FIT_BIGRAM_MODEL_SQL = fit_bigram_sql(TRAIN_PROMPTS_SQL)
SCORE_EXAMPLE_LOSS_SQL = score_example_loss_sql(TRAIN_PROMPTS_SQL, _HEAD_SQL)
EVALUATE_HELDOUT_PERPLEXITY_SQL = evaluate_sql(TRAIN_PROMPTS_SQL, _HEAD_SQL)
