"""Mixing the sources of a corpus to target weights.

Weights are the sources' shares of all tokens raised to an exponent and made to
sum to one: 1 keeps the shares, 0 makes all sources equal. The exponent is found by
bisection: the largest that brings the mixture's entropy to a target, or the
smallest that repeats no source's text beyond a limit, whichever is larger.

A source's quota is met by whole passes over its documents and a part of one more,
in a keyed random order. The mixture comes in blocks of a token budget, and every
block holds each source by its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.llm.frames import read, settled, with_columns

WORD = r"[^\x20\x09-\x0D]+"
ENTROPY_SHARE = 0.95  # of the entropy of equal weights
MOST_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000

# One pass over the sources settles this many halvings of the exponent's range.
HALVINGS, PASSES = 6, 4
LEAST_BUCKET_BITS = 8
ROWS_PER_BUCKET = 100_000


def mixing_exponent(shares: DataFrame, entropy_share: float = ENTROPY_SHARE, most_repeats: float = MOST_REPEATS) -> float:
    """The exponent for the positive `share` column of `shares`, one row a source.

    Entropy and repetition both fall as the exponent rises, so that one bisection
    finds where both are met first. 1 for a single source or none."""
    low, width = 0.0, 1.0
    for _ in range(PASSES):
        points = [low + width * i / 2**HALVINGS for i in range(1, 2**HALVINGS + 1)]
        raised = F.pow("share", F.col("a"))
        row = (
            shares.select("share", F.explode(F.array(*map(F.lit, points))).alias("a"))
            .groupBy("a")
            .agg(
                F.sum(raised).alias("z"), F.sum(raised * F.log(raised)).alias("s"), F.count("*").alias("n"),
                (F.max(F.pow("share", F.col("a") - 1)) / F.min(F.pow("share", F.col("a") - 1))).alias("repeats"),
            )
            .where((F.log("z") - F.col("s") / F.col("z") >= entropy_share * F.log("n")) | (F.col("repeats") > most_repeats))
            .agg(F.max("a").alias("a")).first()
        )
        low = low if row.a is None else row.a
        width /= 2**HALVINGS
    return min(low + width, 1.0)  # the side that keeps to the limit


def source_plan(rows: DataFrame, entropy_share: float, most_repeats: float, budget: int | None) -> DataFrame:
    """Per source: `of` (its name), `total` tokens, `weight` and `repeats`.

    Without a budget, repeats are the fewest that leave no document out. A source
    without tokens has weight 0 and is taken once."""
    totals = settled(rows.groupBy(F.col("_source").alias("of")).agg(F.sum("_tokens").alias("total")))
    everything = totals.agg(F.sum("total").alias("t")).first().t or 0
    shares = totals.where("total > 0").select("of", "total", (F.col("total") / F.lit(everything or 1)).alias("share"))
    a = mixing_exponent(shares, entropy_share, most_repeats)
    norm = shares.agg(F.sum(F.pow("share", F.lit(a))).alias("z"), F.min(F.pow("share", F.lit(a - 1))).alias("m")).first()
    weight = F.pow("share", F.lit(a)) / F.lit(norm.z or 1.0)
    repeats = weight * F.lit(float(budget)) / F.col("total") if budget else F.pow("share", F.lit(a - 1)) / F.lit(norm.m or 1.0)
    return shares.select("of", "total", weight.alias("weight"), repeats.alias("repeats")).unionByName(
        totals.where("total = 0").select("of", "total", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"))
    )


def mix_sources(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", tokens: str | None = None,
    entropy_share: float = ENTROPY_SHARE, most_repeats: float = MOST_REPEATS, budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS, seed: int = 0,
) -> DataFrame:
    """`docs` mixed to target weights: a document comes as often as its source asks.

    Adds `tokens` (words of the text, or the column `tokens`), `weight` (of the
    source), `copy` (int, from 0), `block` (long) and `mix_key` (long): reading by
    block, then mix_key, gives the mixture. Columns of the input with these names are
    replaced. With no `budget` (in tokens) every document comes once at least.

    A null source is a source of its own. Null and empty texts count no tokens and
    come with their source. Repeated rows are separate documents. No rows in, none out."""
    counted = F.col(tokens) if tokens else F.regexp_count(F.col(text), F.lit(WORD))
    rows = docs.withColumns({
        "_source": F.col(source), "_tokens": F.coalesce(counted, F.lit(0)).cast("long"),
        "_order": F.xxhash64(F.lit(seed), F.col(key)),
    })
    plan = source_plan(rows, entropy_share, most_repeats, budget)
    whole = plan.agg(F.sum(F.col("total") * F.col("repeats")).alias("t")).first().t or 0
    blocks = max(1, math.ceil(whole / block_tokens))

    # Tokens before each document in its source's order: those of earlier buckets of
    # the order, then those before it in its bucket. No task takes a whole source.
    bits = max(LEAST_BUCKET_BITS, math.ceil(math.log2(max(1, docs.count()) / ROWS_PER_BUCKET)))
    rows = rows.withColumn("_bucket", F.shiftrightunsigned("_order", 64 - bits))
    earlier = Window.partitionBy("_of").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col("_source").alias("_of"), F.col("_bucket").alias("_b")).agg(F.sum("_tokens").alias("_in"))
        .withColumn("_start", F.coalesce(F.sum("_in").over(earlier), F.lit(0)))
        .join(plan, F.col("_of").eqNullSafe(F.col("of")))
        .select("_of", "_b", "_start", *[F.col(c).alias(f"_{c}") for c in ("total", "weight", "repeats")])
    )
    within = Window.partitionBy("_source", "_bucket").orderBy("_order", "_tokens").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("_before", F.coalesce(F.sum("_tokens").over(within), F.lit(0)))
        .join(starts, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_before", F.col("_before") + F.col("_start"))
    )
    passes = F.floor("_repeats")
    more = F.col("_before") < (F.col("_repeats") - passes) * F.col("_total")
    copies = (passes + more.cast("int")).cast("int")
    share = (F.col("_copy") * F.col("_total") + F.col("_before")) / F.greatest(F.col("_repeats") * F.col("_total"), F.lit(1.0))
    mixed = placed.withColumn("_copies", copies).where("_copies > 0").withColumn("_copy", F.explode(F.expr("sequence(0, _copies - 1)")))
    out = with_columns(mixed, {
        "tokens": F.col("_tokens"), "weight": F.col("_weight"), "copy": F.col("_copy"),
        "block": F.least(F.floor(share * blocks), F.lit(blocks - 1)).cast("long"),
        "mix_key": F.xxhash64(F.lit(seed), F.col("_copy"), F.col("_order")),
    })
    kept = [c for c in docs.columns if c.lower() not in {"tokens", "weight", "copy", "block", "mix_key"}]
    return out.select(*[F.col(f"`{c}`") for c in kept], "tokens", "weight", "copy", "block", "mix_key")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents by source, without their texts."""
    docs = read(spark, folder, "documents")
    slim = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words"))
    return mix_sources(slim, tokens="words").drop("words")
