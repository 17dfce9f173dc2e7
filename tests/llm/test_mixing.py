"""Mixing: target entropy or repeats, whole passes, blocks by weight."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelspark.llm import mixing


def entropy(weights):
    return -sum(w * math.log(w) for w in weights if w)


@pytest.mark.parametrize("share, repeats", [(0.9, 100.0), (0.99, 1.5)])
def test_exponent_meets_the_binding_target(spark, share, repeats):
    shares = [0.6, 0.3, 0.08, 0.02]
    a = mixing.mixing_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), share, repeats)
    raised = [s**a for s in shares]
    if repeats == 100.0:
        assert entropy(r / sum(raised) for r in raised) == pytest.approx(share * math.log(4), abs=1e-5)
    else:
        assert (shares[0] / shares[-1]) ** (1 - a) == pytest.approx(repeats, abs=1e-4)


def test_mixture_holds_sources_by_weight_in_every_block(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "mid").otherwise(None).alias("source"),
        F.lit("one two three four").alias("text"), F.lit(1).alias("copy"),
    )
    out = mixing.mix_sources(rows, block_tokens=4000, most_repeats=3.0).collect()
    times = Counter(r.doc_id for r in out)
    assert set(times) == set(range(3000)) and max(times.values()) <= 3
    assert len({(r.doc_id, r.copy) for r in out}) == len(out)
    weight = {r.source: r.weight for r in out}
    assert sum(weight.values()) == pytest.approx(1)
    tokens = defaultdict(Counter)
    for r in out:
        tokens[r.block][r.source] += r.tokens
    for held in tokens.values():
        assert all(held[s] / sum(held.values()) == pytest.approx(w, abs=0.01) for s, w in weight.items())


def test_a_budget_takes_part_of_a_source(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("x y").alias("text"))
    assert mixing.mix_sources(rows, budget=500).count() == 250


def test_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, None, ""), (None, None, "w " * 5000), (3, "b", "x"), (3, "b", "x")],
        "doc_id long, source string, text string",
    )
    out = mixing.mix_sources(rows)
    assert Counter(r.doc_id for r in out.where("copy = 0").collect()) == {1: 2, 2: 1, None: 1, 3: 2}
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_columns_named_like_those_of_the_plan(spark):
    names = ["total", "repeats", "weight", "of", "tokens", "block"]
    rows = spark.createDataFrame([(i, "ab"[i % 2], "w " * i, *["mine"] * 6) for i in range(20)], ["doc_id", "source", "text", *names])
    out = mixing.mix_sources(rows)
    assert out.columns == ["doc_id", "source", "text", "total", "repeats", "of", "tokens", "weight", "copy", "block", "mix_key"]
    assert {(r.total, r.repeats, r["of"]) for r in out.collect()} == {("mine",) * 3}
