"""Top inner products against all products computed one by one."""

from __future__ import annotations

import math
import random

import pytest

from reelspark.llm import vector_search


def brute_force(vectors, queries, top):
    out = set()
    for q, v in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:top], 1)}
    return out


def frame(spark, vectors):
    return spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")


@pytest.mark.parametrize("blocks", [(4096, 1024, 8), (64, 16, 2)])
def test_ties_copies_and_blocks(spark, monkeypatch, blocks):
    for name, value in zip(("BLOCK_VECTORS", "BLOCK_QUERIES", "RUN_BLOCKS"), blocks):
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(1)
    vectors = {i: [rng.randrange(-20, 21) for _ in range(6)] for i in range(500)}
    vectors |= {i: [5, -3, 0, 9, 9, 1] for i in range(500, 700)} | {700: [], 701: [3], 702: [10**8] * 6, 703: [-(10**8)] * 6}
    queries = {i: v for i, v in vectors.items() if i % 20 == 0 or i > 699}
    out = vector_search.top_products(frame(spark, vectors), frame(spark, queries), 7)
    assert {tuple(r) for r in out.collect()} == brute_force(vectors, queries, 7)


def test_sample_embeddings(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        vectors = {
            r.vec_id: [math.floor(64 * x) for x in r.embedding]
            for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
        }
        queries = {i: v for i, v in vectors.items() if i % 20 == 0}
        assert {tuple(r) for r in vector_search.nearest_embeddings(spark, folder).collect()} == brute_force(vectors, queries, 20)


def test_odd_rows(spark):
    rows = [(1, [1.0, None]), (2, None), (3, [float("nan")]), (4, [float("inf")]), (5, [-0.01, 0.99]), (None, [1.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>").select("id", vector_search.whole_numbers("v").alias("vector"))
    assert {r.id: r.vector for r in df.collect()} == {1: None, 2: None, 3: None, 4: None, 5: [-1, 63], None: [64]}
    assert vector_search.top_products(df, df).count() == 0
    assert vector_search.top_products(df.limit(0), df.limit(0)).count() == 0
    few = frame(spark, {1: [1], 2: [2]})
    assert {tuple(r) for r in vector_search.top_products(few, few.union(few)).collect()} == {(1, 1, 2, 2), (2, 1, 1, 2)}
