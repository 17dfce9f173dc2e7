"""Fingerprints against exact shingle sets."""

from __future__ import annotations

import base64
import random

import pytest
from pyspark.sql import functions as F

from reelspark.llm.fingerprints import HASHES, containment, distinct_shingles, merged, merged_by, resemblance, with_fingerprint, written


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(5000)}" for _ in range(n))


def test_short_texts_are_compared_exactly(spark):
    texts = [None, "", " \n\t ", "one", "One", "one two three", "a b c d e", "a b c d e f", "x\ta b\nc d e f ", "b c d e f g", "é ü 日本 a b c"]
    rows = with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    pairs = rows.toDF("a", "s", "f").join(rows.toDF("b", "t", "g"), F.col("a") <= F.col("b"))
    f, g = F.col("f"), F.col("g")
    for r in pairs.select("s", "t", resemblance(f, g).alias("r"), containment(f, g).alias("c"), distinct_shingles(merged(f, g)).alias("n")).collect():
        one, other = shingles(r.s), shingles(r.t)
        assert r.n == len(one | other)
        assert r.r == pytest.approx(len(one & other) / len(one | other) if one | other else 1.0)
        assert r.c == pytest.approx(len(one & other) / len(one) if one else 1.0)


def test_long_texts_are_estimated(spark):
    shared, own, more = prose(1, 20_000), prose(2, 20_000), prose(3, 40_000)
    texts = [(0, shared + " " + own), (1, shared + " " + more), (2, shared)]
    rows = {r.doc_id: r for r in with_fingerprint(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert all(len(r.fingerprint) == HASHES for r in rows.values())
    one = spark.createDataFrame([(rows[0].fingerprint, rows[1].fingerprint, rows[2].fingerprint)], "a array<long>, b array<long>, c array<long>")
    got = one.select(
        resemblance(F.col("a"), F.col("b")).alias("r"), containment(F.col("c"), F.col("a")).alias("all"),
        containment(F.col("a"), F.col("c")).alias("half"), distinct_shingles(F.col("b")).alias("n"),
    ).first()
    assert got.r == pytest.approx(0.25, abs=0.12)
    assert got.all == 1.0 and got.half == pytest.approx(0.5, abs=0.2)
    assert got.n == pytest.approx(60_000, rel=0.3)


def test_parts_merge_into_the_whole(spark):
    texts = [(i, "hot" if i % 3 else None, prose(i % 7, 300)) for i in range(60)] + [(99, "blank", ""), (98, "blank", None)]
    rows = with_fingerprint(spark.createDataFrame(texts, "doc_id long, source string, text string"))
    got = {r.source: r.fingerprint for r in merged_by(rows, ["source"]).collect()}
    for source in ("hot", None, "blank"):
        hashes = {h for r in rows.collect() if r.source == source for h in r.fingerprint}
        assert got[source] == sorted(hashes)[:HASHES]


def test_rows_columns_and_writing(spark):
    rows = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "y")], "doc_id long, text string, fingerprint string")
    got = with_fingerprint(rows)
    assert got.columns == ["doc_id", "text", "fingerprint"]
    text, again = [r[0] for r in got.select(written(F.col("fingerprint"))).collect()]
    assert text == again and len(base64.b64decode(text)) == 8
    assert with_fingerprint(rows.limit(0)).count() == 0
    assert merged_by(got.limit(0), ["doc_id"]).count() == 0
