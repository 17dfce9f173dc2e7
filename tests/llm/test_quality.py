"""The quality classifier on labels that it never saw, and on odd rows."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from reelspark.llm import quality


def test_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    out = quality.document_quality(spark, sf001).collect()
    assert len(out) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
    judged = [(r.predicted, labels[r.doc_id]) for r in out if r.held_out and labels.get(r.doc_id) is not None]
    for label in (0, 1):
        ours = [p for p, q in judged if q == label]
        assert len(ours) > 5 and sum(p == label for p in ours) / len(ours) > 0.95


def test_texts_that_differ_in_their_words_only(spark):
    rng = random.Random(4)
    shared = ["the", "and", "with", "from", "this", "that", "some", "more"]
    own = {  # made up for this test: words of equal length, written alike
        1: ["river", "stone", "theory", "museum", "harvest", "village", "science", "winter"],
        0: ["cheap", "pills", "casino", "clicks", "jackpot", "bargain", "winners", "crypto"],
    }

    def text(label):
        return " ".join(rng.choice(own[label] if rng.random() < 0.4 else shared) for _ in range(60)).capitalize() + "."

    docs = spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(600)], "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 400").select("doc_id", "quality"))
    out = quality.scored_quality(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in out) > 0.95 * len(out)


def test_odd_rows(spark):
    texts = [None, "", " \n", "One two three.", "One two three.", "WORD!! " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(docs, no_labels)
    assert {r.score for r in quality.scored_quality(docs, model).collect()} == {0.5}
    labels = spark.createDataFrame([(3, 1), (5, 0), (None, 1), (4, None), (77, 1)], "doc_id long, quality int")
    scores = [r.score for r in sorted(quality.scored_quality(docs, quality.fit_quality(docs, labels)).collect())]
    assert scores[0] == scores[1] == scores[2] == 0.5
    assert scores[3] == scores[4] > 0.5 > scores[5]
    assert quality.good_documents(docs, no_labels).columns == docs.columns
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_labels_beyond_the_bound_are_left_out(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("Some text.").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert len(quality.fit_quality(docs, labels, most=20).good) == 20
