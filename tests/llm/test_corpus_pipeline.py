"""The stages one after another, each on what the one before kept."""

from __future__ import annotations

import corpus_pipeline
from reelspark.llm.contamination import contaminated
from reelspark.llm.frames import read
from reelspark.llm.near_duplicates import near_duplicate_components


def test_whole_pipeline(spark, sf001):
    documents = read(spark, sf001, "documents")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*documents.columns, "shard", "slot"]
    rows = out.collect()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all(texts[r.doc_id] == r.text for r in rows)
    kept = out.dropDuplicates(["doc_id"])
    assert 0.7 * len(texts) < kept.count() < 0.95 * len(texts)
    assert near_duplicate_components(kept).where("not kept").count() == 0
    assert contaminated(kept, read(spark, sf001, "benchmark")).count() == 0


def test_stages_keep_the_columns_and_take_odd_rows(spark, odd):
    docs = read(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and kept.count() > 0
        assert stage(spark, docs.limit(0), odd).count() == 0
