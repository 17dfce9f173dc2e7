"""Benchmark items in documents: planted verbatim, with other values, or not at all."""

from __future__ import annotations

import re

from reelspark.llm import contamination

QUESTION = (  # made up for this test
    "A farmer called Ada sells 12 apples and 30 pears at the market before noon. "
    "Later Ada gives 12 apples to a friend. How many kg of fruit does the farmer carry home?"
)


def found(spark, texts, items=((1, QUESTION), (2, None), (3, ""), (None, QUESTION), (4, "Name the capital."))):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = contamination.contaminated(docs, spark.createDataFrame(list(items), "item_id long, text string"))
    return {(r.doc_id, r.item_id): (r.covered, r.verbatim) for r in out.collect()}


def test_planted_questions(spark):
    other = QUESTION.replace("Ada", "Bob").replace("12", "7").replace("kg", "pounds")
    mixed = "Later on Bob gives".join(QUESTION.replace("12", "7", 1).split("Later Ada gives"))
    out = found(spark, [
        "intro words " + QUESTION + " and an end", other, mixed, QUESTION[:60], None, "", "name the CAPITAL",
        "Name the capital of this and that", ("filler words of no account " * 9000) + QUESTION.upper(),
    ])
    assert out[0, 1] == (1.0, True) or out[0, 1][0] > 0.9
    assert out[1, 1] == (1.0, False)
    assert out[6, 4] == (1.0, True)
    assert (2, 1) not in out or out[2, 1][0] < 1
    assert {d for d, _ in out} <= {0, 1, 2, 6, 8}


def test_inconsistent_values_do_not_match(spark):
    item = "the train from Ulm to Bonn left when the other train from Ulm was late again"
    assert found(spark, [item.replace("Ulm", "Rome")], [(1, item)]) == {(0, 1): (1.0, False)}
    changed = item.replace("Ulm", "Rome", 1).replace("Ulm", "Oslo")
    assert found(spark, [changed], [(1, item)]) == {}


def test_items_of_hardly_more_than_placeholders(spark):
    series = "3 9 27 81 243 729 2187 6561 19683 59049"
    names = "meet Ada Bob Cleo Dan Eve Finn Gus Hal Ida Jon"
    german = "Am Morgen bringt der Bauer seine Kartoffeln zum Markt und kauft Brot beim Bäcker im Dorf"
    items = [(1, series), (2, names), (3, german)]
    out = found(spark, ["so it goes on " + series + " and further", names, german.lower(), "x " + german.upper(), series.replace("3", "4")], items)
    assert out == {(0, 1): (1.0, True), (1, 2): (1.0, True), (2, 3): (1.0, True), (3, 3): (1.0, True)}


def test_one_contradiction_does_not_hide_the_rest(spark):
    item = "In town Ada has 5 apples and 5 pears and Ada wants to give Cleo all fruit that Ada can carry so Cleo thanks Ada for it"
    other = item.replace("5", "7", 1).replace("5", "3").replace("Ada", "Bob").replace("Cleo", "Dan")
    assert found(spark, [other], [(1, item)]) == {(0, 1): (0.75, False)}


def test_short_items_within_documents(spark):
    items = [(1, "What is the capital of France?"), (2, "How many kg does Ada carry home"), (3, "How many kg of rice does Ada carry")]
    out = found(spark, [
        "Here is one more for you all: What is the capital of France? It is Paris.",
        "one more for you all\nwhat is the capital of france\nit is paris",
        "What is the capital of France called by those who live there?",
        "they ask how many kg does Ada carry home from there",
        "so they ask How many pounds of rice does Bob carry",
    ], items)
    assert out == {(0, 1): (1.0, True), (1, 1): (1.0, True), (3, 2): (1.0, True), (4, 3): (1.0, False)}


def test_long_quotes_of_longer_items(spark):
    words = [f"w{i}x" for i in range(500)]
    passage = " ".join(words)
    out = found(spark, ["so " + " ".join(words[100:300]) + " end", " ".join(words[100:140]), " ".join(words[100:150])], [(1, passage)])
    assert set(out) == {(0, 1), (2, 1)} and all(share < 0.5 and verbatim for share, verbatim in out.values())


def test_sample_leaks(spark, sf001):
    squeeze = lambda t: re.sub(r"\s+", " ", t or "").lower()
    docs = {r.doc_id: squeeze(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: squeeze(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    planted = {(d, i) for d, t in docs.items() for i, q in items.items() if q in t}
    assert planted and {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(spark, sf001).collect()} == planted


def test_removal_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, QUESTION, 0.5), (1, QUESTION, 0.5), (2, None, 1.0), (None, QUESTION, 2.0)], "doc_id long, text string, covered double")
    items = spark.createDataFrame([(9, QUESTION)], "item_id long, text string")
    kept = contamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.covered for r in kept.collect()) == [1.0, 2.0]
    assert contamination.without_contaminated(docs, items.limit(0)).count() == 4
    assert contamination.contaminated(docs.limit(0), items).count() == 0
