"""Near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
import re

from reelspark.llm import near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for a, b in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def found(df):
    return {tuple(r) for r in df.collect()}


def test_chains_copies_and_near_misses(spark):
    rng = random.Random(5)  # made-up words
    vocabulary = [f"w{i}" for i in range(2000)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Only four words here"), (904, "only FOUR words\there"), (905, "É é"), (906, "é É")]
    for group in range(12):
        text = rng.choices(vocabulary, k=rng.choice([30, 200, 6000]))
        for copy in range(8):
            rows.append((group * 10 + copy, " ".join(text)))
            for _ in range(len(text) // rng.choice([12, 40, 60])):  # the next one differs from this
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(near_duplicates.near_duplicate_components(df)) == brute_force(rows)


def test_sample_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert found(near_duplicates.document_components(spark, folder)) == brute_force(rows)


def test_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, "a b c d e f", 1), (1, "a b c d e f", 2), (2, "A b c d e f", 3), (None, "a b c d e f", 4), (3, None, 5)],
        "doc_id long, text string, component_id long",
    )
    out = near_duplicates.near_duplicate_components(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in out) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    kept = near_duplicates.without_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.component_id for r in kept.collect()) == [1, 2, 4, 5]
    assert near_duplicates.near_duplicate_components(rows.limit(0)).count() == 0
