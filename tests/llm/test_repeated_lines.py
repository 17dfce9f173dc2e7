"""Frequent lines against a plain count, and counts that go back to where they were."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from reelspark.llm import repeated_lines


def key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def brute_force(texts, least):
    split = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in split for k in {key(x) for x in lines} if k)
    kept = [[x for x in lines if seen[key(x)] < least] for lines in split]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(split, kept)]


def test_sample_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        expected = {
            (r.doc_id, n, dropped, hashlib.sha256(text.encode()).hexdigest())
            for r, (n, dropped, text) in zip(rows, brute_force([r.text for r in rows], 10))
        }
        out = {tuple(r) for r in repeated_lines.documents_without_frequent_lines(spark, folder).collect()}
        assert out == expected and any(r[2] for r in out)


def test_odd_rows(spark):
    texts = [None, "", "\n\n", " Home\nfirst", "home\v\nfirst \n", "HOME\n" + "long line " * 20000, "É", "é", "home\nhome"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    out = repeated_lines.without_frequent_lines(docs, 3)
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    rows = sorted(out.collect())
    assert [(r.n_lines, r.n_dropped, r.text or "") for r in rows] == brute_force(texts, 3)
    assert rows[0].text is None
    assert repeated_lines.without_frequent_lines(docs.limit(0)).count() == 0


def test_removing_documents_undoes_adding_them(spark):
    def docs(*texts):
        return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")

    def kept(filters):
        return [r.text for r in sorted(repeated_lines.drop_frequent_lines(first, filters).collect())]

    first, second = docs("a\nb", "a\nc", "b\nd"), docs("b\nc", "c", "d\na")
    counts = repeated_lines.line_counts(first)
    filters = repeated_lines.line_filters(counts, 3)
    assert kept(filters) == ["a\nb", "a\nc", "b\nd"]
    more = repeated_lines.changed_counts(counts, added=second)
    grown = repeated_lines.line_filters(more, 3, filters)
    assert kept(grown) == ["", "", "d"]
    back = repeated_lines.changed_counts(more, removed=second)
    assert kept(repeated_lines.line_filters(back, 3, grown)) == ["a\nb", "a\nc", "b\nd"]
    assert {(bytes(r.key), r.n) for r in back.where("n > 0").collect()} == {(bytes(r.key), r.n) for r in counts.collect()}


def test_cuckoo_filter_holds_all_it_was_given():
    rng = random.Random(1)
    keys = [rng.randbytes(16) for _ in range(5000)]
    held = repeated_lines.CuckooFilter(expected=1000)
    for k in keys:
        held.add(k)
    assert all(k in held for k in keys) and len(held.tables) > 1
    for k in keys[:2500]:
        held.remove(k)
    assert all(k in held for k in keys[2500:])
    assert sum(k in held for k in keys[:2500]) < 25


def test_removal_keeps_lines_with_equal_fingerprints(spark):
    def key(number, print_, bucket):
        return bytes(4) + number.to_bytes(4, "big") + print_.to_bytes(2, "little") + bucket.to_bytes(6, "little")

    # Equal fingerprints in the same bucket of the first table, but not of the second.
    stays, goes = key(1, 2, 0), key(2, 2, 4)
    others = [key(i, i, i) for i in range(10, 40)]
    filters, before = None, {}
    for now in ({stays: 10}, dict.fromkeys([stays, *others], 10), dict.fromkeys([stays, *others, goes], 10), {**dict.fromkeys([stays, *others], 10), goes: 1}):
        counts = spark.createDataFrame([(bytearray(k), n, before.get(k, 0)) for k, n in now.items()], "key binary, n long, was long")
        filters = repeated_lines.line_filters(counts, earlier=filters).checkpoint()
        before = now
    row = filters.first()
    held = repeated_lines.CuckooFilter(row.tables)
    assert len(row.tables) > 1 and all(k in held for k in [stays, *others])
    assert goes not in held or goes in map(bytes, row.mistaken)


def test_missing_texts_are_one_line_in_any_mode(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a\n\nb")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            out = repeated_lines.without_frequent_lines(rows).collect()
            assert {r.doc_id: (r.text, r.n_lines) for r in out} == {1: (None, 1), 2: ("", 1), 3: ("a\n\nb", 3)}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
