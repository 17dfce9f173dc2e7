"""Merkle trees and proofs against trees built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from reelspark.llm.manifest import STRETCH, leaf_digest, manifest, proof_digest, root_from


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climbed(nodes):
    """The root over some digests, and for each its siblings on the way there."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for i, leaves in enumerate(below[start : start + 16]):
                for leaf in leaves:
                    beside[leaf] += run[:i] + run[i + 1 :]
        below = [sum(below[i : i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def expected(leaves):
    """`leaves`: source to its leaves in order. Leaf to subroot, root and proof digest."""
    sources = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climbed(leaves[s]) for s in sources]
    root, upper = climbed([subroot for subroot, _ in trees])
    return {
        leaf: (subroot, root, digest(*own, *above))
        for source, (subroot, beside), above in zip(sources, trees, upper) for leaf, own in zip(leaves[source], beside)
    }


def written(found):
    names = ["leaf", "subroot", "root", "proof_digest"]
    return found.withColumn("proof_digest", proof_digest("proof")).select(*[F.lower(F.hex(n)).alias(n) for n in names])


def test_leaves_frame_their_values(spark):
    rows = spark.createDataFrame([(12, None, "é"), (None, "", "a:b")], "n long, s string, t string")
    assert [r[0].hex() for r in rows.select(leaf_digest(["n", "s", "t"])).collect()] == [digest("2:12-2:é"), digest("-0:3:a:b")]


def test_trees_of_all_shapes(spark):
    # Parts of one row, a full run, one more, and more than a stretch; a null part, and names that sort by bytes.
    sizes = {None: 1, "": 16, "Z": 17, "a": STRETCH + 1, "é": 273} | {f"s{i}": 1 + i % 3 for i in range(20)}
    rows = [(i, source) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").repartition(7)
    got = manifest(docs.withColumn("leaf", leaf_digest(["source", "doc_id"])))
    leaves = {
        s: [digest("-" if s is None else f"{len(s.encode())}:{s}", f"{len(str(i))}:{i}") for i in range(n)] for s, n in sizes.items()
    }
    assert {r.leaf: tuple(r)[1:] for r in written(got).collect()} == expected(leaves)
    checked = got.select((root_from("leaf", "proof") == F.col("root")).alias("same"), (root_from(leaf_digest(["doc_id"]), "proof") == F.col("root")).alias("wrong"))
    assert checked.distinct().collect() == [(True, False)]


def test_lone_repeated_and_missing_rows(spark):
    schema = "doc_id long, source string, text string, root string"
    one = spark.createDataFrame([(None, None, None, "replaced")], schema).withColumn("leaf", leaf_digest(["text"]))
    row = manifest(one).first()
    assert row.leaf == row.subroot == row.root == hashlib.sha256(b"-").digest() and row.proof == b""
    twice = spark.createDataFrame([(1, "s", "x", ""), (1, "s", "x", ""), (1, "s", "y", "")], schema).withColumn("leaf", leaf_digest(["text"]))
    found = manifest(twice)
    assert found.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]
    assert found.where(root_from("leaf", "proof") == F.col("root")).count() == 3
    assert manifest(twice.limit(0)).count() == 0
