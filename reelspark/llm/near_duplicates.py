"""Near-duplicate documents: shingle sets with a Jaccard similarity of 0.75 or more.

Candidates come from tensored banding. Two small collections of half keys, each
made of a few minhashes, stand for many table keys: every pair of a half key from the
first with one from the second is one. 2 x 16 half keys of 3 minhashes (96 in all)
give 256 tables of 6, which would take 1,536 minhashes one by one. Two documents meet
in a table when they share a half key on both sides; half keys that only one document has
are dropped before pairs of them are formed.

Candidates are confirmed on their full shingle sets. The documents of a table key are first
compared with a few heads among them, which joins large groups of copies without comparing
all their pairs. Only in tables that this leaves in several components are documents
compared with each other, and only across components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import bound_batches, maybe_among, read, settled
from reelspark.llm.graph import components
from reelspark.llm.words import WordHashes, scrambled, shingles

SIMILAR_PERCENT = 75

# A pair at 0.75 shares no half key of one side with a chance of (1 - 0.75**3)**16,
# 0.00015; at 0.8 it is 0.00001.
HALF_KEYS, HALF_ROWS = 16, 3
MINHASHES = 2 * HALF_KEYS * HALF_ROWS

# A parity sketch has a bit for each hash place, set if an odd number of shingles fall
# there. Two sketches differ in at most as many bits as the sets differ in shingles.
# Sets over SKETCHED shingles are thinned by halves first.
SKETCH_BITS, SKETCHED = 1024, 256
_LONGS = SKETCH_BITS // 64

# A document is first compared with this many others of each of its half keys.
HEADS = 3

_FACTORS = scrambled(np.arange(1, MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 2048

SIGNATURE = (
    "doc_id long, n_shingles long, set_sum long, set_mix long, first array<long>, second array<long>, halvings int, sketch array<long>"
)


def minhashes(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of MINHASHES orders."""
    least = np.full(MINHASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(values), _BLOCK):  # long texts in blocks that fit the cache
        np.minimum(least, (_FACTORS[:, None] * values[None, i : i + _BLOCK]).min(axis=1), out=least)
    return least


def parity_sketch(values: np.ndarray, halvings: int) -> np.ndarray:
    """The sketch of the 1 in 2**halvings values that are smallest by their leading bits."""
    kept = values[(values >> np.uint64(32)) < np.uint64(2**32 >> halvings)]
    odd = np.bincount((kept & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signature(values: np.ndarray) -> tuple:
    """What a document's shingle set is matched by, in the order of SIGNATURE."""
    rows = scrambled(minhashes(values)).reshape(2 * HALF_KEYS, HALF_ROWS)
    halves = np.arange(1, 2 * HALF_KEYS + 1, dtype=np.uint64)
    for i in range(HALF_ROWS):
        halves = scrambled(halves + rows[:, i])
    signed = halves.view(np.int64)
    sums = np.array([values.sum(dtype=np.uint64), scrambled(values).sum(dtype=np.uint64)]).view(np.int64)
    halvings = ((len(values) - 1) // SKETCHED).bit_length()
    sketch = np.concatenate([parity_sketch(values, halvings), parity_sketch(values, halvings + 1)])
    return len(values), int(sums[0]), int(sums[1]), signed[:HALF_KEYS], signed[HALF_KEYS:], halvings, sketch


def _signatures(batches):
    known = WordHashes()
    for batch in batches:
        made = [signature(s) if len(s := shingles(t, known)) else (0, 0, 0, [], [], 0, []) for t in batch.column(1).to_pylist()]
        columns = list(zip(*made)) or [()] * 7
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.int32(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            names=[f.split()[0] for f in SIGNATURE.split(", ")],
        )


def _sets(batches):
    known = WordHashes()
    for batch in batches:
        sets = [shingles(t, known).view(np.int64) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _similar(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= SIMILAR_PERCENT * (a + b - common)


def _plausible(n: str, halvings: str, sketch: str, n2: str, halvings2: str, sketch2: str) -> Column:
    """Whether two sets may be similar, by size and sketch.

    Never wrong about sets that weren't thinned. Of thinned ones, the difference of a
    similar pair seems too large by five standard deviations at most."""
    more = F.greatest(halvings, halvings2)  # sizes that fit are at most one halving apart

    def part(of: str, halved: str) -> Column:
        return F.slice(of, F.when(F.col(halved) < more, _LONGS + 1).otherwise(1), _LONGS)

    differ = F.aggregate(F.zip_with(part(sketch, halvings), part(sketch2, halvings2), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, bits: n + bits)
    most = (F.col(n) + F.col(n2)) * ((100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT)) / F.pow(F.lit(2.0), more)
    return _similar(F.least(n, n2), F.col(n), F.col(n2)) & (differ <= most + F.when(more > 0, 5 * F.sqrt(most)).otherwise(0.001))


def _candidates(pairs: DataFrame, about: DataFrame) -> DataFrame:
    """Those of `pairs` (`a`, `b`) that may be similar by what `about` says of them."""
    return (
        pairs.join(about.toDF("a", "n", "l", "s"), "a").join(about.toDF("b", "n2", "l2", "s2"), "b")
        .where(_plausible("n", "l", "s", "n2", "l2", "s2")).select("a", "b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of `pairs` (`a`, `b`) that are similar by their full shingle sets."""
    return (
        pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
        .where(_similar(F.size(F.array_intersect("_a", "_b")), F.size("_a"), F.size("_b")))
        .select("a", "b")
    )


def _shared(rows: DataFrame, by: str) -> DataFrame:
    """Rows of `rows` (`id`, `by`) whose `by` occurs with several ids."""
    several = settled(rows.groupBy(by).agg(F.min("id").alias("_lo"), F.max("id").alias("_hi")).where("_lo < _hi").select(by))
    return rows.join(several, by)


def table_keys(documents: DataFrame) -> DataFrame:
    """(`id`, `half`, `key`): the table keys that several of `documents` share, each with
    its half key of the first collection. `documents` has `id` and the two collections,
    `first` and `second`."""
    firsts = _shared(documents.select("id", F.explode("first").alias("half")), "half")
    seconds = _shared(documents.select("id", F.explode("second").alias("half2")), "half2")
    return _shared(firsts.join(seconds, "id").select("id", "half", F.xxhash64("half", "half2").alias("key")), "key").select("id", "half", "key")


def _head_pairs(keyed: DataFrame) -> DataFrame:
    """(`a`, `b`): each document with heads of its table keys. A key has HEADS, the first
    of its documents in as many random orders. Of all heads that a document meets under
    one half key, the first of each order counts."""
    first_by = [F.min(F.struct(F.xxhash64(F.lit(i), "id").alias("at"), "id")).alias(f"_head{i}") for i in range(HEADS)]
    of_key = settled(keyed.groupBy("key").agg(*first_by))
    met = keyed.join(of_key, "key").groupBy("id", "half").agg(*[F.min(f"_head{i}").alias(f"_head{i}") for i in range(HEADS)])
    heads = F.explode(F.array(*[F.col(f"_head{i}.id") for i in range(HEADS)]))
    return met.select(F.col("id").alias("a"), heads.alias("b")).where("a <> b").distinct()


def _likely_across(keyed: DataFrame, documents: DataFrame, found: DataFrame) -> DataFrame:
    """(`a`, `b`): documents that share a table key, may be similar, and are in different
    components by `found`."""
    placed = keyed.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = placed.groupBy("key").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi")).where("_lo < _hi")
    apart = settled(placed.join(several.select("key"), "key").select("id", "component", "half").distinct().join(documents, "id"))
    # A pair can share many table keys; it is taken at its smallest common half key.
    columns = ["half", "component", "n_shingles", "halvings", "sketch", "first", "second"]
    one = apart.select("id", *columns).toDF("a", "half", "component1", "n", "l", "s", "first1", "second1")
    other = apart.select("id", *columns).toDF("b", "half2", "component2", "n2", "l2", "s2", "first2", "second2")
    met_once = (F.array_min(F.array_intersect("first1", "first2")) == F.col("half")) & F.arrays_overlap("second1", "second2")
    apart_still = F.col("component1") < F.col("component2")
    return one.join(other, (F.col("half") == F.col("half2")) & apart_still & _plausible("n", "l", "s", "n2", "l2", "s2") & met_once).select("a", "b")


def near_duplicate_groups(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """The component of each document that is similar to another, as `components` gives
    it; `texts` has (`id`, `text`) as bytes."""
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_sum", "set_mix"]
    # Stored, so that adaptive skew handling can split a large group of copies in the join.
    firsts = settled(filled.groupBy(*same).agg(F.min("doc_id").alias("one")))
    links = settled(filled.join(firsts, same).where("doc_id <> one").select(F.col("doc_id").alias("a"), F.col("one").alias("b")))
    distinct = settled(
        filled.join(firsts.select(F.col("one").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id")
    )
    about = distinct.select("id", "n_shingles", "halvings", "sketch")
    keyed = settled(table_keys(distinct))
    sets = settled(maybe_among(texts, "id", keyed.select("id").distinct()).mapInArrow(_sets, "id long, shingles array<long>"))
    links = links.union(settled(_confirmed(_candidates(_head_pairs(keyed), about), sets)))
    found = components(links)
    missed = settled(_confirmed(_likely_across(keyed, distinct, found.withColumnRenamed("node", "id")), sets))
    return found if missed.isEmpty() else components(found.toDF("a", "b").union(missed))


def near_duplicate_components(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_shingles` (long), `component_id` (the smallest id
    reachable over links) and `kept` (whether that is the row's own id).

    Texts of fewer than five words are one shingle. Null, empty and blank texts have
    none and link with nothing. Rows that repeat an id stand for one document and get
    the same component. A row without an id links with nothing: its component is
    null, and it is kept. No rows in, none out."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    signatures = settled(texts.mapInArrow(_signatures, SIGNATURE))
    found = near_duplicate_groups(signatures, texts)
    return (
        signatures.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with one document of each group of near duplicates: the smallest id.

    Rows that repeat a kept id are left as they are."""
    dropped = near_duplicate_components(docs, text, key).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_components(read(spark, folder, "documents"))
