"""Dealing a corpus out to shards by a keyed permutation of its row numbers.

Every row gets a global number, a Feistel network permutes the numbers, and the
permuted number alone gives the row's shard and its slot there. Shards differ by
one row at most, slots have no gaps, and the same rows with the same seed always
land in the same places, however the input is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.llm.frames import read, with_columns

SHARDS = 40
FEISTEL_ROUNDS = 6

# Rows are numbered in buckets of their key's hash: at least 2**12 of them, and
# about ROWS_PER_BUCKET rows in each once there are more rows than that.
LEAST_BUCKET_BITS = 12
ROWS_PER_BUCKET = 100_000


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of `number` (0 to n-1) in a permutation of 0 to n-1.

    The network works on pairs (left, right) below a*b >= n with a and b close to
    the root of n. Fewer than a results are n or more; those are fed through the
    network again until they fall below n (cycle walking). A walk meets each such
    value once at most, so that many steps always suffice; where there are more
    than 64 such values, a walk of 64 steps has a chance under 2**-300."""
    a = math.isqrt(max(n, 1) - 1) + 1
    b = -(-max(n, 1) // a)

    def network(x: Column) -> Column:
        left, right = F.call_function("div", x, F.lit(b)), F.pmod(x, F.lit(b))
        for i in range(FEISTEL_ROUNDS):
            size = a if i % 2 == 0 else b
            mixed = F.pmod(F.xxhash64(F.lit(seed), F.lit(i), right), F.lit(size))
            left, right = right, F.pmod(left + mixed, F.lit(size))
        return left * F.lit(b) + right

    steps = min(a * b - n, 64)
    first = network(number)
    if steps <= 0:
        return first
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), first,
        lambda x, _: F.when(x < n, x).otherwise(network(x)),
    )


def numbered(rows: DataFrame, key: str, n: int, column: str) -> DataFrame:
    """`rows` with their global numbers 0 to n-1, in the order of the key's hash.

    Leading bits of the hash form buckets; a bucket's first number is the count of
    rows in all buckets before it, so no task sees more than its buckets."""
    bits = max(LEAST_BUCKET_BITS, math.ceil(math.log2(max(n, 1) / ROWS_PER_BUCKET)))
    hashed = F.xxhash64(F.col(f"`{key}`"))
    bucket = F.shiftrightunsigned(hashed, 64 - bits)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_rows"))
        .select(F.col("_bucket").alias("_start_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    hashable = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    within = Window.partitionBy("_bucket").orderBy("_hash", f"`{key}`", F.xxhash64(*hashable))
    return (
        rows.withColumns({"_hash": hashed, "_bucket": bucket})
        .withColumn("_at", F.row_number().over(within))
        .join(F.broadcast(starts), F.col("_bucket") == F.col("_start_of"))  # one row per bucket
        .withColumn(column, F.col("_start") + F.col("_at") - 1)
        .drop("_hash", "_bucket", "_at", "_start_of", "_start")
    )


def assign_shards(rows: DataFrame, shards: int = SHARDS, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """`rows` with `shard` (int, 0 to shards-1) and `slot` (long, from 0).

    `key` should tell rows apart. Rows that share a key, a null one included, are
    kept and take different slots, in the order of a hash of all their columns.
    Other columns may hold nulls. Columns of the input named `shard` or `slot` are
    replaced. No rows in, no rows out."""
    n = rows.count()
    placed = numbered(rows, key, n, "_number").withColumn("_place", permuted(F.col("_number"), n, seed))
    return with_columns(placed, {
        "shard": F.pmod("_place", F.lit(shards)).cast("int"),
        "slot": F.call_function("div", F.col("_place"), F.lit(shards)),
    }).drop("_number", "_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its files in the order of the slots."""
    (
        sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text.

    A null text has no bytes. Only these few columns are shuffled."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
