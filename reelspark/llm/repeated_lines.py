"""Dropping lines that many documents share, such as menus, notices and licences.

An exact table counts the documents of every line. Cuckoo filters over the frequent
lines, one per shard of the table, are small enough to send to every worker, so texts
are rewritten where they lie and are never shuffled. A filter may take a rare line for
a frequent one; as the table knows all lines, those few are found when the filter is
made and listed with it, and answers are exact.

Documents can be added and removed later: counts go up and down, and only lines that
cross the threshold enter or leave the filters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import bound_batches, read, settled, with_columns

LEAST_DOCUMENTS = 10
SPACE = b" \t\n\v\f\r"

LEAST_SHARD_BITS = 7
LINES_PER_SHARD = 100_000
SENT_BYTES = 64 * 1024 * 1024  # filters sent to the workers at one time

FILTERS = "shard int, bits int, tables array<binary>, mistaken array<binary>"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: 128 bits of the line without outer space and case;
    empty for an empty line."""
    bare = line.strip(SPACE).lower()
    return xxhash.xxh3_128_digest(bare) if bare else b""


class CuckooFilter:
    """A set of keys by 16-bit fingerprints, four to a bucket and two buckets a key.

    A key that finds no room goes into a further table of twice the size."""

    SLOTS, KICKS = 4, 200

    def __init__(self, tables: list[bytes] = (), expected: int = 0):
        self.tables = [np.frombuffer(t, np.uint16).copy() for t in tables] or [self._empty(expected)]
        self._views = [memoryview(t) for t in self.tables]

    def _empty(self, expected: int) -> np.ndarray:
        return np.zeros(self.SLOTS << max(2, math.ceil(math.log2(max(1, expected) / (0.9 * self.SLOTS)))), np.uint16)

    def _places(self, key: bytes, table) -> tuple[int, int, int]:
        print_ = int.from_bytes(key[8:10], "little") or 1
        mask = len(table) // self.SLOTS - 1
        first = int.from_bytes(key[10:], "little") & mask
        return print_, first, self._other(first, print_, mask)

    @staticmethod
    def _other(bucket: int, print_: int, mask: int) -> int:
        return (bucket ^ (print_ * 0x5BD1E995 >> 5)) & mask

    def _slot(self, table, bucket: int, print_: int) -> int:
        start = bucket * self.SLOTS
        for at in range(start, start + self.SLOTS):
            if table[at] == print_:
                return at
        return -1

    def add(self, key: bytes) -> None:
        table = self._views[-1]
        print_, first, second = self._places(key, table)
        mask = len(table) // self.SLOTS - 1
        moved, bucket = [], first
        for kick in range(self.KICKS):
            for b in (first, second) if kick == 0 else (bucket,):
                if (at := self._slot(table, b, 0)) >= 0:
                    table[at] = print_
                    return
            at = bucket * self.SLOTS + kick % self.SLOTS
            moved.append((at, table[at]))
            print_, table[at] = table[at], print_
            bucket = self._other(bucket, print_, mask)
        for at, was in reversed(moved):  # no room: as it was, and the key goes into a new table
            table[at] = was
        self.tables.append(np.zeros(2 * len(table), np.uint16))
        self._views.append(memoryview(self.tables[-1]))
        self.add(key)

    def remove(self, key: bytes) -> None:
        """Take out a key that was added."""
        for table in self._views:
            print_, *buckets = self._places(key, table)
            for bucket in buckets:
                if (at := self._slot(table, bucket, print_)) >= 0:
                    table[at] = 0
                    return

    def __contains__(self, key: bytes) -> bool:
        for table in self._views:
            print_, first, second = self._places(key, table)
            if self._slot(table, first, print_) >= 0 or self._slot(table, second, print_) >= 0:
                return True
        return False


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [k for text in batch.column(0).to_pylist() for k in {line_key(x) for x in (text or b"").split(b"\n")} if k]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], names=["key"])


def line_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(`key`, `n`): in how many documents each line that isn't empty stands."""
    bound_batches(docs.sparkSession)
    keys = docs.select(F.col(text).cast("binary")).mapInArrow(_keys, "key binary")
    return keys.groupBy("key").agg(F.count("*").alias("n"))


def changed_counts(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None, text: str = "text") -> DataFrame:
    """`counts` after documents came and went, with the count before as `was`.

    Removing documents undoes adding them."""
    parts = [counts.select("key", "n", F.col("n").alias("was"))]
    parts += [line_counts(d, text).select("key", F.col("n") * sign, F.lit(0)) for d, sign in ((added, 1), (removed, -1)) if d is not None]
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    return together.groupBy("key").agg(F.sum("n").alias("n"), F.sum("was").alias("was")).where("n > 0 or was > 0")


def line_filters(counts: DataFrame, least: int = LEAST_DOCUMENTS, earlier: DataFrame | None = None) -> DataFrame:
    """FILTERS over the lines of at least `least` documents, one row per shard.

    With `earlier` filters and counts from `changed_counts`, only lines that crossed
    the threshold are added or removed."""
    if earlier is None:
        counts = counts.select("key", "n", F.lit(0).alias("was"))
        bits = max(LEAST_SHARD_BITS, math.ceil(math.log2(max(1, counts.count()) / LINES_PER_SHARD)))
        earlier = counts.sparkSession.createDataFrame([], FILTERS)
    else:
        bits = earlier.agg(F.max("bits").alias("b")).first().b or LEAST_SHARD_BITS

    def refreshed(rows: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        now, before = rows["n"] >= least, rows["was"] >= least
        tables = list(old["tables"].iloc[0]) if len(old) else []
        frequent = CuckooFilter(tables, int(now.sum()))
        for key in rows["key"][now & ~before]:
            frequent.add(key)
        gone = rows["key"][before & ~now]
        for key in gone:
            frequent.remove(key)
        for key in rows["key"][now] if len(gone) else ():
            if key not in frequent:  # a removed line had the same fingerprint
                frequent.add(key)
        mistaken = [k for k in rows["key"][~now] if k in frequent]
        shard = rows["shard"].iloc[0] if len(rows) else old["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "bits": [bits], "tables": [[t.tobytes() for t in frequent.tables]], "mistaken": [mistaken]})

    sharded = counts.withColumn("shard", F.shiftright(F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long"), 32 - bits).cast("int"))
    return sharded.groupBy("shard").cogroup(earlier.groupBy("shard")).applyInPandas(refreshed, FILTERS)


def _marked(docs: DataFrame, filters: list) -> DataFrame:
    """`docs` (`_text` as bytes, `_drop`) with the numbers of the lines in `filters` added to `_drop`."""
    sent = docs.sparkSession.sparkContext.broadcast(
        {r.shard: (r.bits, [bytes(t) for t in r.tables], frozenset(map(bytes, r.mistaken))) for r in filters}
    )

    def mark(batches):
        known = {shard: (CuckooFilter(tables), mistaken) for shard, (_, tables, mistaken) in sent.value.items()}
        shift = 32 - next(iter(sent.value.values()))[0] if known else 0

        def frequent(line: bytes) -> bool:
            key = line_key(line)
            held = key and known.get(int.from_bytes(key[:4], "big") >> shift)
            return bool(held) and key in held[0] and key not in held[1]

        for batch in batches:
            at = batch.schema.get_field_index("_drop")
            texts = batch.column("_text").to_pylist()
            drop = [
                [*old, *(i for i, line in enumerate((text or b"").split(b"\n")) if frequent(line))]
                for text, old in zip(texts, batch.column(at).to_pylist())
            ]
            yield batch.set_column(at, "_drop", pa.array(drop, pa.list_(pa.int32())))

    return docs.mapInArrow(mark, docs.schema)


def drop_frequent_lines(docs: DataFrame, filters: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the lines that `filters` hold, with `n_lines` and `n_dropped` (long).

    The filters must come from counts that include these documents. Other lines stay
    as they are, in order, joined by line feeds; a text all of whose lines go becomes
    empty. A null text stays null and counts as one empty line; empty lines always
    stay. Columns of the input named `n_lines` or `n_dropped` are replaced.

    Filters beyond SENT_BYTES are applied in turn, so a worker's memory is bounded."""
    bound_batches(docs.sparkSession)
    filters = settled(filters)
    sizes = filters.select("shard", (F.aggregate("tables", F.lit(0), lambda a, t: a + F.octet_length(t)) + 80 * F.size("mistaken") + 200).cast("long").alias("size"))
    turns = max(1, math.ceil((sizes.agg(F.sum("size").alias("s")).first().s or 0) / SENT_BYTES))
    marked = docs.withColumns({"_text": F.col(text).cast("binary"), "_drop": F.expr("cast(array() as array<int>)")})
    for turn in range(turns):
        marked = _marked(marked, filters.where(F.pmod("shard", F.lit(turns)) == turn).collect())
        if turns > 1:
            marked = settled(marked)
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_drop", i)), "\n")
    columns = {
        text: F.when(F.size("_drop") == 0, F.col(text)).otherwise(kept),
        "n_lines": F.size(lines).cast("long"), "n_dropped": F.size("_drop").cast("long"),
    }
    out = with_columns(marked, {f"_out_{name}": value for name, value in columns.items()})
    plain = [c for c in docs.columns if c.lower() not in {"n_lines", "n_dropped"}]
    return out.select(
        *[F.col(f"_out_{text}").alias(text) if c == text else F.col(f"`{c}`") for c in plain],
        F.col("_out_n_lines").alias("n_lines"), F.col("_out_n_dropped").alias("n_dropped"),
    )


def without_frequent_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, text: str = "text") -> DataFrame:
    """`docs` without the lines that stand in at least `least` of them."""
    return drop_frequent_lines(docs, line_filters(settled(line_counts(docs, text)), least), text)


def documents_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many went, and the digest of what is left."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return without_frequent_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
