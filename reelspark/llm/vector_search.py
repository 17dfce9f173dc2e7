"""Exact top results by inner product over whole-number vectors.

Vectors lie in blocks, each an impact-ordered index: its postings are split into
segments by the size of their impact. Scores build up segment by segment, largest
impacts first, for a block of queries at once. What the remaining segments can still add
or take is bounded by the product of the norms of what is left, so the search ends as
soon as few vectors can still be among the best; those are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.llm.frames import read, settled

TOP = 20
SCALE = 64

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
RUN_BLOCKS = 8  # blocks that one task searches in a row, carrying the best so far
SEGMENT_FROM = (12, 6, 3, 0)  # least absolute impact of each segment
FEW = 4  # times the wanted number of results, per query


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component x, as long; null for a null vector and for
    one with null, infinite or undefined components."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


class ImpactIndex:
    """Vectors (rows) with their ids, cut into segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        impact = np.abs(vectors)
        self.segments, self.left = [], []
        above = np.iinfo(np.int64).max
        for least in SEGMENT_FROM:
            self.segments.append(np.where((impact >= least) & (impact <= above), vectors, 0))
            rest = np.where(impact < least, vectors, 0).astype(np.float64)
            self.left.append(np.sqrt((rest * rest).sum(axis=1)) * (1 + 1e-9))
            above = least - 1

    def possible(self, queries: np.ndarray, top: int, at_least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of all that may be among the `top` of each query, given
        that only scores from `at_least` count. Rows that tie with the last are included."""
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        largest = norms.max(initial=0) * np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        wanted = queries.astype(kind)
        if kind is np.int64:  # beyond what floating point adds exactly
            scores = wanted @ self.vectors.T
            rows, columns = np.nonzero(scores >= at_least[:, None])
            return rows, columns, scores[rows, columns]
        scores = np.zeros((len(queries), len(self.ids)), kind)
        may = np.ones(scores.shape, bool)
        for segment, left in zip(self.segments, self.left):
            if not segment.any():
                continue
            scores += wanted @ segment.T.astype(kind)
            open_ = norms[:, None] * left
            least = at_least
            if len(self.ids) > top:
                least = np.maximum(least, np.partition(scores - open_, -top, axis=1)[:, -top])
            may = scores + open_ >= least[:, None] - 1e-3  # scores are whole numbers
            if may.sum() <= FEW * top * len(queries):
                break
        rows, columns = np.nonzero(may)
        exact = np.empty(len(rows), np.int64)
        for i in range(0, len(rows), 1 << 16):
            part = slice(i, i + (1 << 16))
            exact[part] = np.einsum("ij,ij->i", queries[rows[part]], self.vectors[columns[part]])
        return rows, columns, exact


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int):
    """The `top` of each row: highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < top], ids[place < top], scores[place < top]


def _blocks(vectors: DataFrame, n: int, size: int, width: int, name: str) -> DataFrame:
    """Vectors packed into rows of about `size`: their ids and components as bytes."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.zeros((len(rows), width), np.int64)
        for i, v in enumerate(rows["vector"]):
            packed[i, : len(v)] = v
        return pd.DataFrame({name: [rows["block"].iloc[0]], f"{name}_ids": [rows["id"].to_numpy(np.int64).tobytes()], f"{name}_data": [packed.tobytes()]})

    block = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(n / size)))).cast("int")
    return vectors.withColumn("block", block).groupBy("block").applyInPandas(pack, f"{name} int, {name}_ids binary, {name}_data binary")


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Per query the `top` other vectors by inner product: `query_id`, `rank` (from 1),
    `vec_id`, `score` (long); all others, if there are fewer.

    Both inputs have `id` (long) and `vector` (array of long). Rows with a null id or
    vector take no part. Ties go to the smaller id. Shorter vectors count as filled up
    with zeros. Rows that repeat a query's id make one query; vectors with that id are
    never among its results. Sums are right as far as they fit a long."""
    used = settled(vectors.select("id", "vector").where("id is not null and vector is not null"))
    asked = settled(queries.where("vector is not null").groupBy("id").agg(F.min("vector").alias("vector")).where("id is not null"))
    # Of equal vectors only the smallest ids can be results; one may be the query's own.
    copies = Window.partitionBy("vector").orderBy("id")
    used = used.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= top + 1).drop("_copy")
    n, width = used.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    m, query_width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, query_width, 1)
    runs = max(1, math.ceil(n / BLOCK_VECTORS / RUN_BLOCKS))
    query_blocks = max(1, math.ceil(m / BLOCK_QUERIES))

    def search(batches):
        now, best, ids, wanted = None, None, None, None

        def results():
            if best is None:
                return
            rows, found, scores = best
            keep = ids[rows] != found
            yield pa.RecordBatch.from_pydict({"query_id": ids[rows[keep]], "vec_id": found[keep], "score": scores[keep]})

        for batch in batches:
            for r in batch.to_pylist():
                if (r["q"], r["run"]) != now:
                    yield from results()
                    now, best = (r["q"], r["run"]), (np.zeros(0, np.int64),) * 3
                    ids = np.frombuffer(r["q_ids"], np.int64)
                    wanted = np.frombuffer(r["q_data"], np.int64).reshape(len(ids), width)
                own = np.frombuffer(r["v_ids"], np.int64)
                index = ImpactIndex(own, np.frombuffer(r["v_data"], np.int64).reshape(len(own), width))
                at_least = np.full(len(ids), np.iinfo(np.int64).min, np.float64)
                last = np.bincount(best[0], minlength=len(ids)).cumsum() - 1
                full = np.bincount(best[0], minlength=len(ids)) > top
                at_least[full] = best[2][last[full]]
                rows, columns, scores = index.possible(wanted, top + 1, at_least)
                joined = zip(best, (rows, own[columns], scores))
                best = _best(*(np.concatenate(pair) for pair in joined), top + 1)
        yield from results()

    index = _blocks(used, n, BLOCK_VECTORS, width, "v").withColumn("run", F.pmod("v", F.lit(runs)))
    pairs = (
        index.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        .join(_blocks(asked, m, BLOCK_QUERIES, width, "q"), "q")
        .repartition(min(runs * query_blocks, 10_000), "q", "run").sortWithinPartitions("q", "run", "v")
    )
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best others for every twentieth embedding."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where("id % 20 = 0"))
