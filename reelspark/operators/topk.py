"""Exact top-k of dot products between two factor tables.

For every query vector (a user, or a seed film) the k candidate vectors with
the highest dot product are kept, exact ties going to the smaller candidate
id. No (query, candidate) pair is ever materialised as a row:

* queries are cut into row groups and candidates into column groups by a hash
  of their id; each (row group, column group) is a tile, scored by one task;
* the factor rows reach their tiles through one shuffle. Nothing is collected
  or broadcast, so neither table passes through the driver;
* a task holds its candidates as a dense float32 matrix within a size bound,
  streams its queries past it, and scores them with one BLAS matrix product
  per block of bounded size. Of each few neighbouring candidates only the highest
  score is compared with a query's k-th best so far; the others are looked at if it
  reaches that. A query is done once no vector left is long enough;
* each tile returns at most k rows per query, merged by a small window when
  there is more than one column group.

The number of groups follows from the sizes of both tables: more rows than
columns where queries abound, more columns where candidates do.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Task-side code of this module travels with the tasks, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest candidate matrix of one task, in bytes (also a session setting), and
# largest block of scores, in floats (it should stay in a core's cache).
DEFAULT_MATRIX_BYTES = 64 * 1024 * 1024
MATRIX_BYTES_CONF = "spark.reelspark.topk.matrixBytes"
TILE_FLOATS = 384 * 1024
TILE_ROWS = 384
# BLAS multiplies so many candidates at a time: it skips the packing of larger matrices,
# which takes longer than the product when vectors are this short.
AT_ONCE = 64
# Of so many neighbouring candidates only the highest score is compared at first.
GROUPED = 32

# Lengths are rounded; a bound made from them must not fall below a score.
ROUNDED_UP = np.float32(1.0001)

# A task scores at most about this many pairs, and at least so many unless
# there are fewer.
MOST_PAIRS = 1 << 35
LEAST_PAIRS = 1 << 22

TOPK_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType(), False),
    T.StructField("rank", T.IntegerType(), False),
    T.StructField("cand_id", T.LongType(), False),
    T.StructField("score", T.FloatType(), False),
])


def _matrix(ids: pa.Array, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ids int64, features float32 [n, rank]) from Arrow id and list columns."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    n = len(ids)
    id_array = np.asarray(ids.to_numpy(zero_copy_only=False), dtype=np.int64)
    if n == 0:
        return id_array, np.zeros((0, 0), dtype=np.float32)
    lengths = np.asarray(
        pa.compute.list_value_length(features).to_numpy(zero_copy_only=False)
    )
    width = int(lengths[0])
    if (lengths != width).any():
        raise ValueError("factor vectors must all have the same length")
    values = features.flatten().to_numpy(zero_copy_only=False)
    return id_array, np.asarray(values, dtype=np.float32).reshape(n, width)


def select_top(group: np.ndarray, tiebreak: np.ndarray, score: np.ndarray, k: int):
    """Order of the entries to keep: per `group`, the k best by score
    descending then `tiebreak` ascending; returns (indices, 0-based ranks)."""
    if len(group) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.lexsort((tiebreak, -score.astype(np.float64), group))
    g = group[order]
    starts = np.r_[0, np.flatnonzero(g[1:] != g[:-1]) + 1]
    lengths = np.diff(np.r_[starts, len(g)])
    pos = np.arange(len(g)) - np.repeat(starts, lengths)
    keep = pos < k
    return order[keep], pos[keep]


def tile_top(scores: np.ndarray, k: int):
    """Per row of a score tile, the columns that can be in its top k: all
    columns scoring at least the row's k-th largest value (ties included, so
    the exact tie-break can be applied afterwards). Returns (rows, cols)."""
    rows, cols = scores.shape
    if cols <= k:
        r, c = np.nonzero(np.ones_like(scores, dtype=bool))
        return r, c
    kth = np.partition(scores, cols - k, axis=1)[:, cols - k]
    return np.nonzero(scores >= kth[:, None])


class Grid(NamedTuple):
    """Row groups (of queries) and column groups (of candidates)."""

    rows: int
    columns: int


def tile_grid(queries: int, candidates: int, row_bytes: int, k: int, tasks: int, matrix_bytes: int) -> Grid:
    """The grid that moves the fewest bytes. Each query is copied to, and
    returns k results from, every column group; each candidate is copied to
    every row group. `tasks` is the parallelism wanted if the work allows it."""
    pairs = queries * candidates
    tiles = max(math.ceil(pairs / MOST_PAIRS), min(tasks, math.ceil(pairs / LEAST_PAIRS)))
    per_query, per_candidate = row_bytes + 16 * k, row_bytes
    best = math.sqrt(tiles * candidates * per_candidate / (queries * per_query))
    columns = max(math.ceil(candidates * row_bytes / matrix_bytes), min(tiles, round(best)), 1)
    return Grid(math.ceil(tiles / columns), columns)


def _excluded_places(excluded: pa.ListArray, cand_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of every excluded candidate of each query that is among `cand_ids`."""
    lengths = pa.compute.fill_null(pa.compute.list_value_length(excluded), 0).to_numpy(zero_copy_only=False)
    ids = excluded.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.searchsorted(cand_ids, ids)
    known = columns < len(cand_ids)
    known[known] = cand_ids[columns[known]] == ids[known]
    return rows[known], columns[known]


class _Candidates(NamedTuple):
    """A task's candidates, the longest vectors first: no score exceeds the product of
    two lengths, so a query is done once that falls below its k-th best score."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray
    sorted_ids: np.ndarray
    by_id: np.ndarray
    finite: bool

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> _Candidates:
        lengths = np.nan_to_num(np.linalg.norm(matrix, axis=1), nan=np.inf)
        order = np.lexsort((ids, -lengths))
        ids = ids[order]
        by_id = np.argsort(ids, kind="stable")
        return cls(ids, matrix[order], lengths[order], ids[by_id], by_id, bool(np.isfinite(lengths).all()))


def _products(cand: np.ndarray, queries: np.ndarray, out: np.ndarray) -> None:
    """The scores of candidates (rows) and queries (columns), into `out`."""
    parts = len(cand) // AT_ONCE
    whole = parts * AT_ONCE
    if parts:
        np.matmul(
            cand[:whole].reshape(parts, AT_ONCE, cand.shape[1]), queries, out=out[:whole].reshape(parts, AT_ONCE, queries.shape[1])
        )
    if whole < len(cand):
        np.matmul(cand[whole:], queries, out=out[whole:])


class _Found:
    """What a block of queries may keep: (row, candidate id, score), cut to the best k
    of each row from time to time."""

    def __init__(self):
        self.rows, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
        self.places = np.zeros(0, np.int64)
        self.new, self.added = [], 0

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.new.append((rows, ids, scores))
        self.added += len(rows)

    def cut(self, k: int, least: np.ndarray) -> None:
        """Keep the best `k` of each row and note the k-th score in `least`."""
        rows, ids, scores = (np.concatenate(x) for x in zip((self.rows, self.ids, self.scores), *self.new))
        best, self.places = select_top(rows, ids, scores, k)
        self.rows, self.ids, self.scores = rows[best], ids[best], scores[best]
        last = self.places == k - 1
        least[self.rows[last]] = self.scores[last]
        self.new, self.added = [], 0


def _group_size(columns: int, k: int) -> int:
    """How many candidates share one maximum: few enough that a tile has far more groups
    than `k`."""
    return max(1, min(GROUPED, columns // (4 * k)))


def _tile_kernel(k: int, tile_floats: int):
    """Scores one tile: its candidates come first, then its queries."""

    def best_of(q_ids, q, excluded, held):
        step_r = max(1, min(len(q_ids), TILE_ROWS, tile_floats))
        step_c = max(1, tile_floats // step_r)
        size = _group_size(step_c, k)
        step_c -= step_c % size
        scores = np.empty(step_r * step_c, np.float32)
        for r0 in range(0, len(q_ids), step_r):
            qa = q[r0:r0 + step_r]
            out_rows, out_columns = _excluded_places(excluded.slice(r0, len(qa)), held.sorted_ids)
            out_columns = held.by_id[out_columns]
            in_order = np.argsort(out_columns, kind="stable")
            out_rows, out_columns = out_rows[in_order], out_columns[in_order]
            lengths = np.linalg.norm(qa, axis=1) * ROUNDED_UP
            # Per query, a score that k candidates reach: only what reaches it can be kept.
            least = np.full(len(qa), -np.inf, np.float32)
            found = _Found()
            rows = np.arange(len(qa))
            turned = np.ascontiguousarray(qa.T)
            for c0 in range(0, len(held.ids), step_c):
                open_rows = lengths[rows] * held.lengths[c0] >= least[rows]
                if open_rows.sum() <= 0.75 * len(rows):
                    rows = rows[open_rows]
                    if not len(rows):
                        break
                    turned = np.ascontiguousarray(q[r0 + rows].T)
                cand = held.matrix[c0:c0 + step_c]
                groups = -(-len(cand) // size)
                tile = scores[:groups * size * len(rows)].reshape(groups * size, len(rows))
                _products(cand, turned, tile[:len(cand)])
                tile[len(cand):] = -np.inf
                if not held.finite:
                    np.copyto(tile, -np.inf, where=np.isnan(tile))
                first, last = np.searchsorted(out_columns, [c0, c0 + len(cand)])
                if first < last:
                    at = np.searchsorted(rows, out_rows[first:last])
                    known = at < len(rows)
                    known[known] = rows[at[known]] == out_rows[first:last][known]
                    tile[out_columns[first:last][known] - c0, at[known]] = -np.inf
                grouped = tile.reshape(groups, size, len(rows))
                highest = grouped.max(axis=1)
                if c0 == 0 and groups >= k:
                    least[rows] = np.partition(highest.T, groups - k, axis=1)[:, groups - k]
                of_row = least[rows]
                gg, rr = np.divmod(np.flatnonzero(highest >= of_row), len(rows))
                if len(rr):
                    reached = grouped[gg, :, rr]
                    hit, place = np.nonzero((reached >= of_row[rr][:, None]) & (reached > -np.inf))
                    found.add(rows[rr[hit]], held.ids[c0 + gg[hit] * size + place], reached[hit, place])
                if c0 == 0 or found.added > 2 * k * len(least):
                    found.cut(k, least)
            found.cut(k, least)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(q_ids[r0:r0 + step_r][found.rows], pa.int64()),
                    pa.array((found.places + 1).astype(np.int32), pa.int32()),
                    pa.array(found.ids, pa.int64()),
                    pa.array(found.scores, pa.float32()),
                ],
                names=["query_id", "rank", "cand_id", "score"],
            )

    def kernel(batches):
        parts, matrix = [], None
        for batch in batches:
            n_cand = int(np.count_nonzero(~np.asarray(batch.column("is_query").to_numpy(zero_copy_only=False), dtype=bool)))
            if n_cand:
                parts.append(_matrix(batch.column("id").slice(0, n_cand), batch.column("features").slice(0, n_cand)))
            queries = batch.slice(n_cand)
            if queries.num_rows == 0 or not parts:
                continue
            if matrix is None:
                matrix = _Candidates.of(np.concatenate([ids for ids, _ in parts]), np.concatenate([m for _, m in parts]))
                parts = [()]
            q_ids, q = _matrix(queries.column("id"), queries.column("features"))
            yield from best_of(q_ids, q, queries.column("excluded"), matrix)

    return kernel


def _merge(partials: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("cand_id"))
    return (
        partials.withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "cand_id", "score")
    )


def top_k_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_matrix_bytes: int | None = None,
    tile_floats: int = TILE_FLOATS,
) -> DataFrame:
    """For each row of `queries` (id, features), the `k` rows of `candidates`
    (id, features) with the highest dot product: columns query_id, rank
    (1..k), cand_id and score (float32). Exact ties go to the smaller
    candidate id. Queries with no candidates give no rows.

    A column `excluded` (array of ids) in `queries` names candidates that the
    query must not be given; the next best take their places.

    `max_matrix_bytes` defaults to the session setting
    ``spark.reelspark.topk.matrixBytes`` (64 MiB when unset)."""
    spark = queries.sparkSession
    # An empty list, not null: Spark goes over the nulls before a row again for every row
    # that it hands to Python.
    nothing = F.array().cast("array<bigint>")
    excluded = F.coalesce(F.col("excluded").cast("array<bigint>"), nothing) if "excluded" in queries.columns else nothing
    queries = queries.select("id", "features", excluded.alias("excluded"))
    candidates = candidates.select("id", "features", nothing.alias("excluded"))
    if max_matrix_bytes is None:
        max_matrix_bytes = int(spark.conf.get(MATRIX_BYTES_CONF, str(DEFAULT_MATRIX_BYTES)))
    # Row counts of both sides and the vector length, in one job.
    sides = (
        queries.select(F.lit(True).alias("is_query"), F.size("features").alias("d"))
        .unionByName(candidates.select(F.lit(False).alias("is_query"), F.size("features").alias("d")))
        .groupBy("is_query").agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("d")).collect()
    )
    sizes = {r["is_query"]: r for r in sides}
    if len(sizes) < 2 or k <= 0:
        return spark.createDataFrame([], TOPK_SCHEMA)
    row_bytes = 4 * int(sizes[False]["d"]) + 8
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grid = tile_grid(sizes[True]["n"], sizes[False]["n"], row_bytes, k, tasks, max_matrix_bytes)

    def group(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    placed = (
        queries.select("*", F.lit(True).alias("is_query"), group(grid.rows).alias("row"), every(grid.columns).alias("column"))
        .unionByName(candidates.select("*", F.lit(False).alias("is_query"), every(grid.rows).alias("row"), group(grid.columns).alias("column")))
    )
    tiles = placed.repartitionById(grid.rows * grid.columns, F.col("row") * grid.columns + F.col("column")).sortWithinPartitions("is_query")
    found = tiles.select("id", "features", "excluded", "is_query").mapInArrow(_tile_kernel(k, tile_floats), TOPK_SCHEMA)
    return found if grid.columns == 1 else _merge(found, k)
