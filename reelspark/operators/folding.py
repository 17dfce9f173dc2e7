"""Factor vectors for new users from their ratings, with the films' vectors fixed.

A user's vector minimises the training objective: squared errors plus the
regularisation weight times the number of ratings times the squared length. That is
a small linear system per user. Its sums can be built up in parts, so a user's rows
need not be in memory at once, and the systems are solved many at a time."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.factors import DEFAULT_REG, FactorModel
from reelspark.operators.joins import broadcast_if_bounded

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_AT_ONCE = 4096
DECIMALS = 6


class NormalEquations:
    """The sums that determine the vectors of some ids, in the order of the ids."""

    def __init__(self, ids: np.ndarray, count: np.ndarray, total: np.ndarray, features: np.ndarray):
        """From rows sorted by id: `count` ratings of a film with `features`, adding up to `total`."""
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        self.ids = ids[starts]
        self.count = np.add.reduceat(count, starts)
        self.squares = np.add.reduceat(count[:, None, None] * features[:, :, None] * features[:, None, :], starts)
        self.products = np.add.reduceat(total[:, None] * features, starts)

    def split(self, at: int) -> tuple["NormalEquations", "NormalEquations"]:
        parts = []
        for part in (slice(None, at), slice(at, None)):
            new = object.__new__(NormalEquations)
            new.ids, new.count, new.squares, new.products = (x[part] for x in (self.ids, self.count, self.squares, self.products))
            parts.append(new)
        return parts[0], parts[1]

    def add_to_first(self, other: "NormalEquations") -> None:
        """Add the equations of `other`, which holds the first id only."""
        self.count[0] += other.count[0]
        self.squares[0] += other.squares[0]
        self.products[0] += other.products[0]

    def solved(self, reg: float) -> np.ndarray:
        penalty = reg * self.count[:, None, None] * np.eye(self.products.shape[1])
        return np.linalg.solve(self.squares + penalty, self.products[:, :, None])[:, :, 0]


def _solver(reg: float):
    def written(equations: NormalEquations) -> pa.RecordBatch:
        vectors = np.round(equations.solved(reg), DECIMALS).astype(np.float32)
        return pa.RecordBatch.from_arrays(
            [pa.array(equations.ids), pa.array(equations.count.astype(np.int64)), pa.array(list(vectors), pa.list_(pa.float32()))],
            names=["id", "ratings", "features"],
        )

    def kernel(batches):
        open_ = None  # the last id so far, which may go on
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids, count, total = (rows.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                features = rows.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
                equations = NormalEquations(ids, count.astype(np.float64), total.astype(np.float64), features)
                if open_ is not None and open_.ids[0] == equations.ids[0]:
                    equations.add_to_first(open_)
                elif open_ is not None:
                    yield written(open_)
                done, open_ = equations.split(len(equations.ids) - 1)
                if len(done.ids):
                    yield written(done)
        if open_ is not None:
            yield written(open_)

    return kernel


def fold_in_users(ratings: DataFrame, model: FactorModel, reg: float = DEFAULT_REG) -> DataFrame:
    """(user_id, ratings, features) for every user that `model` has no vector for but
    who rated films that it knows with 1-5. Repeated rows and re-ratings each count.

    Ratings are first added up by user and film, so that a user has at most as many
    rows as there are films, however often they rate."""
    new = ratings.where(F.col("rating").between(1, 5)).join(
        model.user_factors.select(F.col("id").alias("user_id")), "user_id", "left_anti"
    )
    summed = new.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    films = broadcast_if_bounded(model.item_factors.select(F.col("id").alias("movie_id"), "features"), 4 * model.rank() + 48)
    rows = summed.join(films, "movie_id").select(F.col("user_id").alias("id"), "n", "total", "features")
    solved = rows.repartition("id").sortWithinPartitions("id").mapInArrow(_solver(reg), "id long, ratings long, features array<float>")
    return solved.withColumnRenamed("id", "user_id")


def with_users(model: FactorModel, users: DataFrame) -> FactorModel:
    """`model` with the vectors of more users (user_id, features)."""
    return FactorModel(model.user_factors.unionByName(users.select(F.col("user_id").alias("id"), "features")), model.item_factors)
