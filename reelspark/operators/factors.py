"""Matrix-factorisation models: training, prediction, storage and scoring.

A model is a pair of factor tables, ``user_factors`` and ``item_factors``,
each (id bigint, features array<float>). A user's predicted rating of a film
is the dot product of their vectors, not clipped. Training uses MLlib's
alternating least squares; prediction and top-k scoring work on the factor
tables directly, so a model loaded from storage or built elsewhere is used
the same way."""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.vectors import dot
from reelspark.operators.joins import broadcast_if_bounded
from reelspark.operators.splits import valid_training_rows
from reelspark.operators.topk import top_k_dot
from reelspark.schemas import FACTORS

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Training settings: rank 20, 10 alternating iterations, regularisation 0.05,
# explicit feedback, cold-start rows dropped at prediction time.
DEFAULT_RANK = 20
DEFAULT_ITERATIONS = 10
DEFAULT_REG = 0.05
# More suit a larger cluster; changing it changes the start values.
DEFAULT_BLOCKS = 10
DEFAULT_SEED = 42
# Item factors are stored every so many iterations, and the shuffles before them go. They
# are small; the users' vectors in those shuffles take far more.
STORED_ITERATIONS = 1


@dataclass
class FactorModel:
    """User and item factor tables of one model; `als` keeps the fitted MLlib
    model when the factors come from a fit in this session."""

    user_factors: DataFrame
    item_factors: DataFrame
    als: ALSModel | None = None

    @classmethod
    def from_als(cls, model: ALSModel) -> "FactorModel":
        """Factor tables of a fitted or loaded MLlib ALS model, ids widened to bigint."""
        users = model.userFactors.select(F.col("id").cast("long").alias("id"), "features")
        items = model.itemFactors.select(F.col("id").cast("long").alias("id"), "features")
        return cls(users, items, model)

    @property
    def spark(self) -> SparkSession:
        return self.user_factors.sparkSession

    # Prediction ---------------------------------------------------------

    def predict(
        self,
        rows: DataFrame,
        user_col: str = "user_id",
        item_col: str = "movie_id",
        output_col: str = "prediction",
    ) -> DataFrame:
        """`rows` plus the predicted rating, for rows whose user and item both
        have factors; the others (null ids, cold starts) are dropped.

        Factor tables are joined by key: a side within the broadcast bound is
        broadcast, a larger one is shuffle-joined, with adaptive execution
        splitting a hot key on the rating side."""
        rank = self.rank()
        row_bytes = 4 * rank + 48
        users = broadcast_if_bounded(
            self.user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf")),
            row_bytes,
        )
        items = broadcast_if_bounded(
            self.item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_if")),
            row_bytes,
        )
        joined = rows.join(users, user_col, "inner").join(items, item_col, "inner")
        return joined.select(*rows.columns, dot("_uf", "_if", rank).alias(output_col))

    def rank(self) -> int:
        first = self.item_factors.select("features").first()
        if first is None:
            first = self.user_factors.select("features").first()
        return len(first["features"]) if first is not None else 0

    # Top-k ----------------------------------------------------------------

    def recommend_items(self, k: int, users: DataFrame | None = None, user_col: str = "user_id") -> DataFrame:
        """Top `k` items per user (all users, or the distinct ids of `users`):
        user_id, rank, movie_id, prediction; ties to the smaller item id. A column
        `excluded` of the user factors names items that a user is not given."""
        queries = self.user_factors
        if users is not None:
            wanted = users.select(F.col(user_col).alias("id")).where(F.col("id").isNotNull())
            queries = queries.join(wanted, "id", "left_semi")
        top = top_k_dot(queries, self.item_factors, k)
        return top.select(
            F.col("query_id").alias("user_id"),
            "rank",
            F.col("cand_id").alias("movie_id"),
            F.col("score").alias("prediction"),
        )

    def recommend_users(self, k: int, items: DataFrame | None = None, item_col: str = "movie_id") -> DataFrame:
        """Top `k` users per item (all items, or the distinct ids of `items`):
        movie_id, rank, user_id, prediction; ties to the smaller user id."""
        queries = self.item_factors
        if items is not None:
            wanted = items.select(F.col(item_col).alias("id")).where(F.col("id").isNotNull())
            queries = queries.join(wanted, "id", "left_semi")
        top = top_k_dot(queries, self.user_factors, k)
        return top.select(
            F.col("query_id").alias("movie_id"),
            "rank",
            F.col("cand_id").alias("user_id"),
            F.col("score").alias("prediction"),
        )

    # Storage --------------------------------------------------------------
    #
    # A model folder holds versions: data/<version>/{user_factors,item_factors,als}
    # and one marker per version under versions/v=<version>, written last. The
    # newest marker names the current model, so replacing a model never deletes
    # anything and a save that stops half-way is never loaded.

    def save(self, path: str, overwrite: bool = False) -> str:
        """Save the factor tables (and the MLlib model, if any) as a new
        version of the model at `path`. Saving where a model already exists
        fails unless `overwrite` is set; the replaced version stays on disk.
        Returns the version's data folder."""
        spark = self.spark
        if _current_version(spark, path) is not None and not overwrite:
            raise FileExistsError(f"a model already exists at {path}; pass overwrite=True to replace it")
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        data = os.path.join(path, "data", version)
        self.user_factors.select("id", "features").write.mode("errorifexists").parquet(os.path.join(data, "user_factors"))
        self.item_factors.select("id", "features").write.mode("errorifexists").parquet(os.path.join(data, "item_factors"))
        if self.als is not None:
            self.als.write().save(os.path.join(data, "als"))
        marker = spark.createDataFrame([(version, self.rank())], "version string, rank int")
        marker.coalesce(1).write.mode("errorifexists").json(os.path.join(path, "versions", f"v={version}"))
        return data

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Read the current version of a model saved by `save`."""
        version = _current_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no saved model at {path}")
        data = os.path.join(path, "data", version)
        users = spark.read.schema(FACTORS).parquet(os.path.join(data, "user_factors"))
        items = spark.read.schema(FACTORS).parquet(os.path.join(data, "item_factors"))
        return cls(users, items)

    def factor_rows(self) -> DataFrame:
        """Both factor tables as (side 'user' | 'movie', id, features)."""
        users = self.user_factors.select(F.lit("user").alias("side"), "id", "features")
        items = self.item_factors.select(F.lit("movie").alias("side"), "id", "features")
        return users.unionByName(items)


def _current_version(spark: SparkSession, path: str) -> str | None:
    """Newest version marker of the model folder `path`, or None."""
    try:
        row = spark.read.json(os.path.join(path, "versions")).agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    return None if row is None else row["v"]


def check_int_ids(ratings: DataFrame, columns: tuple[str, ...] = ("user_id", "movie_id")) -> None:
    """Raise a clear error when an id cannot be used by the ALS solver, which
    indexes users and items with 32-bit integers."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    row = ratings.agg(*aggs).first()
    for c in columns:
        lo, hi = row[f"{c}_min"], row[f"{c}_max"]
        if lo is not None and (lo < INT32_MIN or hi > INT32_MAX):
            raise ValueError(
                f"{c} values must fit in 32 bits for matrix factorisation; found range {lo}..{hi}"
            )


def fit_factor_model(
    ratings: DataFrame,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_ITERATIONS,
    reg_param: float = DEFAULT_REG,
    seed: int = DEFAULT_SEED,
    user_col: str = "user_id",
    item_col: str = "movie_id",
    rating_col: str = "rating",
    num_blocks: int = DEFAULT_BLOCKS,
) -> FactorModel:
    """Fit explicit-feedback ALS on the valid rows of `ratings` (ids and
    rating present, rating 1-5). Repeated (user, film) rows each contribute.

    The solver shuffles the factor blocks once per iteration; `num_blocks`
    sets the user and item block counts. The start values are drawn per block,
    so the count is a parameter of the model and not taken from the cluster:
    the same data and seed give the same factors anywhere. Each iteration sends
    every user's vector to the films they rated; storing the item factors in the
    session's checkpoint folder lets the executors delete what earlier iterations sent."""
    from reelspark.session import shared_root

    shared_root(ratings.sparkSession)
    train = valid_training_rows(ratings.withColumnsRenamed(
        {user_col: "user_id", item_col: "movie_id", rating_col: "rating"}
    )).select("user_id", "movie_id", "rating")
    check_int_ids(train)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=STORED_ITERATIONS,
    )
    model = als.fit(
        train.select(
            F.col("user_id").cast("int"), F.col("movie_id").cast("int"), F.col("rating").cast("float")
        )
    )
    return FactorModel.from_als(model)


def rmse(scored: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """One row: `rows` scored and the root-mean-square error (null when no
    rows). Rows with a null label are not counted; predictions are never
    null (unscorable rows were already dropped by `predict`)."""
    usable = scored.where(F.col(label_col).isNotNull())
    err = F.col(label_col).cast("double") - F.col(prediction_col).cast("double")
    return usable.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
