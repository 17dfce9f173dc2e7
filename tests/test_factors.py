"""Factor-model training, prediction, storage and error measures."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reelspark.operators.factors import FactorModel, check_int_ids, fit_factor_model, rmse
from reelspark.session import output_dir
from reelspark.tables import Tables


def test_rmse_hand_case_and_empty(spark):
    scored = spark.createDataFrame([(5, 4.0), (1, 4.0)], "rating int, prediction float")
    row = rmse(scored).first()
    assert row.rows == 2 and math.isclose(row.rmse, math.sqrt(5))
    empty = rmse(scored.limit(0)).first()
    assert empty.rows == 0 and empty.rmse is None


def planted(spark, root):
    """Ratings replaced by an exact rank-3 pattern within 1-5, so a fitted
    model can be judged against the mean predictor."""
    ratings = Tables(spark, root).ratings.where("movie_id IS NOT NULL")
    pattern = (
        1
        + (F.col("user_id") % 2) * (F.col("movie_id") % 3)
        + (F.floor(F.col("user_id") / 2) % 3) * (F.floor(F.col("movie_id") / 3) % 2)
    ).cast("int")
    return ratings.withColumn("rating", pattern)


def test_fit_is_seeded_and_covers_training_ids(spark, sf0001):
    ratings = Tables(spark, sf0001).ratings
    a = fit_factor_model(ratings, rank=4, max_iter=3, seed=9)
    b = fit_factor_model(ratings, rank=4, max_iter=3, seed=9)
    rows_a = sorted((r.side, r.id, tuple(r.features)) for r in a.factor_rows().collect())
    rows_b = sorted((r.side, r.id, tuple(r.features)) for r in b.factor_rows().collect())
    assert rows_a == rows_b
    valid = ratings.where("movie_id IS NOT NULL AND rating BETWEEN 1 AND 5")
    assert {r.id for r in a.user_factors.collect()} == {r.user_id for r in valid.select("user_id").distinct().collect()}


def test_ids_beyond_32_bits_are_rejected(spark):
    ratings = spark.createDataFrame([(2**40, 1, 3)], "user_id bigint, movie_id bigint, rating int")
    with pytest.raises(ValueError, match="32 bits"):
        check_int_ids(ratings)


def test_save_load_round_trip_and_overwrite(spark, sf0001):
    t = Tables(spark, sf0001)
    model = FactorModel(t.user_factors, t.movie_factors)
    path = output_dir(spark, "model-test")
    model.save(path)
    loaded = FactorModel.load(spark, path)
    assert loaded.factor_rows().exceptAll(model.factor_rows()).count() == 0
    assert model.factor_rows().exceptAll(loaded.factor_rows()).count() == 0
    with pytest.raises(FileExistsError):
        model.save(path)
    smaller = FactorModel(t.user_factors.limit(3), t.movie_factors)
    smaller.save(path, overwrite=True)
    assert FactorModel.load(spark, path).user_factors.count() == 3


def test_fitted_model_is_also_saved_for_mllib(spark, sf0001):
    from pyspark.ml.recommendation import ALSModel

    model = fit_factor_model(Tables(spark, sf0001).ratings, rank=4, max_iter=2, seed=1)
    path = output_dir(spark, "als-test")
    data = model.save(path)
    native = ALSModel.load(os.path.join(data, "als"))
    assert native.rank == 4
    assert native.userFactors.count() == model.user_factors.count()


def test_factors_do_not_depend_on_the_partitions(spark):
    from pyspark.sql import functions as F

    from reelspark.operators.factors import fit_factor_model

    rows = spark.range(900).select(
        (F.col("id") % 30).alias("user_id"), (F.col("id") * 7 % 41).alias("movie_id"), (F.col("id") % 5 + 1).cast("int").alias("rating")
    )
    rows = rows.union(rows.limit(50))  # some pairs come twice

    def vectors(df):
        return {r.id: list(r.features) for r in fit_factor_model(df, rank=4, max_iter=3).user_factors.collect()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        one = vectors(rows.repartition(2))
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        other = vectors(rows.repartition(7, "movie_id"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one.keys() == other.keys()
    assert all(abs(a - b) < 1e-3 for i in one for a, b in zip(one[i], other[i], strict=True))
