"""Lists of films for every user, without films they have rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.factors import FactorModel
from reelspark.operators.joins import broadcast_if_bounded
from reelspark.operators.ordering import add_sorted_position


def popular_unrated(users: DataFrame, films: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """For every user the `k` first films of a popularity list that they have not
    rated: user_id, rank, movie_id.

    `films` is the list (movie_id, position from 0) and `rated` holds distinct
    (user_id, movie_id) rows. A user who rated n films finds `k` others among the
    first n + k, so only that much of the list is walked for them."""
    counts = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    reach = F.coalesce("n", F.lit(0)) + (k - 1)
    walked = users.select("user_id").join(counts, "user_id", "left").select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), reach)).alias("position"))
    in_order = Window.partitionBy("user_id").orderBy("position")
    return (
        walked.join(broadcast_if_bounded(films.select("movie_id", "position"), 24), "position")
        .join(rated, ["user_id", "movie_id"], "left_anti")
        .withColumn("rank", F.row_number().over(in_order).cast("int")).where(F.col("rank") <= k)
        .select("user_id", "rank", "movie_id")
    )


def user_lists(users: DataFrame, movies: DataFrame, ratings: DataFrame, model: FactorModel, k: int = 10) -> DataFrame:
    """Up to `k` catalogue films for every user that they have no rating row for:
    user_id, rank, movie_id, source.

    Users with factors get what the model predicts highest ('model'), the others what
    most users rated ('popular'). Ties go to the smaller film id."""
    rated = ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct().checkpoint()
    known = model.user_factors.join(users.select(F.col("user_id").alias("id")), "id", "left_semi")
    seen = rated.groupBy(F.col("user_id").alias("id")).agg(F.collect_list("movie_id").alias("excluded"))
    catalogued = movies.select("movie_id")
    unrated = FactorModel(known.join(seen, "id", "left"), model.item_factors.join(catalogued.toDF("id"), "id", "left_semi"))
    predicted = unrated.recommend_items(k).select("user_id", "rank", "movie_id", F.lit("model").alias("source"))

    raters = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters")).join(catalogued, "movie_id", "left_semi")
    films = add_sorted_position(raters, [F.desc("raters")], "position", tiebreak="movie_id")
    others = users.join(model.user_factors.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return predicted.unionByName(popular_unrated(others, films, rated, k).withColumn("source", F.lit("popular")))
