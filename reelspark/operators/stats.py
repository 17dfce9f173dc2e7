"""Summaries of the rating log.

Aggregations are staged so that no single key meets all of its rows in one
task: counts per (film, user) are formed first, where the hot film's rows
spread over its many users, and only the small partial results are grouped
by film or genre (with map-side partial aggregation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.catalog import genre_pairs



def _valid_rating():
    return F.col("rating").between(1, 5)


def dataset_summary(ratings: DataFrame) -> DataFrame:
    """Distinct users, distinct non-null films, rows, and the fewest and most
    rows of any one user, over the log as it is (repeats counted)."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    user_side = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("n").cast("long").alias("ratings"),
        F.min("n").alias("min_ratings_per_user"),
        F.max("n").alias("max_ratings_per_user"),
    )
    movie_side = (
        ratings.where(F.col("movie_id").isNotNull())
        .select("movie_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    combined = user_side.withColumn("_k", F.lit(1)).join(movie_side.withColumn("_k", F.lit(1)), "_k")
    return combined.select(
        "users",
        "movies",
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
        "min_ratings_per_user",
        "max_ratings_per_user",
    )


def approx_dataset_summary(ratings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """One pass: HyperLogLog++ estimates of distinct users and films (relative
    standard deviation `relative_sd`, deterministic for the same input) and
    the exact row count. No shuffle of the log is needed."""
    return ratings.agg(
        F.approx_count_distinct("user_id", relative_sd).cast("long").alias("users"),
        F.approx_count_distinct("movie_id", relative_sd).cast("long").alias("movies"),
        F.count(F.lit(1)).cast("long").alias("ratings"),
    )


def _per_movie_user(ratings: DataFrame) -> DataFrame:
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(_valid_rating(), 1)).alias("valid_n"),
            F.sum(F.when(_valid_rating(), F.col("rating"))).alias("valid_sum"),
        )
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: rows (repeats counted), distinct raters, valid (1-5) ratings
    and their mean (null when there are none). Films need not be catalogued."""
    return (
        _per_movie_user(ratings)
        .groupBy("movie_id")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("raters"),
            F.sum("valid_n").cast("long").alias("valid_ratings"),
            (F.sum("valid_sum") / F.sum("valid_n")).cast("double").alias("mean_rating"),
        )
    )


def genre_rating_summary(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per genre label over the combined collection: rows carrying the label,
    distinct raters, and the mean of the valid (1-5) ratings.

    Ratings are reduced to (film, user) partial counts before the genre
    explode, so the data multiplied by a film's genres is already aggregated."""
    known = ratings.join(users.select("user_id"), "user_id", "left_semi")
    partial = _per_movie_user(known)
    per_genre_user = (
        partial.join(genre_pairs(movies), "movie_id", "inner")
        .groupBy("genre", "user_id")
        .agg(F.sum("n").alias("n"), F.sum("valid_n").alias("valid_n"), F.sum("valid_sum").alias("valid_sum"))
    )
    return per_genre_user.groupBy("genre").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("raters"),
        (F.sum("valid_sum") / F.sum("valid_n")).cast("double").alias("mean_rating"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value (null and out-of-range values included),
    with `valid` telling whether the value is a rating 1-5 and `share` the
    fraction of all rows. One hash aggregate; the few result rows are
    combined with the total by a broadcast join."""
    per_value = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    total = ratings.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    joined = per_value.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.select(
        "rating",
        F.coalesce(F.col("rating").between(1, 5), F.lit(False)).alias("valid"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / F.col("_total")).cast("double").alias("share"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user of the log: rows, distinct films, valid (1-5) ratings and
    their mean, and the first and last event time (positive times only).
    Staged like the film statistics: (user, film) partials first, so a
    single very active user is aggregated on the map side."""
    positive_time = F.when(F.col("unix_timestamp") > 0, F.col("unix_timestamp"))
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_valid_rating(), 1)).alias("valid_n"),
        F.sum(F.when(_valid_rating(), F.col("rating"))).alias("valid_sum"),
        F.min(positive_time).alias("first_ts"),
        F.max(positive_time).alias("last_ts"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("movie_id").cast("long").alias("movies"),
        F.sum("valid_n").cast("long").alias("valid_ratings"),
        (F.sum("valid_sum") / F.sum("valid_n")).cast("double").alias("mean_rating"),
        F.min("first_ts").alias("first_rated"),
        F.max("last_ts").alias("last_rated"),
    )


def popular_movies(
    ratings: DataFrame, movies: DataFrame, top: int = 100, min_raters: int = 20
) -> DataFrame:
    """The `top` catalogued films with the most valid ratings among films
    rated by at least `min_raters` distinct users, with their mean rating
    and title; ties go to the smaller film id. The cut is a sort with limit,
    which keeps a top-`top` list per partition of the per-film statistics and
    merges those; only the final `top` rows are numbered."""
    from pyspark.sql import Window

    film_stats = movie_rating_stats(ratings).where(F.col("raters") >= min_raters)
    catalogued = film_stats.join(movies.select("movie_id", "title"), "movie_id", "inner")
    order = [F.desc("valid_ratings"), F.asc("movie_id")]
    leaders = catalogued.orderBy(*order).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "movie_id", "title", "valid_ratings", "raters", "mean_rating")


def rating_activity_by_month(ratings: DataFrame) -> DataFrame:
    """Per calendar month (UTC) of the event time: rows, distinct raters,
    valid (1-5) ratings and their mean. Rows without a positive time are
    left out. Months are few and each holds many rows, so (month, user)
    partials are formed first and months are then combined from those."""
    month = F.date_trunc("month", F.timestamp_seconds(F.col("unix_timestamp"))).cast("date")
    timed = ratings.where(F.col("unix_timestamp") > 0).withColumn("month", month)
    per_user = timed.groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_valid_rating(), 1)).alias("valid_n"),
        F.sum(F.when(_valid_rating(), F.col("rating"))).alias("valid_sum"),
    )
    return per_user.groupBy("month").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("raters"),
        F.sum("valid_n").cast("long").alias("valid_ratings"),
        (F.sum("valid_sum") / F.sum("valid_n")).cast("double").alias("mean_rating"),
    )


def cold_start_summary(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Users and films that appear in the rating log but have no factor row,
    with the number of log rows each has: (side 'user' | 'movie', id, rows).
    These are the rows a factor model cannot score. Counts are hash
    aggregates; the factor ids are removed with anti-joins."""
    users = (
        ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(user_factors.select(F.col("id").alias("user_id")), "user_id", "left_anti")
        .select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "rows")
    )
    films = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(item_factors.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")
        .select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "rows")
    )
    return users.unionByName(films).withColumn("rows", F.col("rows").cast("long"))


def user_rating_profile(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per user of the combined collection (ratings whose user and film
    exist): rows, the mean valid (1-5) rating, and the favourite genre, the
    label carried by most of the user's rows (ties to the alphabetically
    first; null when none of the user's films has a genre) with its row
    count. Ratings are reduced to (film, user) partials before the genre
    explode, and the choice of favourite sees at most 19 rows per user."""
    from pyspark.sql import Window

    known = ratings.join(users.select("user_id"), "user_id", "left_semi")
    partial = _per_movie_user(known).join(movies.select("movie_id"), "movie_id", "left_semi")
    totals = partial.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("valid_sum") / F.sum("valid_n")).cast("double").alias("mean_rating"),
    )
    per_genre = (
        partial.join(genre_pairs(movies), "movie_id", "inner")
        .groupBy("user_id", "genre")
        .agg(F.sum("n").cast("long").alias("genre_rows"))
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("genre_rows"), F.asc("genre"))
    favourite = (
        per_genre.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("user_id", F.col("genre").alias("favourite_genre"), F.col("genre_rows").alias("favourite_rows"))
    )
    return totals.join(favourite, "user_id", "left").select(
        "user_id", "rows", "mean_rating", "favourite_genre", "favourite_rows"
    )
