"""Catalogue folding, joins, summaries and checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelspark.operators import  stats
from reelspark.plans import catalog as jobs
from reelspark.schemas import GENRE_FLAG_COLUMNS
from reelspark.tables import Tables
from tests.compare import assert_same


def movie_row(movie_id, flags=None, release_date="01-Jan-1995", title="A (1995)"):
    values = {f: 0 for f in GENRE_FLAG_COLUMNS}
    values.update(flags or {})
    return (movie_id, title, release_date, None, "u", *[values[f] for f in GENRE_FLAG_COLUMNS])


@pytest.mark.parametrize(
    "name, sql",
    [
        ("flags_to_genres", jobs.FLAGS_TO_GENRES_SQL),
        ("ratings_with_movies", jobs.RATINGS_WITH_MOVIES_SQL),
        ("combined_collection", jobs.COMBINED_COLLECTION_SQL),
        ("lookup_movies", jobs.LOOKUP_MOVIES_SQL),
        ("dataset_summary", jobs.DATASET_SUMMARY_SQL),
        ("movie_rating_stats", jobs.MOVIE_RATING_STATS_SQL),
        ("genre_rating_summary", jobs.GENRE_RATING_SUMMARY_SQL),
        ("parse_release_date", jobs.PARSE_RELEASE_DATE_SQL),
        ("rating_distribution", jobs.RATING_DISTRIBUTION_SQL),
        ("user_activity", jobs.USER_ACTIVITY_SQL),
        ("popular_movies", jobs.POPULAR_MOVIES_SQL),
        ("rating_activity_by_month", jobs.RATING_ACTIVITY_BY_MONTH_SQL),
        ("cold_start_summary", jobs.COLD_START_SUMMARY_SQL),
        ("user_rating_profile", jobs.USER_RATING_PROFILE_SQL),
        ("dedupe_ratings", jobs.DEDUPE_RATINGS_SQL),
        ("page_ratings", jobs.PAGE_RATINGS_SQL),
        ("validate_ratings", jobs.VALIDATE_RATINGS_SQL),
        ("validate_users", jobs.VALIDATE_USERS_SQL),
        ("validate_movies", jobs.VALIDATE_MOVIES_SQL),
    ],
)
def test_catalogue_jobs_match_reference_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck001.execute(sql).df())


@pytest.mark.parametrize("name, sql", [
    ("combined_collection", jobs.COMBINED_COLLECTION_SQL),
    ("validate_ratings", jobs.VALIDATE_RATINGS_SQL),
    ("validate_users", jobs.VALIDATE_USERS_SQL),
    ("dedupe_ratings", jobs.DEDUPE_RATINGS_SQL),
    ("movie_rating_stats", jobs.MOVIE_RATING_STATS_SQL),
    ("rating_distribution", jobs.RATING_DISTRIBUTION_SQL),
    ("user_activity", jobs.USER_ACTIVITY_SQL),
    ("rating_activity_by_month", jobs.RATING_ACTIVITY_BY_MONTH_SQL),
    ("cold_start_summary", jobs.COLD_START_SUMMARY_SQL),
    ("user_rating_profile", jobs.USER_RATING_PROFILE_SQL),
])
def test_jobs_on_odd_rows_match_reference_sql(spark, odd, duck_odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck_odd.execute(sql).df())


def test_release_dates(spark):
    df = spark.createDataFrame(
        [(t,) for t in ["01-Jan-1995", "4-Feb-1971", "31-Feb-1995", "", "NaN", None, "01-JAN-1995", "001-Jan-1995"]],
        "t string",
    )
    from reelspark.functions.dates import parse_release_date

    got = [r.d for r in df.select(parse_release_date("t").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == [
        "1995-01-01", "1971-02-04", None, None, None, None, None, None,
    ]


def test_summary_and_approximation(spark, sf001):
    exact = jobs.dataset_summary(spark, sf001).first()
    approx = jobs.approx_dataset_summary(spark, sf001).first()
    assert approx.ratings == exact.ratings
    assert abs(approx.users - exact.users) <= 0.05 * exact.users
    assert abs(approx.movies - exact.movies) <= 0.05 * exact.movies
    assert jobs.approx_dataset_summary(spark, sf001).first() == approx


def test_staged_aggregates_equal_plain_ones(spark, odd):
    from reelspark.tables import Tables

    ratings = Tables(spark, odd).ratings
    plain = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("raters"))
    )
    staged = stats.movie_rating_stats(ratings).select("movie_id", "rows", "raters")
    assert sorted(plain.collect()) == sorted(staged.collect())

