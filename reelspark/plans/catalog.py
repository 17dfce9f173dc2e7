"""Catalogue, join, summary and data-quality jobs over a table folder.

Where plain SQL states what a job returns, the SQL is kept next to it as a
constant (DuckDB dialect, one view per input table) and the tests compare
the job with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.dates import parse_release_date as parse_date
from reelspark.operators import catalog, ordering, quality, stats
from reelspark.session import output_dir
from reelspark.tables import Tables

# The genres array as SQL: labels of the flags equal to 1, in flag order.
GENRES_SQL = """list_filter([
    CASE WHEN genre_unknown = 1 THEN 'genre_unknown' END, CASE WHEN action = 1 THEN 'Action' END,
    CASE WHEN adventure = 1 THEN 'Adventure' END, CASE WHEN animation = 1 THEN 'Animation' END,
    CASE WHEN children = 1 THEN 'Children' END, CASE WHEN comedy = 1 THEN 'Comedy' END,
    CASE WHEN crime = 1 THEN 'Crime' END, CASE WHEN documentary = 1 THEN 'Documentary' END,
    CASE WHEN drama = 1 THEN 'Drama' END, CASE WHEN fantasy = 1 THEN 'Fantasy' END,
    CASE WHEN film_noir = 1 THEN 'Film-Noir' END, CASE WHEN horror = 1 THEN 'Horror' END,
    CASE WHEN musical = 1 THEN 'Musical' END, CASE WHEN mystery = 1 THEN 'Mystery' END,
    CASE WHEN romance = 1 THEN 'Romance' END, CASE WHEN sci_fi = 1 THEN 'Sci-Fi' END,
    CASE WHEN thriller = 1 THEN 'Thriller' END, CASE WHEN war = 1 THEN 'War' END,
    CASE WHEN western = 1 THEN 'Western' END], lambda x: x IS NOT NULL)"""

FOLDED_MOVIES_SQL = f"""SELECT movie_id, title, release_date, video_release_date, imdb_url,
    {GENRES_SQL} AS genres FROM movies"""


def flags_to_genres(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with its genre flags folded into label arrays."""
    return catalog.flags_to_genres(Tables(spark, root).movies)


FLAGS_TO_GENRES_SQL = FOLDED_MOVIES_SQL


def ratings_with_movies(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with its film's catalogue row."""
    t = Tables(spark, root)
    return catalog.ratings_with_movies(t.ratings, t.movies)


RATINGS_WITH_MOVIES_SQL = f"""SELECT r.user_id, r.movie_id, r.rating, r.unix_timestamp, m.title,
    m.release_date, m.video_release_date, m.imdb_url, m.genres
FROM ratings r JOIN ({FOLDED_MOVIES_SQL}) m ON r.movie_id = m.movie_id"""


def combined_collection(spark: SparkSession, root: str) -> DataFrame:
    """The 13-column combined collection of ratings, films and users."""
    t = Tables(spark, root)
    return catalog.combined_collection(t.ratings, t.movies, t.users)


COMBINED_COLLECTION_SQL = f"""SELECT rm.*, u.age, u.sex, u.occupation, u.zip_code
FROM ({RATINGS_WITH_MOVIES_SQL}) rm JOIN users u ON rm.user_id = u.user_id"""


def lookup_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows of the films named in the request log."""
    t = Tables(spark, root)
    return catalog.lookup_movies(t.movies, t.recommendation_requests)


LOOKUP_MOVIES_SQL = f"""SELECT * FROM ({FOLDED_MOVIES_SQL}) m
WHERE m.movie_id IN (SELECT movie_id FROM recommendation_requests)"""


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Users, films and rows of the rating log, and the least and most rows
    of any user."""
    return stats.dataset_summary(Tables(spark, root).ratings)


DATASET_SUMMARY_SQL = """SELECT
    (SELECT count(DISTINCT user_id) FROM ratings) AS users,
    (SELECT count(DISTINCT movie_id) FROM ratings) AS movies,
    (SELECT count(*) FROM ratings) AS ratings,
    (SELECT min(n) FROM (SELECT count(*) AS n FROM ratings GROUP BY user_id)) AS min_ratings_per_user,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM ratings GROUP BY user_id)) AS max_ratings_per_user"""


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users and films, exact row count, in one pass."""
    return stats.approx_dataset_summary(Tables(spark, root).ratings)


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-film rows, raters, valid ratings and mean valid rating."""
    return stats.movie_rating_stats(Tables(spark, root).ratings)


MOVIE_RATING_STATS_SQL = """SELECT movie_id, count(*) AS rows, count(DISTINCT user_id) AS raters,
    count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_ratings,
    avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def genre_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-genre rows, raters and mean valid rating over the combined collection."""
    t = Tables(spark, root)
    return stats.genre_rating_summary(t.ratings, t.movies, t.users)


GENRE_RATING_SUMMARY_SQL = f"""SELECT genre, count(*) AS rows, count(DISTINCT user_id) AS raters,
    avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM (SELECT user_id, rating, unnest(genres) AS genre FROM ({COMBINED_COLLECTION_SQL}))
GROUP BY genre"""


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored rating value, flagged valid or not, with their share."""
    return stats.rating_distribution(Tables(spark, root).ratings)


RATING_DISTRIBUTION_SQL = """SELECT rating, coalesce(rating BETWEEN 1 AND 5, false) AS valid,
    count(*) AS rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating"""


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-user volume, distinct films, valid ratings, mean and time span."""
    return stats.user_activity(Tables(spark, root).ratings)


USER_ACTIVITY_SQL = """SELECT user_id, count(*) AS rows, count(DISTINCT movie_id) AS movies,
    count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_ratings,
    avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
    min(unix_timestamp) FILTER (WHERE unix_timestamp > 0) AS first_rated,
    max(unix_timestamp) FILTER (WHERE unix_timestamp > 0) AS last_rated
FROM ratings GROUP BY user_id"""


def popular_movies(spark: SparkSession, root: str, top: int = 100, min_raters: int = 20) -> DataFrame:
    """The most-rated catalogued films among those with enough raters."""
    t = Tables(spark, root)
    return stats.popular_movies(t.ratings, t.movies, top, min_raters)


POPULAR_MOVIES_SQL = """SELECT CAST(rank AS INTEGER) AS rank, movie_id, title, valid_ratings, raters, mean_rating FROM (
    SELECT s.*, m.title, row_number() OVER (ORDER BY s.valid_ratings DESC, s.movie_id) AS rank
    FROM (SELECT movie_id, count(DISTINCT user_id) AS raters,
            count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_ratings,
            avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
          FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id) s
    JOIN movies m ON s.movie_id = m.movie_id
    WHERE s.raters >= 20)
WHERE rank <= 100"""


def rating_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rating volume, raters and mean valid rating."""
    return stats.rating_activity_by_month(Tables(spark, root).ratings)


RATING_ACTIVITY_BY_MONTH_SQL = """SELECT CAST(date_trunc('month', to_timestamp(unix_timestamp)) AS DATE) AS month,
    count(*) AS rows, count(DISTINCT user_id) AS raters,
    count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_ratings,
    avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM ratings WHERE unix_timestamp > 0 GROUP BY 1"""


def cold_start_summary(spark: SparkSession, root: str) -> DataFrame:
    """Log users and films that the saved factor model cannot score."""
    t = Tables(spark, root)
    return stats.cold_start_summary(t.ratings, t.user_factors, t.movie_factors)


COLD_START_SUMMARY_SQL = """SELECT 'user' AS side, user_id AS id, count(*) AS rows FROM ratings
WHERE user_id NOT IN (SELECT id FROM user_factors) GROUP BY user_id
UNION ALL
SELECT 'movie' AS side, movie_id AS id, count(*) AS rows FROM ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movie_factors) GROUP BY movie_id"""


def user_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-user rows, mean valid rating and favourite genre."""
    t = Tables(spark, root)
    return stats.user_rating_profile(t.ratings, t.movies, t.users)


USER_RATING_PROFILE_SQL = f"""WITH c AS ({COMBINED_COLLECTION_SQL}),
totals AS (SELECT user_id, count(*) AS rows,
        avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating FROM c GROUP BY user_id),
per_genre AS (SELECT user_id, genre, count(*) AS genre_rows
    FROM (SELECT user_id, unnest(genres) AS genre FROM c) GROUP BY user_id, genre),
fav AS (SELECT user_id, genre AS favourite_genre, genre_rows AS favourite_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY genre_rows DESC, genre) AS r
    FROM per_genre) WHERE r = 1)
SELECT t.user_id, t.rows, t.mean_rating, f.favourite_genre, f.favourite_rows
FROM totals t LEFT JOIN fav f ON t.user_id = f.user_id"""


def parse_release_date(spark: SparkSession, root: str) -> DataFrame:
    """Each film's release text and its parsed date (null when invalid)."""
    movies = Tables(spark, root).movies
    return movies.select(
        "movie_id",
        F.col("release_date").alias("release_text"),
        parse_date("release_date").alias("release_date"),
    )


PARSE_RELEASE_DATE_SQL = """SELECT movie_id, release_date AS release_text,
    CASE WHEN regexp_full_match(release_date,
        '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
    THEN try_strptime(release_date, '%d-%b-%Y')::DATE END AS release_date
FROM movies"""


def _write_checked(checked: DataFrame, name: str, output: str | None) -> str:
    """Write clean and quarantined rows in one pass, as `status=clean` and
    `status=quarantine` folders of one table."""
    spark = checked.sparkSession
    path = output or output_dir(spark, name)
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.partitionBy("status").mode("errorifexists").parquet(path)
    return path


def validate_ratings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Check every rating line; clean rows and quarantined rows (with their
    reason) are written, and (line_no, reason) is returned for all rows."""
    t = Tables(spark, root)
    checked = quality.check_ratings(t.ratings, t.users, t.movies)
    path = _write_checked(checked, "validated_ratings", output)
    return spark.read.parquet(path).select("line_no", "reason")


VALIDATE_RATINGS_SQL = """SELECT r.line_no, CASE
    WHEN r.movie_id IS NULL OR r.rating IS NULL OR r.unix_timestamp IS NULL THEN 'null_field'
    WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
    WHEN r.unix_timestamp <= 0 THEN 'bad_timestamp'
    WHEN r.user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
    WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
    WHEN EXISTS (SELECT 1 FROM ratings e WHERE e.user_id = r.user_id AND e.movie_id = r.movie_id
        AND e.rating = r.rating AND e.unix_timestamp = r.unix_timestamp AND e.line_no < r.line_no)
        THEN 'duplicate'
    END AS reason
FROM ratings r"""


def validate_users(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Check user rows; flagged rows go to a quarantine table with a reason."""
    t = Tables(spark, root)
    checked = quality.check_users(t.users, t.occupation_names)
    path = _write_checked(checked, "validated_users", output)
    return spark.read.parquet(path).select("user_id", "reason")


VALIDATE_USERS_SQL = """SELECT user_id, CASE
    WHEN age IS NOT NULL AND age NOT BETWEEN 5 AND 100 THEN 'bad_age'
    WHEN sex IS NOT NULL AND upper(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')) NOT IN ('M', 'F') THEN 'bad_sex'
    WHEN occupation IS NOT NULL
        AND lower(regexp_replace(occupation, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT occupation FROM occupation_names)
        THEN 'unknown_occupation'
    END AS reason
FROM users"""


def validate_movies(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Check catalogue rows; flagged rows go to a quarantine table with a reason."""
    checked = quality.check_movies(Tables(spark, root).movies)
    path = _write_checked(checked, "validated_movies", output)
    return spark.read.parquet(path).select("movie_id", "reason")


VALIDATE_MOVIES_SQL = """SELECT movie_id, CASE
    WHEN """ + " OR ".join(
    f"{flag} IS NULL OR {flag} NOT IN (0, 1)" for flag in [
        "genre_unknown", "action", "adventure", "animation", "children", "comedy", "crime",
        "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
        "romance", "sci_fi", "thriller", "war", "western",
    ]
) + """ THEN 'bad_flag'
    WHEN release_date IS NOT NULL AND release_date <> '' AND NOT coalesce(regexp_full_match(release_date,
        '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
        AND try_strptime(release_date, '%d-%b-%Y') IS NOT NULL, false) THEN 'bad_release_date'
    END AS reason
FROM movies"""


def dedupe_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The latest rating of every (user, film) pair."""
    return quality.dedupe_ratings(Tables(spark, root).ratings)


DEDUPE_RATINGS_SQL = """SELECT user_id, movie_id, rating, unix_timestamp, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY unix_timestamp DESC, line_no DESC) AS rn
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND unix_timestamp IS NOT NULL)
WHERE rn = 1"""


def page_ratings(
    spark: SparkSession, root: str, offset: int | None = 1000, limit: int = 10
) -> DataFrame:
    """One page of the rating log in file order, or every row with its
    position when `offset` is None."""
    ratings = Tables(spark, root).ratings
    page = ordering.page_by_position(ratings, "line_no", offset, limit)
    return page.select("position", "user_id", "movie_id", "rating", "unix_timestamp")


PAGE_RATINGS_SQL = """SELECT position, user_id, movie_id, rating, unix_timestamp FROM (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS position FROM ratings)
WHERE position BETWEEN 1000 AND 1009"""

