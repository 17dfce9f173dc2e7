"""Explicit schemas for every table the jobs read; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Genre flag columns of the catalogue, in file order.
GENRE_FLAG_COLUMNS = [
    "genre_unknown", "action", "adventure", "animation", "children", "comedy",
    "crime", "documentary", "drama", "fantasy", "film_noir", "horror", "musical",
    "mystery", "romance", "sci_fi", "thriller", "war", "western",
]

# Genre labels written into the folded `genres` array, one per flag column
# above and in the same order.
GENRE_LABELS = [
    "genre_unknown", "Action", "Adventure", "Animation", "Children", "Comedy",
    "Crime", "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
]

# Topic names used by the producer and the ingest streams.
USERS_TOPIC = "users_topic"
MOVIES_TOPIC = "movies_topic"
RATINGS_TOPIC = "ratings_topic"
COMBINED_TOPIC = "combined_collection_topic"
ALL_TOPICS = [USERS_TOPIC, MOVIES_TOPIC, RATINGS_TOPIC, COMBINED_TOPIC]


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


USERS = _struct([
    ("user_id", T.LongType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("occupation", T.StringType()),
    ("zip_code", T.StringType()),
])

MOVIES = _struct(
    [
        ("movie_id", T.LongType()),
        ("title", T.StringType()),
        ("release_date", T.StringType()),
        ("video_release_date", T.StringType()),
        ("imdb_url", T.StringType()),
    ]
    + [(flag, T.IntegerType()) for flag in GENRE_FLAG_COLUMNS]
)

RATINGS = _struct([
    ("user_id", T.LongType()),
    ("movie_id", T.LongType()),
    ("rating", T.IntegerType()),
    ("unix_timestamp", T.LongType()),
    ("line_no", T.LongType()),
])

# The four fields of one rating record, as files and messages carry it.
RATING_RECORD = _struct([
    ("user_id", T.LongType()),
    ("movie_id", T.LongType()),
    ("rating", T.IntegerType()),
    ("unix_timestamp", T.LongType()),
])

TOPIC_MESSAGES = _struct([
    ("topic", T.StringType()),
    ("part_no", T.IntegerType()),
    ("msg_offset", T.LongType()),
    ("msg_ts", T.TimestampType()),
    ("msg_key", T.BinaryType()),
    ("value", T.BinaryType()),
])

FACTORS = _struct([
    ("id", T.LongType()),
    ("features", T.ArrayType(T.FloatType())),
])

RECOMMENDATION_REQUESTS = _struct([
    ("request_id", T.LongType()),
    ("movie_id", T.LongType()),
    ("requested_at", T.TimestampType()),
])

GENRE_NAMES = _struct([("name", T.StringType()), ("ordinal", T.IntegerType())])
OCCUPATION_NAMES = _struct([("occupation", T.StringType())])

# Catalogue record with genres folded into labels (the movies record set).
MOVIE_RECORD = _struct([
    ("movie_id", T.LongType()),
    ("title", T.StringType()),
    ("release_date", T.StringType()),
    ("video_release_date", T.StringType()),
    ("imdb_url", T.StringType()),
    ("genres", T.ArrayType(T.StringType())),
])

# Declared schemas of the topic records (what the ingest streams decode).
USER_MESSAGE = USERS
MOVIE_MESSAGE = _struct([
    ("movie_id", T.LongType()),
    ("title", T.StringType()),
    ("release_date", T.StringType()),
    ("imdb_url", T.StringType()),
    ("genres", T.ArrayType(T.StringType())),
])
RATING_MESSAGE = RATING_RECORD
COMBINED_MESSAGE = _struct([
    ("user_id", T.LongType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("occupation", T.StringType()),
    ("zip_code", T.StringType()),
    ("movie_id", T.LongType()),
    ("title", T.StringType()),
    ("release_date", T.StringType()),
    ("imdb_url", T.StringType()),
    ("genres", T.ArrayType(T.StringType())),
    ("rating", T.IntegerType()),
    ("unix_timestamp", T.LongType()),
])

TOPIC_SCHEMAS = {
    USERS_TOPIC: USER_MESSAGE,
    MOVIES_TOPIC: MOVIE_MESSAGE,
    RATINGS_TOPIC: RATING_MESSAGE,
    COMBINED_TOPIC: COMBINED_MESSAGE,
}

# Column order of the combined collection.
COMBINED_COLUMNS = [
    "user_id", "movie_id", "rating", "unix_timestamp", "title", "release_date",
    "video_release_date", "imdb_url", "genres", "age", "sex", "occupation",
    "zip_code",
]

TABLE_SCHEMAS = {
    "users": USERS,
    "movies": MOVIES,
    "ratings": RATINGS,
    "topic_messages": TOPIC_MESSAGES,
    "user_factors": FACTORS,
    "movie_factors": FACTORS,
    "recommendation_requests": RECOMMENDATION_REQUESTS,
    "genre_names": GENRE_NAMES,
    "occupation_names": OCCUPATION_NAMES,
}
