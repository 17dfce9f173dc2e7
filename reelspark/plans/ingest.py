"""Prepare, export, publish and ingest jobs.

The batch side loads the three source tables with fixed schemas, folds the
genre flags, joins the combined collection, exports record sets as JSON and
publishes them as topic messages. The streaming side reads the topic
records, decodes each topic with its declared schema and appends to
checkpointed sinks, merges keyed tables, or quarantines bad messages.

Stream jobs here run with an ``availableNow`` trigger by default: they
consume everything present, stop, and return the sink's content. Started
again on the same checkpoint they resume where they stopped."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import catalog
from reelspark.operators.factors import FactorModel
from reelspark.operators.joins import broadcast_if_bounded
from reelspark.schemas import (
    ALL_TOPICS,
    COMBINED_COLUMNS,
    COMBINED_TOPIC,
    MOVIES_TOPIC,
    RATINGS_TOPIC,
    TOPIC_SCHEMAS,
    USERS_TOPIC,
)
from reelspark.session import output_dir
from reelspark.sources import records as rec
from reelspark.sources import topics
from reelspark.streaming import monitor
from reelspark.streaming import sinks as sk
from reelspark.streaming.source import TopicSource, decode_topic, raw_records, table_folder_source
from reelspark.tables import Tables

AVAILABLE_NOW = {"availableNow": True}
RATING_FIELDS = ["user_id", "movie_id", "rating", "unix_timestamp"]


# Prepare and export ------------------------------------------------------------

def record_sets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four served record sets: users, ratings (without line numbers),
    movies (genres instead of flags) and the combined collection."""
    t = Tables(spark, root)
    return {
        "users": t.users,
        "ratings": t.ratings.select(*RATING_FIELDS),
        "movies": catalog.flags_to_genres(t.movies),
        "combined_collection": catalog.combined_collection(t.ratings, t.movies, t.users),
    }


def prepare_combined_collection(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The prepare job: read users, ratings and the catalogue with explicit
    schemas, fold genres, join, and store the combined collection as a table."""
    t = Tables(spark, root)
    combined = catalog.combined_collection(t.ratings, t.movies, t.users)
    path = output or output_dir(spark, "combined_collection")
    combined.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(combined.schema).parquet(path)


def export_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the ratings as JSON Lines and return the written objects as text."""
    path = output or output_dir(spark, "ratings_records")
    rec.export_records(record_sets(spark, root)["ratings"], path)
    return spark.read.text(path)


def export_all_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The serving export: one folder of JSON Lines per record set. Returns
    (record_set, records) counted from the written folders."""
    base = output or output_dir(spark, "records")
    counts = None
    for name, df in record_sets(spark, root).items():
        path = os.path.join(base, name)
        rec.export_records(df, path)
        written = spark.read.text(path).agg(F.count(F.lit(1)).cast("long").alias("records"))
        written = written.select(F.lit(name).alias("record_set"), "records")
        counts = written if counts is None else counts.unionByName(written)
    return counts


EXPORT_ALL_RECORDS_SQL = """SELECT 'users' AS record_set, count(*) AS records FROM users
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'combined_collection', count(*)
    FROM ratings r JOIN movies m ON r.movie_id = m.movie_id JOIN users u ON r.user_id = u.user_id"""


# Publish -------------------------------------------------------------------------

TOPIC_OF_SET = {
    "users": USERS_TOPIC,
    "movies": MOVIES_TOPIC,
    "ratings": RATINGS_TOPIC,
    "combined_collection": COMBINED_TOPIC,
}


def publish_topic(
    spark: SparkSession,
    root: str,
    output_format: str = "parquet",
    output: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = RATINGS_TOPIC,
) -> DataFrame:
    """Send every rating to `topic` as one JSON message with a null key.
    With the folder format, returns the written messages."""
    messages = topics.to_messages(record_sets(spark, root)["ratings"], topic)
    path = output or output_dir(spark, "messages")
    topics.write_messages(messages, output_format, path, bootstrap_servers)
    if output_format == "kafka":
        return messages
    return topics.read_written_messages(spark, path, output_format)


def publish_all_topics(
    spark: SparkSession,
    root: str,
    output_format: str = "parquet",
    output: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """The producer job: every record of the four sets to its topic, in one
    bulk write (each message carries its topic)."""
    messages = None
    for name, df in record_sets(spark, root).items():
        m = topics.to_messages(df, TOPIC_OF_SET[name])
        messages = m if messages is None else messages.unionByName(m)
    path = output or output_dir(spark, "messages")
    topics.write_messages(messages, output_format, path, bootstrap_servers)
    if output_format == "kafka":
        return messages
    return topics.read_written_messages(spark, path, output_format)


# Decode (batch) --------------------------------------------------------------------

def decode_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed rating records of the ratings topic, with message coordinates."""
    records = Tables(spark, root).topic_messages
    return decode_topic(records, RATINGS_TOPIC, keep=["part_no", "msg_offset"])


def late_rating_report(spark: SparkSession, root: str, late_after_seconds: int = 86400) -> DataFrame:
    """Per arrival day (UTC date of the publish time) of rating messages:
    messages, messages with a positive event time, late messages (published
    more than `late_after_seconds` after their event time) and the largest
    delay in days. This is the late data the rating streams must absorb.
    Days are few and large, so the counts are plain hash aggregates with
    map-side partials."""
    decoded = decode_topic(Tables(spark, root).topic_messages, RATINGS_TOPIC, keep=["msg_ts"])
    timed = F.col("unix_timestamp") > 0
    delay = F.unix_timestamp("msg_ts") - F.col("unix_timestamp")
    late = timed & (delay > late_after_seconds)
    return decoded.groupBy(F.to_date("msg_ts").alias("arrival_day")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count(F.when(timed, 1)).cast("long").alias("timed_messages"),
        F.count(F.when(late, 1)).cast("long").alias("late_messages"),
        (F.max(F.when(late, delay)) / F.lit(86400.0)).alias("max_delay_days"),
    )


# Streams -------------------------------------------------------------------------

def _source(
    root: str, topics_: list[str] | None = None, starting_offsets: str = "earliest", min_partitions: int | None = None
) -> TopicSource:
    return table_folder_source(root, topics_, starting_offsets=starting_offsets, min_partitions=min_partitions)


def _run_to_sink(decoded: DataFrame, name: str, trigger: dict, output: str | None) -> DataFrame:
    spark = decoded.sparkSession
    base = output or output_dir(spark, name)
    sink = sk.IndexSink(format="parquet", path=os.path.join(base, "sink"))
    query = sink.start(decoded, os.path.join(base, "checkpoint"), trigger)
    sk.await_all([query])
    return spark.read.schema(decoded.schema).parquet(sink.path)


def stream_topic(
    spark: SparkSession, root: str, topic: str = RATINGS_TOPIC, trigger: dict = AVAILABLE_NOW,
    output: str | None = None, starting_offsets: str = "earliest",
) -> DataFrame:
    """Raw records of one topic, delivered by a stream into a folder sink.
    The start position and the trigger are parameters."""
    records = _source(root, [topic], starting_offsets).read_stream(spark)
    return _run_to_sink(raw_records(records, topic), "stream_topic", trigger, output)


def _stream_decoded(spark, root, topic, trigger, output, name):
    records = _source(root, [topic]).read_stream(spark)
    return _run_to_sink(decode_topic(records, topic), name, trigger, output)


def stream_users(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None) -> DataFrame:
    """Typed user stream from the users topic."""
    return _stream_decoded(spark, root, USERS_TOPIC, trigger, output, "stream_users")


def stream_movies(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None) -> DataFrame:
    """Typed catalogue stream with parsed release dates."""
    return _stream_decoded(spark, root, MOVIES_TOPIC, trigger, output, "stream_movies")


def stream_ratings(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None) -> DataFrame:
    """Typed rating stream from the ratings topic."""
    return _stream_decoded(spark, root, RATINGS_TOPIC, trigger, output, "stream_ratings")


def stream_combined(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None) -> DataFrame:
    """Typed stream of the pre-joined combined records."""
    return _stream_decoded(spark, root, COMBINED_TOPIC, trigger, output, "stream_combined")


def stream_index_sink(
    spark: SparkSession,
    root: str,
    sink: sk.IndexSink | None = None,
    checkpoint: str | None = None,
    trigger: dict = AVAILABLE_NOW,
) -> DataFrame:
    """Append the decoded rating stream to an index or folder sink with a
    checkpoint. Started again on the same checkpoint it resumes without
    re-appending. Returns the sink's content (folder sinks)."""
    base = output_dir(spark, "rating_index")
    sink = sink or sk.IndexSink(format="parquet", path=os.path.join(base, "sink"))
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    records = _source(root, [RATINGS_TOPIC]).read_stream(spark)
    decoded = decode_topic(records, RATINGS_TOPIC)
    sk.await_all([sk.stream_to_index(records, RATINGS_TOPIC, sink, checkpoint, trigger)])
    if sink.format == sk.ELASTICSEARCH_FORMAT:
        return decoded
    return spark.read.schema(decoded.schema).format(sink.format).load(sink.path)


def stream_fan_out(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """The user stream sent to the checkpointed index and to the console;
    returns the index sink's content."""
    base = output_dir(spark, "user_fan_out")
    records = _source(root, [USERS_TOPIC]).read_stream(spark)
    decoded = decode_topic(records, USERS_TOPIC)
    sink = sk.IndexSink(format="parquet", path=os.path.join(base, "sink"))
    index_query, console_query = sk.fan_out(decoded, sink, os.path.join(base, "checkpoint"), trigger)
    sk.await_all([index_query])
    sk.await_inspection(console_query)
    return spark.read.schema(decoded.schema).parquet(sink.path)


def stream_combined_enrich(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Build the combined collection in the stream: decoded rating messages
    inner-joined with the static users and catalogue tables (each broadcast
    when within the size bound), appended to a checkpointed sink."""
    t = Tables(spark, root)
    records = _source(root, [RATINGS_TOPIC]).read_stream(spark)
    ratings = decode_topic(records, RATINGS_TOPIC)
    movies = broadcast_if_bounded(catalog.flags_to_genres(t.movies), 512)
    users = broadcast_if_bounded(t.users, 128)
    joined = ratings.join(movies, "movie_id", "inner").join(users, "user_id", "inner")
    return _run_to_sink(joined.select(*COMBINED_COLUMNS), "stream_combined_enrich", trigger, None)


def stream_ingest_all(
    spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The ingest job: four concurrent topic-to-sink streams, one checkpoint
    each; the start position and the trigger are parameters. Returns
    (topic, rows) appended per sink."""
    base = output or output_dir(spark, "ingest")
    sinks = {
        topic: sk.IndexSink(format="parquet", path=os.path.join(base, "sinks", topic)) for topic in ALL_TOPICS
    }

    def records(topic: str) -> DataFrame:
        return _source(root, [topic], starting_offsets).read_stream(spark)

    sk.ingest_all(records, sinks, os.path.join(base, "checkpoints"), trigger)
    counts = None
    for topic, sink in sinks.items():
        rows = spark.read.schema(TOPIC_SCHEMAS[topic]).parquet(sink.path)
        c = rows.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(topic).alias("topic"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Keyed upserts ----------------------------------------------------------------------

_COORDS = ["msg_ts", "part_no", "msg_offset"]


def _upsert(spark, root, topic, key, order, value, trigger, output, name, columns, required=()):
    base = output or output_dir(spark, name)
    records = _source(root, [topic]).read_stream(spark)
    decoded = decode_topic(records, topic, keep=_COORDS)
    table = sk.KeyedTable(os.path.join(base, "table"), tuple(key), tuple(order), tuple(value), tuple(required))
    sk.await_all([sk.upsert_stream(decoded, table, os.path.join(base, "checkpoint"), trigger)])
    result = table.read(spark)
    if result is None:
        return spark.createDataFrame([], decoded.select(*columns).schema)
    return result.select(*columns)


def upsert_ratings_index(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None) -> DataFrame:
    """Rating stream merged into a table keyed by (user, film): the latest
    event time wins, then the latest message."""
    return _upsert(
        spark, root, RATINGS_TOPIC, ["user_id", "movie_id"], ["unix_timestamp", *_COORDS],
        ["rating"], trigger, output, "ratings_index", RATING_FIELDS, required=["unix_timestamp"],
    )


def upsert_users_index(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None) -> DataFrame:
    """User stream merged into a table keyed by user id, latest message wins."""
    return _upsert(
        spark, root, USERS_TOPIC, ["user_id"], _COORDS, ["age", "sex", "occupation", "zip_code"],
        trigger, output, "users_index", ["user_id", "age", "sex", "occupation", "zip_code"],
    )


def upsert_movies_index(spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None) -> DataFrame:
    """Catalogue stream merged into a table keyed by film id, latest message
    wins, release dates parsed."""
    return _upsert(
        spark, root, MOVIES_TOPIC, ["movie_id"], _COORDS, ["title", "release_date", "imdb_url", "genres"],
        trigger, output, "movies_index", ["movie_id", "title", "release_date", "imdb_url", "genres"],
    )


# Running figures ------------------------------------------------------------------------

def _running(spark: SparkSession, root: str, name: str, output: str | None, max_files: int | None) -> tuple[DataFrame, str, str]:
    """The rating stream, the folder of a running table and its checkpoint."""
    base = output or output_dir(spark, name)
    source = table_folder_source(root, [RATINGS_TOPIC], max_files_per_trigger=max_files)
    return decode_topic(source.read_stream(spark), RATINGS_TOPIC), os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_model_monitor(
    spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Error of the saved model on live ratings, and how many it cannot score, per day
    of the rating. `max_files` bounds each micro-batch."""
    t = Tables(spark, root)
    decoded, table, checkpoint = _running(spark, root, "model_monitor", output, max_files)
    totals = monitor.daily_errors(decoded, FactorModel(t.user_factors, t.movie_factors))
    return monitor.errors_per_day(monitor.run_totals(totals, ["day"], table, checkpoint, trigger))


STREAM_MODEL_MONITOR_SQL = """WITH messages AS (SELECT CASE WHEN json_valid(v) THEN v END AS v
    FROM (SELECT replace(decode(value), 'NaN', 'null') AS v FROM topic_messages WHERE topic = 'ratings_topic')),
fields AS (SELECT {fields} FROM messages),
records AS (SELECT DISTINCT * FROM fields
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND unix_timestamp > 0),
scored AS (SELECT r.*, list_dot_product(u.features, m.features)::DOUBLE AS prediction
    FROM records r LEFT JOIN user_factors u ON r.user_id = u.id LEFT JOIN movie_factors m ON r.movie_id = m.id)
SELECT CAST(to_timestamp(unix_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, count(prediction) AS scored,
    count(*) - count(prediction) AS unscored, sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM scored GROUP BY 1""".format(fields=", ".join(
    f"CASE WHEN json_type(v, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.{name}') AS BIGINT) END AS {name}"
    for name in RATING_FIELDS
))


def stream_trending_films(
    spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None, max_files: int | None = None, k: int = 10
) -> DataFrame:
    """The `k` films of each week that gained most raters over the week before, kept up
    to date from live ratings."""
    decoded, table, checkpoint = _running(spark, root, "trending_films", output, max_files)
    raters = monitor.run_totals(monitor.weekly_raters(decoded), ["week", "movie_id"], table, checkpoint, trigger)
    return monitor.trending(raters, k)


# Quarantine ----------------------------------------------------------------------------

def quarantine_bad_messages(
    spark: SparkSession, root: str, trigger: dict = AVAILABLE_NOW, output: str | None = None
) -> DataFrame:
    """Sort every message of the four topics into its topic's good sink or
    the quarantine sink, as a checkpointed stream. Returns (topic, part_no,
    msg_offset, reason) for all messages, reason null for good ones."""
    base = output or output_dir(spark, "quarantine")
    # Checking a message is CPU-heavy (a strict parse plus a type per field),
    # so every micro-batch is spread over all cores.
    spread = spark.sparkContext.defaultParallelism
    records = _source(root, list(ALL_TOPICS), min_partitions=spread).read_stream(spark)
    sinks = sk.QuarantineSinks(os.path.join(base, "sinks"))
    sk.await_all([sk.quarantine_stream(records, sinks, os.path.join(base, "checkpoint"), trigger)])
    good = None
    for topic in ALL_TOPICS:
        try:
            g = spark.read.parquet(sinks.good_path(topic)).select(
                F.lit(topic).alias("topic"), "part_no", "msg_offset", F.lit(None).cast("string").alias("reason")
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # a topic may have no good record
                raise
            continue
        good = g if good is None else good.unionByName(g)
    bad = spark.read.parquet(sinks.quarantine_path).select("topic", "part_no", "msg_offset", "reason")
    every = bad if good is None else good.unionByName(bad)
    return every.dropDuplicates(["topic", "part_no", "msg_offset"])
