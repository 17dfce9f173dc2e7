"""End-to-end jobs without a SQL statement of their result: checked by their
laws, exact round trips and batch equivalents."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from reelspark.operators.factors import rmse
from reelspark.plans import ingest
from reelspark.schemas import MOVIE_RECORD, RATING_RECORD, USERS
from reelspark.session import output_dir
from reelspark.streaming.source import decode_topic, raw_records
from reelspark.tables import Tables


def multiset(df):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()), key=str)


def test_published_messages_equal_the_records(spark, sf0001):
    messages = ingest.publish_all_topics(spark, sf0001)
    sets = ingest.record_sets(spark, sf0001)
    assert messages.where("msg_key IS NOT NULL").count() == 0
    for name, topic in ingest.TOPIC_OF_SET.items():
        values = [json.loads(r.value) for r in messages.where(F.col("topic") == topic).collect()]
        assert all("NaN" not in json.dumps(v) for v in values)
        columns = sets[name].columns
        assert all(list(v) == columns or set(v) == set(columns) for v in values)
        got = sorted((tuple(tuple(x) if isinstance(x, list) else x for x in (v[c] for c in columns)) for v in values), key=str)
        assert got == multiset(sets[name])


def test_exported_records_read_back_exactly(spark, sf0001):
    base = output_dir(spark, "export-test")
    counts = {r.record_set: r.records for r in ingest.export_all_records(spark, sf0001, output=base).collect()}
    sets = ingest.record_sets(spark, sf0001)
    schemas = {"users": USERS, "ratings": RATING_RECORD, "movies": MOVIE_RECORD}
    for name, schema in schemas.items():
        back = spark.read.schema(schema).json(os.path.join(base, name))
        assert multiset(back) == multiset(sets[name])
        assert counts[name] == sets[name].count()
    combined = spark.read.schema(sets["combined_collection"].schema).json(os.path.join(base, "combined_collection"))
    assert multiset(combined) == multiset(sets["combined_collection"])


def test_raw_topic_stream_equals_batch(spark, odd):
    batch = raw_records(Tables(spark, odd).topic_messages, "ratings_topic")
    assert multiset(ingest.stream_topic(spark, odd)) == multiset(batch)


def test_fan_out_index_equals_user_stream(spark, odd):
    batch = decode_topic(Tables(spark, odd).topic_messages, "users_topic")
    assert multiset(ingest.stream_fan_out(spark, odd)) == multiset(batch)


def test_movie_upserts_keep_latest_message(spark, odd):
    from pyspark.sql import Window

    got = ingest.upsert_movies_index(spark, odd)
    decoded = decode_topic(Tables(spark, odd).topic_messages, "movies_topic", keep=["msg_ts", "part_no", "msg_offset"])
    w = Window.partitionBy("movie_id").orderBy(F.desc("msg_ts"), F.desc("part_no"), F.desc("msg_offset"))
    expected = decoded.where("movie_id IS NOT NULL").withColumn("_r", F.row_number().over(w)).where("_r = 1")
    cols = ["movie_id", "title", "release_date", "imdb_url", "genres"]
    assert multiset(got.select(*cols)) == multiset(expected.select(*cols))



def test_late_rating_report_equals_pandas(spark, odd):
    report = {r.arrival_day: r for r in ingest.late_rating_report(spark, odd).collect()}
    decoded = decode_topic(Tables(spark, odd).topic_messages, "ratings_topic", keep=["msg_ts"]).toPandas()
    decoded["day"] = decoded["msg_ts"].dt.date
    published = decoded["msg_ts"].astype("int64") // 10**9
    delay = published - decoded["unix_timestamp"]
    timed = decoded["unix_timestamp"].fillna(0) > 0
    late = timed & (delay > 86400)
    for day, group in decoded.groupby("day"):
        row = report[day]
        assert row.messages == len(group)
        assert row.timed_messages == int(timed[group.index].sum())
        assert row.late_messages == int(late[group.index].sum())
        if row.late_messages:
            assert abs(row.max_delay_days - delay[group.index][late[group.index]].max() / 86400) < 1e-9
    assert len(report) == decoded["day"].nunique()
