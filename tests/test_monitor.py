"""Running figures over live ratings: many batches, late and repeated records, restarts."""

from __future__ import annotations

import datetime
import json
from collections import defaultdict

import pytest

from reelspark.plans import ingest
from reelspark.schemas import RATINGS_TOPIC, TOPIC_MESSAGES
from reelspark.session import output_dir
from tests.compare import assert_same

DAY = 86400


def publish(spark, folder, records, first_offset):
    """Add one file of rating messages to the topic table of `folder`."""
    sent = datetime.datetime(2024, 1, 1)
    rows = [(RATINGS_TOPIC, 0, first_offset + i, sent, None, bytearray(json.dumps(r).encode())) for i, r in enumerate(records)]
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def record(user, film, rating, day, second=5):
    return {"user_id": user, "movie_id": film, "rating": rating, "unix_timestamp": day * DAY + second}


@pytest.fixture
def folder(spark, tmp_path):
    for name, ids in (("user_factors", [1, 2, 3]), ("movie_factors", [1, 2])):
        spark.createDataFrame([(i, [float(i), 0.5]) for i in ids], "id long, features array<float>").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


BATCHES = [
    [record(1, 1, 5, 19000), record(1, 1, 5, 19000), record(9, 1, 4, 19000), record(2, 2, 9, 19000), record(2, None, 3, 19000)],
    [record(1, 1, 5, 19000), record(2, 2, 3, 19001), record(1, 1, 5, 19000, 6), {"user_id": 1, "movie_id": 1, "rating": "4", "unix_timestamp": DAY}],
    [record(3, 2, 1, 18000), record(2, 2, 3, 19001), record(9, 8, 2, 19008), record(3, 1, 2, 19001, 0)],
]


def expected_errors(records):
    days = defaultdict(lambda: [0, 0, 0.0])
    for user, film, rating, time in {tuple(r.values()) for r in records}:
        if user and film and isinstance(rating, int) and 1 <= rating <= 5:
            day = days[datetime.date(1970, 1, 1) + datetime.timedelta(time // DAY)]
            if user in (1, 2, 3) and film in (1, 2):
                day[0] += 1
                day[2] += (rating - (user * film + 0.25)) ** 2
            else:
                day[1] += 1
    return {(day, n, m, round((total / n) ** 0.5, 9) if n else None) for day, (n, m, total) in days.items()}


def test_monitor_counts_every_record_once(spark, folder):
    """Each file is a batch; the stream stops and starts again in between."""
    base, sent = output_dir(spark, "monitor"), []
    for i, records in enumerate([BATCHES[0] , BATCHES[1] + BATCHES[2], BATCHES[2]]):
        publish(spark, folder, records[: len(records) // 2], 100 * i)
        publish(spark, folder, records[len(records) // 2 :], 100 * i + 50)
        sent += records
        for _ in range(2):  # a second run finds nothing new
            got = ingest.stream_model_monitor(spark, folder, output=base, max_files=1).collect()
            assert {(r.day, r.scored, r.unscored, r.rmse and round(r.rmse, 9)) for r in got} == expected_errors(sent)


def test_monitor_matches_reference_sql(spark, odd, duck_odd):
    assert_same(ingest.stream_model_monitor(spark, odd), duck_odd.execute(ingest.STREAM_MODEL_MONITOR_SQL).df())


def expected_trends(records, k):
    raters = defaultdict(set)
    for r in records:
        day = datetime.date(1970, 1, 1) + datetime.timedelta(r["unix_timestamp"] // DAY)
        raters[day - datetime.timedelta(day.weekday()), r["movie_id"]].add(r["user_id"])
    weeks = defaultdict(list)
    for (week, film), users in raters.items():
        gain = len(users) - len(raters.get((week - datetime.timedelta(7), film), ()))
        if gain > 0:
            weeks[week].append((-gain, -len(users), film))
    return {(week, i + 1, film, -n, -gain) for week, films in weeks.items() for i, (gain, n, film) in enumerate(sorted(films)[:k])}


def test_trends_follow_late_ratings(spark, folder):
    first = [record(u, f, 4, 19000 + d) for u in range(6) for f in range(1, 5) for d in (0, 7, 9) if (u + f + d) % 3]
    late = [record(u, 1, 2, 19001) for u in range(20, 29)]  # raises one week and lowers the next one's gain
    base, sent = output_dir(spark, "trends"), []
    for i, records in enumerate([first, late + first[:5]]):
        publish(spark, folder, records, 1000 * i)
        sent += records
        got = ingest.stream_trending_films(spark, folder, output=base, k=3).collect()
        assert {tuple(r) for r in got} == expected_trends(sent, 3)
