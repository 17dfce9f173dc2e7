"""Message decoding and classification checked against plain-Python versions
written with the standard `json` module, over every message of the odd tables."""

from __future__ import annotations

import datetime
import json
import math
import re

from reelspark.schemas import TOPIC_SCHEMAS
from reelspark.streaming import sinks as sk
from reelspark.streaming.source import decode_topic
from reelspark.tables import Tables
from pyspark.sql import types as T

INT_LIMITS = {T.LongType: 2**63, T.IntegerType: 2**31}


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def parse(raw):
    if raw is None or len(raw) == 0:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def reason(topic, raw):
    if raw is None or len(raw) == 0:
        return "empty"
    obj = parse(raw)
    if obj is None:
        return "not_json"
    for f in TOPIC_SCHEMAS[topic].fields:
        if f.name not in obj or _missing(obj[f.name]):
            continue
        v = obj[f.name]
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            ok = _is_int(v) and abs(v) < 2**63
        elif isinstance(f.dataType, T.StringType):
            ok = isinstance(v, str)
        else:
            ok = isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)
        if not ok:
            return "bad_field"
    ids = sk.TOPIC_ID_FIELDS[topic]
    if any(name not in obj or _missing(obj[name]) for name in ids):
        return "missing_id"
    return None


def decoded(topic, raw):
    obj = parse(raw) or {}
    out = []
    for f in TOPIC_SCHEMAS[topic].fields:
        v = obj.get(f.name)
        if _missing(v):
            out.append(None)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            limit = INT_LIMITS[type(f.dataType)]
            out.append(v if _is_int(v) and -limit <= v < limit else None)
        elif isinstance(f.dataType, T.StringType):
            out.append(v if isinstance(v, str) else None)
        else:
            out.append(tuple(v) if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v) else None)
    return tuple(out)


DATE_TEXT = re.compile(r"[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def release_date(text):
    if text is None or not DATE_TEXT.fullmatch(text):
        return None
    day, month, year = text.split("-")
    try:
        return datetime.date(int(year), MONTHS.index(month) + 1, int(day))
    except ValueError:
        return None


def test_classification_matches_python(spark, odd):
    messages = Tables(spark, odd).topic_messages
    rows = messages.select("topic", "part_no", "msg_offset", "value").collect()
    expected = {(r.topic, r.part_no, r.msg_offset): reason(r.topic, r.value) for r in rows}
    got = {
        (r.topic, r.part_no, r.msg_offset): r.reason
        for r in sk.classify_messages(messages).select("topic", "part_no", "msg_offset", "reason").collect()
    }
    assert got == expected


def test_decoding_matches_python(spark, odd):
    messages = Tables(spark, odd).topic_messages
    for topic in ["ratings_topic", "users_topic", "movies_topic", "combined_collection_topic"]:
        rows = messages.where(f"topic = '{topic}'").select("part_no", "msg_offset", "value").collect()
        names = TOPIC_SCHEMAS[topic].names
        expected = {}
        for r in rows:
            values = list(decoded(topic, r.value))
            if "release_date" in names:
                i = names.index("release_date")
                values[i] = release_date(values[i])
            expected[(r.part_no, r.msg_offset)] = tuple(values)
        spark_rows = decode_topic(messages, topic, keep=["part_no", "msg_offset"]).collect()
        got = {
            (r.part_no, r.msg_offset): tuple(tuple(x) if isinstance(x, list) else x for x in list(r)[2:])
            for r in spark_rows
        }
        assert got == expected


def test_only_one_whole_json_object_counts(spark):
    from pyspark.sql import functions as F

    from reelspark.functions.json import decode_json, object_schema, parse_for_check
    from reelspark.schemas import RATING_RECORD

    good = '{"user_id": 1, "movie_id": 2, "rating": NaN, "unix_timestamp": 3}'
    bad = [good + " xyz", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", good[:-1], "", None,
           good + "] xyz", good + "] [" + good, good + "} xyz", good + "]", good + "}", good + "," + good + "] xyz", good + "]}"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([good, " " + good + "\n", *bad])], "i int, value string")
    out = rows.select(
        "i", decode_json("value", RATING_RECORD).alias("r"), object_schema(parse_for_check("value")).startswith("OBJECT<").alias("ok"),
        decode_json("value", RATING_RECORD, "raw").alias("kept"),
    ).select("i", "r.*", F.coalesce("ok", F.lit(False)).alias("ok"), F.col("kept.raw").alias("raw")).orderBy("i").collect()
    for row in out[:2]:
        assert (row.user_id, row.movie_id, row.rating, row.unix_timestamp, row.ok) == (1, 2, None, 3, True)
    for row, value in zip(out[2:], bad, strict=True):
        assert (row.user_id, row.movie_id, row.rating, row.unix_timestamp, row.ok, row.raw) == (None, None, None, None, False, value), value
