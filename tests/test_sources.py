"""Delimited files, JSON records and topic messages: exact round trips."""

from __future__ import annotations

import json
import os

from reelspark.schemas import RATING_RECORD
from reelspark.session import output_dir


def write_lines(spark, lines, name, encoding="UTF-8"):
    path = output_dir(spark, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding=encoding) as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_decode_can_keep_corrupt_values(spark):
    from reelspark.functions.json import decode_json

    # Made-up message values, one of them broken.
    df = spark.createDataFrame([('{"user_id": 1}',), ('{"user_id": 2',)], "value string")
    rows = df.select(decode_json("value", RATING_RECORD, "_corrupt").alias("d")).select("d.*").collect()
    assert rows[0].user_id == 1 and rows[0]._corrupt is None
    assert rows[1].user_id is None and rows[1]._corrupt == '{"user_id": 2'
