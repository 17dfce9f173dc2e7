"""Positions in file order, holdouts, folds, paging and random splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelspark.operators import ordering
from reelspark.schemas import RATINGS


def rows_for_users(spark, users):
    return spark.createDataFrame(
        [(u, i, 3, 100, line) for i, (line, u) in enumerate(users, start=1)], RATINGS
    )


def test_paging(spark):
    ratings = rows_for_users(spark, [(100 + 7 * i, i % 4) for i in range(30)])
    page = ordering.page_by_position(ratings, "line_no", 5, 3).orderBy("position").collect()
    assert [r.position for r in page] == [5, 6, 7]
    assert [r.line_no for r in page] == [135, 142, 149]
    assert ordering.page_by_position(ratings, "line_no", None, 3).count() == 30
    assert ordering.page_by_position(ratings, "line_no", 29, 10).count() == 1
    assert ordering.page_by_position(ratings, "line_no", 30, 10).count() == 0
    with pytest.raises(ValueError):
        ordering.page_by_position(ratings, "line_no", -1, 3)


def test_positions_do_not_depend_on_bucket_width_or_partitions(spark, odd):
    from reelspark.tables import Tables

    ratings = Tables(spark, odd).ratings
    wide = ordering.add_position(ratings, "line_no", "p").select("line_no", "p")
    narrow_bounds = ordering.order_bounds(ratings, "line_no", bucket_rows=97)
    narrow = ordering.add_position(ratings.repartition(7), "line_no", "p", bounds=narrow_bounds)
    assert sorted(wide.collect()) == sorted(narrow.select("line_no", "p").collect())
    per_user = ordering.add_position(ratings, "line_no", "p", ["user_id"], bounds=narrow_bounds)
    check = per_user.groupBy("user_id").agg(F.min("p").alias("lo"), F.max("p").alias("hi"), F.count("*").alias("n"))
    assert check.where("lo != 0 OR hi != n - 1").count() == 0
