"""Physical plan checks: no row-at-a-time Python in the hot path, filters and
column pruning reach the scan, and no window sorts the whole log in one
partition (unpartitioned windows only run over aggregated prefix tables)."""

from __future__ import annotations

import re

import pytest

from reelspark.plans import catalog

SKIPPABLE = ("Sort ", "Exchange ", "AQEShuffleRead", "InputAdapter", "WholeStageCodegen", "*(", "ShuffleQueryStage", "Project ")


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def depth(line: str) -> int:
    m = re.search(r"[A-Za-z*]", line)
    return m.start() if m else 0


def unpartitioned_windows_over_raw_rows(lines: list[str]) -> list[str]:
    bad = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        first_arg = spec.split(",", 1)[0]
        if " ASC " not in first_arg + " " and " DESC " not in first_arg + " ":
            continue
        d = depth(line)
        for child in lines[i + 1:]:
            if depth(child) <= d:
                break
            body = child.strip().lstrip(":+- ").strip()
            if body.startswith(SKIPPABLE) or body.startswith("Window ["):
                continue
            if not body.startswith("HashAggregate"):
                bad.append(line.strip())
            break
    return bad


def test_page_filter_and_pruning_reach_the_scan(spark, sf0001):
    text = "\n".join(plan_lines(catalog.page_ratings(spark, sf0001)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(line_no", text)


def test_summary_reads_only_needed_columns(spark, sf0001):
    text = "\n".join(plan_lines(catalog.movie_rating_stats(spark, sf0001)))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("unix_timestamp" not in s and "line_no" not in s for s in schemas)


def test_detector_flags_a_global_window(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from reelspark.tables import Tables

    ratings = Tables(spark, sf0001).ratings
    numbered = ratings.withColumn("p", F.row_number().over(Window.orderBy("line_no")))
    assert unpartitioned_windows_over_raw_rows(plan_lines(numbered)) != []


def test_top_films_move_each_factor_row_once_and_never_through_the_driver(spark, sf0001):
    from reelspark.plans import recommend

    text = "\n".join(plan_lines(recommend.recommend_all_users(spark, sf0001)))
    assert "MapInArrow" in text and "Broadcast" not in text and "Window" not in text
    assert len(re.findall(r"Exchange", text)) == 1


def test_request_answers_are_broadcast(spark, sf0001):
    from reelspark.plans import recommend

    text = "\n".join(plan_lines(recommend.recommend_for_requests(spark, sf0001)))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
