"""Lists to serve from: similar films by likes, unrated films per user, new users."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.operators import folding, serving
from reelspark.operators.factors import FactorModel
from reelspark.plans import recommend as jobs
from reelspark.session import output_dir
from tests.compare import assert_same

RATINGS = "user_id long, movie_id long, rating int, unix_timestamp long, line_no long"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name, sql", [
    ("serve_user_lists", jobs.SERVE_USER_LISTS_SQL),
    ("films_liked_together", jobs.FILMS_LIKED_TOGETHER_SQL),
    ("request_coverage", jobs.REQUEST_COVERAGE_SQL),
])
def test_jobs_match_reference_sql(spark, request, folder, name, sql):
    duck = request.getfixturevalue({"sf001": "duck001", "odd": "duck_odd"}[folder])
    assert_same(getattr(jobs, name)(spark, request.getfixturevalue(folder)), duck.execute(sql).df())


def test_ten_films_whenever_ten_are_left(spark):
    """Users who rated nearly all of 40 films, one known to the model and one not."""
    rng = np.random.default_rng(4)
    vectors = lambda ids: spark.createDataFrame([(int(i), [float(x) for x in rng.integers(-9, 9, 3)]) for i in ids], "id long, features array<float>")
    users = spark.createDataFrame([(u,) for u in range(1, 7)], "user_id long")
    movies = spark.createDataFrame([(m,) for m in range(40)], "movie_id long")
    rated = {1: range(30), 2: range(30), 3: range(35), 4: range(35), 5: [], 6: []}
    ratings = spark.createDataFrame([(u, m, None, 0, 0) for u, own in rated.items() for m in [*own, *own, 99]], RATINGS)
    lists = defaultdict(list)
    for r in serving.user_lists(users, movies, ratings, FactorModel(vectors([1, 3, 5]), vectors(range(40)))).orderBy("rank").collect():
        lists[r.user_id, r.source].append(r.movie_id)
    assert {key: len(films) for key, films in lists.items()} == {
        (1, "model"): 10, (3, "model"): 5, (5, "model"): 10, (2, "popular"): 5, (6, "popular"): 10,
    }
    for (user, _), films in lists.items():
        assert len(films) == len(set(films)) and not set(films) & set(rated[user])
    assert lists[2, "popular"] == [30, 31, 32, 33, 34] and lists[6, "popular"] == list(range(10))


def direct_vector(rows, films, reg=0.05):
    features = np.array([films[m] for m, _ in rows], float)
    squares = features.T @ features + reg * len(rows) * np.eye(features.shape[1])
    return np.linalg.solve(squares, features.T @ np.array([r for _, r in rows], float))


def test_new_users_get_the_vector_of_a_direct_solver(spark, monkeypatch):
    monkeypatch.setattr(folding, "ROWS_AT_ONCE", 7)  # users go on across parts
    rng = np.random.default_rng(6)
    films = {m: rng.integers(-32, 33, 20) / 16 for m in range(60)}
    rated = {u: [(int(m), int(r)) for m, r in zip(rng.integers(0, 60, n), rng.integers(1, 6, n))] for u, n in enumerate([1, 3, 400, 20, 5])}
    rows = [(u, m, r, 0, 0) for u, own in rated.items() for m, r in own] + [(2, 999, 5, 0, 0), (2, 1, 6, 0, 0), (8, None, 5, 0, 0), (9, 1, 5, 0, 0)]
    model = FactorModel(
        spark.createDataFrame([(9, [0.0] * 20)], "id long, features array<float>"),
        spark.createDataFrame([(m, [float(x) for x in f]) for m, f in films.items()], "id long, features array<float>"),
    )
    got = {r.user_id: r for r in folding.fold_in_users(spark.createDataFrame(rows, RATINGS).repartition(5), model).collect()}
    assert set(got) == set(rated)
    for user, own in rated.items():
        assert got[user].ratings == len(own)
        assert np.allclose(got[user].features, direct_vector(own, films), atol=2e-6)


def test_one_rating_and_the_saved_model(spark, sf0001):
    one = FactorModel(spark.createDataFrame([], "id long, features array<float>"), spark.createDataFrame([(1, [1.0] + [0.0] * 19)], "id long, features array<float>"))
    row = folding.fold_in_users(spark.createDataFrame([(5, 1, 4, 0, 0)], RATINGS), one).first()
    assert [round(x, 6) for x in row.features] == [3.809524] + [0.0] * 19
    path = output_dir(spark, "folded")
    users = jobs.fold_in_users(spark, sf0001, path)
    loaded = FactorModel.load(spark, path)
    new = users.select(F.col("user_id").alias("id"))
    assert users.count() > 0 and loaded.user_factors.join(new, "id").count() == users.count()
    assert loaded.recommend_items(3, new, "id").count() == 3 * users.count()
