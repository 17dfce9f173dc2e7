"""Exact top-k scoring, rank fusion and the two-hop recommendation."""

from __future__ import annotations

import numpy as np
import pytest

from reelspark.operators import fusion
from reelspark.operators.factors import FactorModel
from reelspark.operators.topk import top_k_dot
from reelspark.plans import recommend as jobs
from tests.compare import assert_same


def factors(spark, ids, matrix):
    return spark.createDataFrame(
        [(int(i), [float(x) for x in row]) for i, row in zip(ids, matrix)], "id bigint, features array<float>"
    )


def brute_top(q_ids, q, c_ids, c, k):
    out = {}
    scores = q @ c.T
    for i, qid in enumerate(q_ids):
        order = np.lexsort((c_ids, -scores[i]))[:k]
        out[int(qid)] = [(int(c_ids[j]), float(scores[i, j])) for j in order]
    return out


@pytest.mark.parametrize("max_bytes", [1 << 30, 200])
def test_top_k_matches_brute_force_with_ties(spark, max_bytes):
    rng = np.random.default_rng(3)
    # Small integer factors make many exact ties, which must go to smaller ids.
    q_ids = rng.permutation(np.arange(1000, 1060))
    c_ids = rng.permutation(np.arange(1, 41))
    q = rng.integers(-2, 3, size=(60, 4)).astype(np.float32)
    c = rng.integers(-2, 3, size=(40, 4)).astype(np.float32)
    for queries, cands, qi, qm, ci, cm in [
        (factors(spark, q_ids, q), factors(spark, c_ids, c), q_ids, q, c_ids, c),
        (factors(spark, c_ids, c), factors(spark, q_ids, q), c_ids, c, q_ids, q),
    ]:
        got = top_k_dot(queries, cands, 5, max_matrix_bytes=max_bytes).collect()
        expected = brute_top(qi, qm, ci, cm, 5)
        by_query = {}
        for r in got:
            by_query.setdefault(r.query_id, []).append((r.rank, r.cand_id, r.score))
        assert set(by_query) == set(int(x) for x in qi)
        for qid, entries in by_query.items():
            entries.sort()
            assert [e[0] for e in entries] == list(range(1, len(entries) + 1))
            assert [(e[1], e[2]) for e in entries] == expected[qid]


def test_top_k_small_tiles(spark):
    rng = np.random.default_rng(5)
    q = rng.normal(size=(30, 3)).astype(np.float32)
    c = rng.normal(size=(25, 3)).astype(np.float32)
    got = top_k_dot(factors(spark, range(30), q), factors(spark, range(25), c), 3, tile_floats=16).collect()
    expected = brute_top(np.arange(30), q, np.arange(25), c, 3)
    for r in got:
        assert expected[r.query_id][r.rank - 1][0] == r.cand_id


def test_rank_fusion_hand_case(spark):
    lists = [[10, 20, 30, 40, 50], [20, 10, 60, 30, 70], [20, 60, 10, 80, 90]]
    seed_users = spark.createDataFrame([(10, u) for u in range(3)], "seed_id bigint, user_id bigint")
    user_lists = spark.createDataFrame(
        [(u, r + 1, m) for u, lst in enumerate(lists) for r, m in enumerate(lst)],
        "user_id bigint, rank int, movie_id bigint",
    )
    fused = fusion.reciprocal_rank_fusion(seed_users, user_lists, 5)
    ranked = fusion.rank_by_score(fusion.exclude_seed(fused)).orderBy("rank").collect()
    assert [r.movie_id for r in ranked] == [20, 60, 30, 40, 80, 50, 70, 90]
    assert [r.score_units for r in ranked] == [150, 50, 35, 15, 15, 12, 12, 12]
    assert ranked[0].score == pytest.approx(2.5)
    assert {r.movie_id: r.score for r in fused.collect()}[10] == pytest.approx(110 / 60)


def test_lists_explode_and_reduce_in_order(spark):
    entries = spark.createDataFrame(
        [(1, 2, 30, 0.5), (1, 1, 20, 0.9), (2, 1, 40, 0.1)],
        "seed_id bigint, rank int, user_id bigint, prediction float",
    )
    lists = fusion.ranked_lists(entries, "seed_id", "user_id", "prediction")
    exploded = fusion.explode_recommendations(lists, "seed_id").orderBy("seed_id", "position").collect()
    assert [(r.seed_id, r.position, r.user_id) for r in exploded] == [(1, 1, 20), (1, 2, 30), (2, 1, 40)]
    ids = {r.seed_id: r.ids for r in fusion.recommendation_ids(lists, "seed_id", "user_id").collect()}
    assert ids == {1: [20, 30], 2: [40]}


def test_unknown_seed_gives_nothing(spark):
    model = FactorModel(
        factors(spark, [1, 2, 3, 4, 5, 6], np.eye(6, 2, dtype=np.float32) + 1),
        factors(spark, [7, 8], np.ones((2, 2), dtype=np.float32)),
    )
    seeds = spark.createDataFrame([(999,), (7,), (7,)], "seed_id bigint")
    result = fusion.similar_movies(model, seeds).collect()
    assert {r.seed_id for r in result} <= {7}
    assert all(r.movie_id != r.seed_id for r in result)


@pytest.mark.parametrize("name, sql", [
    ("recommend_all_users", jobs.RECOMMEND_ALL_USERS_SQL),
    ("recommend_all_movies", jobs.RECOMMEND_ALL_MOVIES_SQL),
    ("top_users_for_movies", jobs.TOP_USERS_FOR_MOVIES_SQL),
    ("top_movies_for_users", jobs.TOP_MOVIES_FOR_USERS_SQL),
    ("recommendation_ids", jobs.RECOMMENDATION_IDS_SQL),
    ("explode_recommendations", jobs.EXPLODE_RECOMMENDATIONS_SQL),
    ("reciprocal_rank_fusion", jobs.RECIPROCAL_RANK_FUSION_SQL),
    ("exclude_seed", jobs.EXCLUDE_SEED_SQL),
    ("similar_movies", jobs.SIMILAR_MOVIES_SQL),
    ("similar_movies_details", jobs.SIMILAR_MOVIES_DETAILS_SQL),
    ("recommend_for_requests", jobs.RECOMMEND_FOR_REQUESTS_SQL),
    ("precompute_similar_movies", jobs.PRECOMPUTE_SIMILAR_MOVIES_SQL),
])
def test_model_jobs_match_reference_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck001.execute(sql).df())


def test_approximate_top_10_recall(spark, sf001):
    exact = jobs.recommend_all_users(spark, sf001).toPandas()
    approx = jobs.approx_recommend_all_users(spark, sf001).toPandas()
    tenth = exact[exact["rank"] == 10].set_index("user_id")["prediction"]
    hit = approx["prediction"] >= approx["user_id"].map(tenth)
    per_user = hit.groupby(approx["user_id"]).mean()
    assert per_user.mean() >= 0.95 and per_user.min() >= 0.7
    assert approx.groupby("user_id").size().eq(10).all()


def test_matrix_bound_comes_from_the_session(spark):
    rng = np.random.default_rng(11)
    q = rng.integers(-3, 4, size=(20, 3)).astype(np.float32)
    c = rng.integers(-3, 4, size=(30, 3)).astype(np.float32)
    expected = brute_top(np.arange(20), q, np.arange(100, 130), c, 4)
    spark.conf.set("spark.reelspark.topk.matrixBytes", "100")
    try:
        got = top_k_dot(factors(spark, range(20), q), factors(spark, range(100, 130), c), 4).collect()
    finally:
        spark.conf.unset("spark.reelspark.topk.matrixBytes")
    for r in got:
        assert expected[r.query_id][r.rank - 1][0] == r.cand_id
    assert len(got) == 80
