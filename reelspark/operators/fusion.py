"""Ranked lists, reciprocal-rank fusion and the two-hop item-to-item
recommendation built from them.

For a seed film s: U(s) are the users the model predicts will rate s
highest, L(u) the films predicted highest for user u, and
``score(m) = sum over u in U(s) of 1 / rank(m in L(u))`` with ranks from 1
and every user weighted equally. Scores are summed as integers in units of
1/lcm(1..k), so equal fractions are exactly equal and ranking is stable."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.factors import FactorModel


def score_unit(list_length: int) -> int:
    """lcm(1..list_length): the denominator that makes every 1/rank integral."""
    return reduce(lambda a, b: a * b // math.gcd(a, b), range(1, list_length + 1), 1)


def ranked_lists(
    entries: DataFrame, key_col: str, id_col: str, score_col: str, list_col: str = "recommendations"
) -> DataFrame:
    """Nest ranked rows (key, rank, id, score) into one array of
    struct(id, score) per key, best first (the layout of MLlib's
    recommendFor* output). Each group has at most the list length in rows."""
    nested = entries.groupBy(key_col).agg(
        F.array_sort(F.collect_list(F.struct("rank", id_col, score_col))).alias("_l")
    )
    return nested.select(
        key_col, F.transform("_l", lambda e: F.struct(e[id_col].alias(id_col), e[score_col].alias(score_col))).alias(list_col)
    )


def explode_recommendations(
    lists: DataFrame,
    key_col: str,
    list_col: str = "recommendations",
    position_col: str = "position",
) -> DataFrame:
    """One row per list entry: the key, its 1-based position in the list and
    the entry's fields, in list order; nothing is lost or repeated."""
    exploded = lists.select(key_col, F.posexplode(list_col).alias("_pos", "_entry"))
    return exploded.select(
        key_col, (F.col("_pos") + 1).cast("int").alias(position_col), "_entry.*"
    )


def recommendation_ids(
    lists: DataFrame, key_col: str, id_field: str, list_col: str = "recommendations", output_col: str = "ids"
) -> DataFrame:
    """Reduce each ranked list of (id, score) structs to the ordered array of ids."""
    return lists.select(key_col, F.transform(list_col, lambda e: e[id_field]).alias(output_col))


def reciprocal_rank_fusion(
    seed_users: DataFrame,
    user_lists: DataFrame,
    list_length: int = 5,
) -> DataFrame:
    """Fuse the lists of each seed's users.

    `seed_users` holds (seed_id, user_id) pairs, `user_lists` ranked rows
    (user_id, rank, movie_id). Returns (seed_id, movie_id, score_units,
    score): score_units is the integer sum of unit/rank with unit =
    lcm(1..list_length), and score = score_units / unit. The seed itself is
    kept. One user may serve many seeds; the join is on user id, and the
    list side holds at most `list_length` rows per user."""
    unit = score_unit(list_length)
    pairs = seed_users.select("seed_id", "user_id").distinct()
    joined = pairs.join(user_lists.select("user_id", "rank", "movie_id"), "user_id", "inner")
    fused = joined.groupBy("seed_id", "movie_id").agg(
        F.sum(F.expr(f"CAST({unit} AS BIGINT) div rank")).alias("score_units")
    )
    return fused.withColumn("score", F.col("score_units") / F.lit(float(unit)))


def exclude_seed(fused: DataFrame) -> DataFrame:
    """Drop each seed from its own candidates. Scores of the others are
    untouched: removal happens after scoring, so no rank moves up."""
    return fused.where(F.col("movie_id") != F.col("seed_id"))


def rank_by_score(fused: DataFrame) -> DataFrame:
    """Add `rank`: 1 for the best score of each seed, then 2, 3, ... with no
    gaps and no cut-off; equal scores go to the smaller movie id. The window
    per seed holds at most (users x list length) rows."""
    order = Window.partitionBy("seed_id").orderBy(F.desc("score_units"), F.asc("movie_id"))
    return fused.withColumn("rank", F.row_number().over(order).cast("int"))


def top_users_for_seeds(model: FactorModel, seeds: DataFrame, n_users: int = 5) -> DataFrame:
    """(seed_id, rank, user_id, prediction): U(s) for every distinct seed that
    has factors; unknown seeds give nothing."""
    top = model.recommend_users(n_users, seeds.select(F.col("seed_id").alias("movie_id")))
    return top.withColumnRenamed("movie_id", "seed_id")


def similar_movies(
    model: FactorModel,
    seeds: DataFrame,
    n_users: int = 5,
    n_movies: int = 5,
) -> DataFrame:
    """Two-hop recommendation for the distinct `seed_id` values of `seeds`:
    (seed_id, movie_id, score, rank), at most n_users x n_movies per seed,
    the seed removed after scoring, ranked by exact score then film id.

    Hop one (top users per seed) is written once to the checkpoint folder,
    since both the second hop and the fusion read it."""
    first_hop = top_users_for_seeds(model, seeds, n_users).checkpoint(eager=True)
    second_hop = model.recommend_items(n_movies, first_hop.select("user_id").distinct())
    fused = reciprocal_rank_fusion(first_hop, second_hop, n_movies)
    ranked = rank_by_score(exclude_seed(fused))
    return ranked.select("seed_id", "movie_id", "score", "rank")
