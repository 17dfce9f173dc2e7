"""Recommendation jobs over a saved factor model.

The model is the pair of tables ``user_factors`` and ``movie_factors``;
requests come from ``recommendation_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import folding, fusion, likes, serving
from reelspark.operators.catalog import flags_to_genres
from reelspark.operators.factors import FactorModel
from reelspark.operators.joins import broadcast_if_bounded
from reelspark.plans.catalog import GENRES_SQL
from reelspark.session import output_dir
from reelspark.tables import Tables


def saved_model(spark: SparkSession, root: str) -> FactorModel:
    t = Tables(spark, root)
    return FactorModel(t.user_factors, t.movie_factors)


def requested_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films named in the request log, as `seed_id`."""
    requests = Tables(spark, root).recommendation_requests
    return requests.select(F.col("movie_id").alias("seed_id")).distinct()


def recommend_all_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top `k` films for every user of the saved model."""
    return saved_model(spark, root).recommend_items(k)


def recommend_all_movies(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every film of the saved model, the `k` users it suits best."""
    return saved_model(spark, root).recommend_users(k)


def top_users_for_movies(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The `k` best users of every requested film that has factors."""
    seeds = requested_seeds(spark, root).select(F.col("seed_id").alias("movie_id"))
    return saved_model(spark, root).recommend_users(k, seeds)


def top_movies_for_users(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The `k` best films of every registered user that has factors."""
    users = Tables(spark, root).users.select("user_id")
    return saved_model(spark, root).recommend_items(k, users)


def seed_user_lists(spark: SparkSession, root: str, n_users: int = 5) -> DataFrame:
    """U(s) of every requested seed as ranked lists: (seed_id, recommendations
    array<struct<user_id, prediction>>), the shape MLlib's item-subset
    recommendation returns."""
    top = fusion.top_users_for_seeds(saved_model(spark, root), requested_seeds(spark, root), n_users)
    return fusion.ranked_lists(top, "seed_id", "user_id", "prediction")


def explode_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """U(s) lists of the requested seeds unnested: (seed_id, position, user_id, prediction)."""
    return fusion.explode_recommendations(seed_user_lists(spark, root), "seed_id")


def recommendation_ids(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every registered user with factors, the ordered array of their `k`
    best film ids."""
    top = top_movies_for_users(spark, root, k)
    lists = fusion.ranked_lists(top, "user_id", "movie_id", "prediction")
    return fusion.recommendation_ids(lists, "user_id", "movie_id", output_col="movie_ids")


def _fused(spark: SparkSession, root: str, n_users: int = 5, n_movies: int = 5) -> DataFrame:
    model = saved_model(spark, root)
    first_hop = fusion.top_users_for_seeds(model, requested_seeds(spark, root), n_users).checkpoint(eager=True)
    second_hop = model.recommend_items(n_movies, first_hop.select("user_id").distinct())
    return fusion.reciprocal_rank_fusion(first_hop, second_hop, n_movies)


def reciprocal_rank_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Fused scores of every requested seed's candidates, seed included."""
    return _fused(spark, root).select("seed_id", "movie_id", "score")


def exclude_seed(spark: SparkSession, root: str) -> DataFrame:
    """Fused candidates with each seed removed after scoring."""
    return fusion.exclude_seed(_fused(spark, root)).select("seed_id", "movie_id", "score")


def rank_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of every seed ranked by fused score, no cut-off."""
    ranked = fusion.rank_by_score(fusion.exclude_seed(_fused(spark, root)))
    return ranked.select("seed_id", "movie_id", "score", "rank")


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """Two-hop similar films for every requested seed."""
    return fusion.similar_movies(saved_model(spark, root), requested_seeds(spark, root))


def with_details(similar: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach catalogue details to ranked candidates; candidates without a
    catalogue row are dropped and ranks keep the values given before."""
    catalogue = flags_to_genres(movies).select("movie_id", "title", "release_date", "imdb_url", "genres")
    return similar.join(catalogue, "movie_id", "inner").select(
        "seed_id", "movie_id", "score", "rank", "title", "release_date", "imdb_url", "genres"
    )


def similar_movies_details(spark: SparkSession, root: str) -> DataFrame:
    """The serving answer for every requested seed: similar films with score,
    rank and catalogue details."""
    return with_details(similar_movies(spark, root), Tables(spark, root).movies)


def recommend_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request answered in batch: (request_id, movie_id, score,
    rank). Each distinct seed is computed once (at most 25 rows per seed),
    written to the checkpoint folder, and joined back to all the requests
    naming it; within the size bound the answers are broadcast, so a heavily
    requested film never gathers its requests in one shuffle partition."""
    t = Tables(spark, root)
    answers = (
        with_details(similar_movies(spark, root), t.movies)
        .select("seed_id", "movie_id", "score", "rank")
        .checkpoint(eager=True)
    )
    answers = broadcast_if_bounded(answers, 64)
    requests = t.recommendation_requests.select("request_id", F.col("movie_id").alias("seed_id"))
    return requests.join(answers, "seed_id", "inner").select("request_id", "movie_id", "score", "rank")


def precompute_similar_movies(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Two-hop similar films for every film of the model, written as a table
    clustered by seed (hash-partitioned on seed_id, sorted by seed and rank)
    so a server can read one seed's rows without computing anything."""
    model = saved_model(spark, root)
    seeds = model.item_factors.select(F.col("id").alias("seed_id"))
    table = fusion.similar_movies(model, seeds)
    path = output or output_dir(spark, "similar_movies")
    (
        table.repartition("seed_id")
        .sortWithinPartitions("seed_id", "rank")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return spark.read.parquet(path).select("seed_id", "movie_id", "score", "rank")


def approx_recommend_all_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top `k` films per user where a small loss would be allowed. Exact scoring is used:
    at catalogue sizes of thousands of films it was faster than an index of clusters."""
    return saved_model(spark, root).recommend_items(k)


# Lists and tables to serve from ------------------------------------------------------

def _stored_by(table: DataFrame, key: str, name: str, output: str | None) -> DataFrame:
    """Write `table` clustered by `key`, so that a server finds a key's rows together."""
    path = output or output_dir(table.sparkSession, name)
    table.repartition(key).sortWithinPartitions(key, "rank").write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def serve_user_lists(spark: SparkSession, root: str, k: int = 10, output: str | None = None) -> DataFrame:
    """The lists behind a start page: `k` catalogue films that the user has not rated,
    for every registered user, written as a table keyed by user."""
    t = Tables(spark, root)
    lists = serving.user_lists(t.users, t.movies, t.ratings, saved_model(spark, root), k)
    return _stored_by(lists, "user_id", "user_lists", output)


SERVE_USER_LISTS_SQL = """WITH rated AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL),
popular AS (SELECT movie_id, count(*) AS raters FROM rated GROUP BY movie_id),
candidates AS (
    SELECT u.user_id, m.movie_id, 'model' AS source, list_dot_product(uf.features, mf.features)::DOUBLE AS score
    FROM users u JOIN user_factors uf ON u.user_id = uf.id, movies m JOIN movie_factors mf ON m.movie_id = mf.id
    UNION ALL
    SELECT u.user_id, m.movie_id, 'popular', p.raters
    FROM users u, movies m JOIN popular p ON m.movie_id = p.movie_id
    WHERE u.user_id NOT IN (SELECT id FROM user_factors)),
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY score DESC, c.movie_id) AS rank
    FROM candidates c ANTI JOIN rated r ON c.user_id = r.user_id AND c.movie_id = r.movie_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, source FROM ranked WHERE rank <= 10"""


def films_liked_together(spark: SparkSession, root: str, k: int = 10, output: str | None = None) -> DataFrame:
    """For every film the `k` films most liked by the same users, from the rating log
    alone, written as a table keyed by seed."""
    return _stored_by(likes.films_liked_together(Tables(spark, root).ratings, k), "seed_id", "films_liked_together", output)


FILMS_LIKED_TOGETHER_SQL = """WITH latest AS (
    SELECT user_id, movie_id, rating, row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY unix_timestamp DESC, line_no DESC) AS n
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND unix_timestamp IS NOT NULL),
likes AS (SELECT user_id, movie_id FROM latest WHERE n = 1 AND rating IN (4, 5)),
likers AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (SELECT a.movie_id AS seed_id, b.movie_id, count(*) AS common
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
scored AS (SELECT p.*, common / (x.n + y.n - common) AS similarity
    FROM pairs p JOIN likers x ON p.seed_id = x.movie_id JOIN likers y ON p.movie_id = y.movie_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY similarity DESC, common DESC, movie_id) AS rank FROM scored)
SELECT seed_id, CAST(rank AS INTEGER) AS rank, movie_id, common, similarity FROM ranked WHERE rank <= 10"""


def fold_in_users(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Vectors for users whom the saved model does not know, from their ratings; the
    model is saved with them, ready to be loaded."""
    model = saved_model(spark, root)
    users = folding.fold_in_users(Tables(spark, root).ratings, model).checkpoint()
    folding.with_users(model, users).save(output or output_dir(spark, "model_with_new_users"))
    return users


def request_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many requests for similar films the saved model can answer with at
    least one catalogued film: day, requests, covered, share."""
    answered = with_details(similar_movies(spark, root), Tables(spark, root).movies).select("seed_id").distinct().checkpoint()
    requests = Tables(spark, root).recommendation_requests.select(F.to_date("requested_at").alias("day"), F.col("movie_id").alias("seed_id"))
    # Counted by seed first: one film may be asked for in a large part of all requests.
    by_seed = requests.groupBy("day", "seed_id").agg(F.count(F.lit(1)).alias("requests"))
    covered = by_seed.join(answered.withColumn("answered", F.lit(True)), "seed_id", "left")
    per_day = covered.groupBy("day").agg(
        F.sum("requests").alias("requests"), F.coalesce(F.sum(F.when(F.col("answered"), F.col("requests"))), F.lit(0)).alias("covered")
    )
    return per_day.withColumn("share", F.col("covered") / F.col("requests"))


# Reference SQL (DuckDB, one view per input table) for the model queries. The
# building blocks are shared: scored pairs, U(s) and L(u), then fusion.

def _top_sql(query_table: str, cand_table: str, k: int, query_filter: str = "") -> str:
    """Top `k` candidates per query by dot product, ties to the smaller id."""
    return f"""SELECT query_id, cand_id, score, rnk FROM (
    SELECT q.id AS query_id, c.id AS cand_id, list_dot_product(q.features, c.features) AS score,
        row_number() OVER (PARTITION BY q.id
            ORDER BY list_dot_product(q.features, c.features) DESC, c.id) AS rnk
    FROM {query_table} q, {cand_table} c {query_filter}) WHERE rnk <= {k}"""


RECOMMEND_ALL_USERS_SQL = f"""SELECT query_id AS user_id, CAST(rnk AS INTEGER) AS rank,
    cand_id AS movie_id, score AS prediction
FROM ({_top_sql('user_factors', 'movie_factors', 10)})"""

RECOMMEND_ALL_MOVIES_SQL = f"""SELECT query_id AS movie_id, CAST(rnk AS INTEGER) AS rank,
    cand_id AS user_id, score AS prediction
FROM ({_top_sql('movie_factors', 'user_factors', 5)})"""

TOP_USERS_FOR_MOVIES_SQL = f"""SELECT query_id AS movie_id, CAST(rnk AS INTEGER) AS rank,
    cand_id AS user_id, score AS prediction
FROM ({_top_sql('movie_factors', 'user_factors', 5,
               'WHERE q.id IN (SELECT movie_id FROM recommendation_requests)')})"""

TOP_MOVIES_FOR_USERS_SQL = f"""SELECT query_id AS user_id, CAST(rnk AS INTEGER) AS rank,
    cand_id AS movie_id, score AS prediction
FROM ({_top_sql('user_factors', 'movie_factors', 5, 'WHERE q.id IN (SELECT user_id FROM users)')})"""

RECOMMENDATION_IDS_SQL = f"""SELECT user_id, list(movie_id ORDER BY rank) AS movie_ids
FROM ({TOP_MOVIES_FOR_USERS_SQL}) GROUP BY user_id"""

EXPLODE_RECOMMENDATIONS_SQL = f"""SELECT movie_id AS seed_id, rank AS position, user_id, prediction
FROM ({TOP_USERS_FOR_MOVIES_SQL})"""

_FIRST_HOP_SQL = f"""SELECT query_id AS seed_id, cand_id AS user_id
FROM ({_top_sql('movie_factors', 'user_factors', 5,
               'WHERE q.id IN (SELECT movie_id FROM recommendation_requests)')})"""

_SECOND_HOP_SQL = f"""SELECT query_id AS user_id, cand_id AS movie_id, rnk
FROM ({_top_sql('user_factors', 'movie_factors', 5,
               'WHERE q.id IN (SELECT user_id FROM first_hop)')})"""

_FUSED_SQL = f"""WITH first_hop AS ({_FIRST_HOP_SQL}), second_hop AS ({_SECOND_HOP_SQL}),
fused AS (SELECT h1.seed_id, h2.movie_id, sum(60 // h2.rnk) AS units
    FROM first_hop h1 JOIN second_hop h2 ON h1.user_id = h2.user_id GROUP BY h1.seed_id, h2.movie_id)"""

RECIPROCAL_RANK_FUSION_SQL = f"""{_FUSED_SQL}
SELECT seed_id, movie_id, CAST(units AS DOUBLE) / 60 AS score FROM fused"""

EXCLUDE_SEED_SQL = f"""{_FUSED_SQL}
SELECT seed_id, movie_id, CAST(units AS DOUBLE) / 60 AS score FROM fused WHERE movie_id <> seed_id"""

RANK_BY_SCORE_SQL = f"""{_FUSED_SQL}
SELECT seed_id, movie_id, CAST(units AS DOUBLE) / 60 AS score,
    CAST(row_number() OVER (PARTITION BY seed_id ORDER BY units DESC, movie_id) AS INTEGER) AS rank
FROM fused WHERE movie_id <> seed_id"""

SIMILAR_MOVIES_SQL = RANK_BY_SCORE_SQL

SIMILAR_MOVIES_DETAILS_SQL = f"""SELECT s.seed_id, s.movie_id, s.score, s.rank, m.title, m.release_date,
    m.imdb_url, m.genres
FROM ({RANK_BY_SCORE_SQL}) s JOIN (
    SELECT movie_id, title, release_date, imdb_url, {GENRES_SQL} AS genres FROM movies) m
ON s.movie_id = m.movie_id"""

RECOMMEND_FOR_REQUESTS_SQL = f"""SELECT r.request_id, s.movie_id, s.score, s.rank
FROM recommendation_requests r JOIN ({RANK_BY_SCORE_SQL}) s ON r.movie_id = s.seed_id
WHERE s.movie_id IN (SELECT movie_id FROM movies)"""

PRECOMPUTE_SIMILAR_MOVIES_SQL = RANK_BY_SCORE_SQL.replace(
    "WHERE q.id IN (SELECT movie_id FROM recommendation_requests)", ""
)

REQUEST_COVERAGE_SQL = f"""WITH answered AS (SELECT DISTINCT request_id FROM ({RECOMMEND_FOR_REQUESTS_SQL}))
SELECT CAST(r.requested_at AS DATE) AS day, count(*) AS requests, count(a.request_id) AS covered,
    count(a.request_id) / count(*) AS share
FROM recommendation_requests r LEFT JOIN answered a ON r.request_id = a.request_id GROUP BY 1"""
