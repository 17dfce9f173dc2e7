"""Running figures over live ratings: exact totals, however late or often a rating comes.

A record counts once, so what was seen must be remembered for good: there is no
watermark, and the state lies in a store on disk and in the checkpoint, not in memory.
Every micro-batch appends the totals it changed to a keyed table, whose newest row per
key is the total of everything so far."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions.vectors import dot
from reelspark.operators.factors import FactorModel
from reelspark.operators.joins import broadcast_if_bounded
from reelspark.streaming.sinks import KeyedTable, await_all

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk."""
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def run_totals(totals: DataFrame, key: list[str], path: str, checkpoint: str, trigger: dict) -> DataFrame:
    """Run a stream of totals by `key` until it stops, and return all totals so far.

    Started again on the same checkpoint, it goes on where it stopped."""
    spark = totals.sparkSession
    values = [c for c in totals.columns if c not in key]
    table = KeyedTable(path, tuple(key), ("batch_id",), tuple(values))

    def keep(changed: DataFrame, batch_id: int) -> None:
        table.merge_batch(changed.withColumn("batch_id", F.lit(batch_id)), batch_id)

    with state_on_disk(spark):
        writer = totals.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint)
        query = writer.trigger(**trigger).start()
    await_all([query])
    found = table.read(spark)
    return spark.createDataFrame([], totals.schema) if found is None else found.select(*totals.columns)


def counted_ratings(decoded: DataFrame) -> DataFrame:
    """Rating records that have both ids, a rating of 1-5 and a time."""
    return decoded.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").between(1, 5) & (F.col("unix_timestamp") > 0)
    ).select("user_id", "movie_id", "rating", "unix_timestamp")


def _day() -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unix_timestamp") / 86400).cast("int"))


def daily_errors(decoded: DataFrame, model: FactorModel) -> DataFrame:
    """Per day (UTC) of the rating: `scored` and `unscored` distinct records, and the sum
    of squared errors of the scored ones. Also for streams, in which a record that was
    published before counts no more."""
    rank = model.rank()

    def factors(table: DataFrame, key: str, to: str) -> DataFrame:
        return broadcast_if_bounded(table.select(F.col("id").alias(key), F.col("features").alias(to)), 4 * rank + 48)

    predicted = (
        counted_ratings(decoded).dropDuplicates()
        .join(factors(model.user_factors, "user_id", "_uf"), "user_id", "left")
        .join(factors(model.item_factors, "movie_id", "_if"), "movie_id", "left")
        .select(_day().alias("day"), "rating", dot("_uf", "_if", rank).cast("double").alias("prediction"))
    )
    error = F.col("rating") - F.col("prediction")
    return predicted.groupBy("day").agg(
        F.count("prediction").alias("scored"), F.count(F.when(F.col("prediction").isNull(), 1)).alias("unscored"),
        F.sum(error * error).alias("squares"),
    )


def errors_per_day(totals: DataFrame) -> DataFrame:
    """day, scored, unscored and rmse (null if nothing was scored)."""
    return totals.select("day", "scored", "unscored", F.when(F.col("scored") > 0, F.sqrt(F.col("squares") / F.col("scored"))).alias("rmse"))


def weekly_raters(decoded: DataFrame) -> DataFrame:
    """Per week (its Monday, UTC) and film the number of distinct `raters`. Also for streams."""
    week = F.trunc(_day(), "week")
    raters = counted_ratings(decoded).select(week.alias("week"), "movie_id", "user_id").dropDuplicates()
    return raters.groupBy("week", "movie_id").agg(F.count(F.lit(1)).alias("raters"))


def trending(raters: DataFrame, k: int = 10) -> DataFrame:
    """The `k` films of each week with the greatest gain in raters over the week before:
    week, rank, movie_id, raters, gain. Ties go to more raters, then the smaller id."""
    before = raters.select(F.date_add("week", 7).alias("week"), "movie_id", F.col("raters").alias("_before"))
    gained = raters.join(before, ["week", "movie_id"], "left").withColumn("gain", F.col("raters") - F.coalesce("_before", F.lit(0)))
    best = Window.partitionBy("week").orderBy(F.desc("gain"), F.desc("raters"), "movie_id")
    return (
        gained.where(F.col("gain") > 0).withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
        .select("week", "rank", "movie_id", "raters", "gain")
    )
