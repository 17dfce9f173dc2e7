"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import settled

# Python workers get text in batches of at most this many bytes.
BATCH_BYTES = 16 * 1024 * 1024

__all__ = ["BATCH_BYTES", "FILTER_BITS", "bit_set", "bound_batches", "maybe_among", "read", "settled", "with_columns"]

# A membership filter has this many bits, whatever it is built from.
FILTER_BITS = 1 << 23


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches handed to Python by bytes, so that very long
    texts do not add up to more than a worker can hold."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def with_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """`df` with `columns` at its end; columns of `df` with such names go."""
    taken = {c.lower() for c in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])


def bit_set(keys: DataFrame, place: Column) -> DataFrame:
    """(`word`, `bits`): the values of `place` (0 to FILTER_BITS - 1) as a bit set of
    at most FILTER_BITS / 64 rows, however many keys there are."""
    return (
        keys.select(place.alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_place % 64 as int))")).alias("bits"))
    )


def maybe_among(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of `df` whose `key` may be in the one column of `keys`.

    No row whose key is there is lost; others get through at a rate of about
    (number of keys) / FILTER_BITS. The broadcast bit set has a fixed size. Put this
    before a join to keep most wide rows out of the shuffle."""
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name)), F.lit(FILTER_BITS))

    bits = bit_set(keys, place(keys.columns[0])).toDF("_word", "_bits")
    return (
        df.withColumn("_own", place(key))
        .join(F.broadcast(bits), F.shiftright("_own", 6) == F.col("_word"))
        .where("shiftright(_bits, cast(_own % 64 as int)) & 1 = 1")
        .drop("_own", "_word", "_bits")
    )
