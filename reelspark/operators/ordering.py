"""Row positions in file order without a single-partition sort.

The rating log's order is its `line_no` column (unique, never null). A
position is computed from fixed-width `line_no` buckets: count rows per
bucket, turn the counts into prefix sums (a table with one row per bucket),
and number rows inside each bucket. A bucket of width w can hold at most w
rows because `line_no` is unique, so no task ever receives more than w rows,
whatever the distribution; per-group positions use (group, bucket) pairs,
which also splits a group that holds a large share of the log.

The order column is expected to be dense, like an arrival counter: then
the buckets number about rows / bucket rows and the per-bucket prefix table
is small (it is broadcast while its bucket bound is under 4M). A sparse
order column stays correct and keeps every bucket bounded, but yields many
nearly empty buckets and a correspondingly larger prefix table."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import settled

# Largest bucket, in rows; buckets are made smaller when that leaves too few
# of them to keep every shuffle partition busy.
DEFAULT_BUCKET_ROWS = 1 << 20
MIN_BUCKET_ROWS = 1 << 12
BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class OrderBounds:
    """Range and size of a unique integer order column, fixing the buckets."""

    low: int
    high: int
    rows: int
    width: int

    def bucket(self, order_col: str):
        return F.floor((F.col(order_col) - F.lit(self.low)) / F.lit(self.width)).cast("long")

    @property
    def max_buckets(self) -> int:
        """Upper bound on the number of buckets, known before any scan."""
        return (self.high - self.low) // self.width + 1 if self.rows else 0


# Largest per-bucket prefix table (rows) that is broadcast; 16 bytes per row.
MAX_BROADCAST_BUCKETS = 1 << 22


def order_bounds(df: DataFrame, order_col: str, bucket_rows: int | None = None) -> OrderBounds:
    """One aggregate pass (min, max, count) that fixes the bucket width so a
    bucket holds at most `bucket_rows` distinct order values. By default the
    bound is 2^20 rows, lowered so there are a few buckets per shuffle
    partition (never below 4096 rows)."""
    row = df.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if n == 0 or lo is None:
        return OrderBounds(0, 0, 0, 1)
    if bucket_rows is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = math.ceil(n / (partitions * BUCKETS_PER_PARTITION))
        bucket_rows = max(MIN_BUCKET_ROWS, min(DEFAULT_BUCKET_ROWS, spread))
    width = max(1, min(bucket_rows, math.ceil((hi - lo + 1) / max(1, math.ceil(n / bucket_rows)))))
    return OrderBounds(int(lo), int(hi), int(n), int(width))


def bucket_counts(keyed: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows per (group, bucket) as `_n`, with `_before`: the rows of the same
    group in earlier buckets. One row per occupied (group, bucket) pair."""
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def _prefix_counts(keyed: DataFrame, group_cols: list[str]) -> DataFrame:
    return bucket_counts(keyed, group_cols).drop("_n")


def join_on_groups(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Inner equi-join on `columns` where null group values match each other."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in columns], *[c for c in right.columns if c not in columns])
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in columns])


def add_position(
    df: DataFrame,
    order_col: str,
    name: str = "position",
    group_cols: list[str] | None = None,
    bounds: OrderBounds | None = None,
) -> DataFrame:
    """Add `name`, the 0-based position of each row in `order_col` order,
    counted within `group_cols` (globally when none are given).

    `order_col` must be a unique, non-null integer. Without groups, the
    per-bucket prefix table has one row per bucket (a bounded size fixed by
    `bounds`) and is broadcast; with groups it is joined on (group, bucket),
    the same keys the numbering window uses, so no extra shuffle follows."""
    group_cols = list(group_cols or [])
    bounds = bounds or order_bounds(df, order_col)
    keyed = df.withColumn("_bucket", bounds.bucket(order_col))
    prefix = _prefix_counts(keyed, group_cols)
    if not group_cols and bounds.max_buckets <= MAX_BROADCAST_BUCKETS:
        prefix = F.broadcast(prefix)
    joined = join_on_groups(keyed, prefix, [*group_cols, "_bucket"])
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    position = (F.col("_before") + F.row_number().over(inside) - 1).cast("long")
    return joined.withColumn(name, position).drop("_bucket", "_before")


def page_by_position(
    df: DataFrame,
    order_col: str,
    offset: int | None,
    limit: int = 10,
    name: str = "position",
) -> DataFrame:
    """Rows at positions offset..offset+limit-1 in `order_col` order, with
    their position; every row when `offset` is None (then `limit` is ignored).

    For a page, only the buckets that overlap it are numbered: their
    `order_col` range becomes a filter that reaches the Parquet scan."""
    if offset is not None and offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    bounds = order_bounds(df, order_col)
    if offset is None:
        return add_position(df, order_col, name, bounds=bounds)
    if limit == 0 or offset >= bounds.rows:
        return add_position(df.limit(0), order_col, name, bounds=bounds)
    keyed = df.withColumn("_bucket", bounds.bucket(order_col))
    prefix = _prefix_counts(keyed, [])
    first, last = offset, offset + limit - 1
    span = (
        prefix.withColumn("_after", F.lead("_before").over(Window.orderBy("_bucket")))
        .where((F.col("_before") <= last) & (F.coalesce(F.col("_after"), F.lit(bounds.rows)) > first))
        .agg(F.min("_bucket").alias("b0"), F.max("_bucket").alias("b1"))
        .first()
    )
    low = bounds.low + span["b0"] * bounds.width
    high = bounds.low + (span["b1"] + 1) * bounds.width - 1
    window_rows = df.where(F.col(order_col).between(low, high))
    positioned = add_position(window_rows, order_col, name, bounds=bounds)
    offset_before = (
        prefix.where(F.col("_bucket") == span["b0"]).select("_before").first()["_before"]
    )
    shifted = positioned.withColumn(name, (F.col(name) + F.lit(offset_before)).cast("long"))
    return shifted.where(F.col(name).between(first, last))


def add_sorted_position(
    df: DataFrame,
    order_cols: list,
    name: str = "position",
    partitions: int | None = None,
    tiebreak: str | None = None,
) -> DataFrame:
    """Add `name`, the 0-based position under a composite sort order.

    The rows are range-partitioned on the order plus a unique tiebreaker, so
    equal rows still spread over partitions, sorted there, numbered and stored.
    Positions are the prefix count of earlier partitions plus the number inside
    one, so the rows are shuffled only once. The result's partitions, taken one after
    the other, hold the rows in order: written as they are, they make a sorted file.
    Pass a unique column as `tiebreak`; without one, a generated id is frozen by an
    extra checkpoint first."""
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tiebreak is None:
        tagged = df.withColumn("_tiebreak", F.monotonically_increasing_id()).checkpoint(eager=True)
    else:
        tagged = df.withColumn("_tiebreak", F.col(tiebreak))
    ranged = (
        tagged.repartitionByRange(partitions, *order_cols, "_tiebreak")
        .sortWithinPartitions(*order_cols, "_tiebreak")
        .drop("_tiebreak")
        # The partition's number in the upper bits, the row's in the lower 33.
        .withColumn("_at", F.monotonically_increasing_id())
    )
    ranged = settled(ranged).withColumn("_part", F.shiftright("_at", 33))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    prefix = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.join(F.broadcast(prefix), "_part").withColumn(name, F.col("_before") + inside)
    return numbered.drop("_part", "_before", "_at")
