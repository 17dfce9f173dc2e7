"""Join helpers that keep broadcasts within a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that is broadcast on our own initiative.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_bounded(
    df: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark `df` for broadcast when its row count times `row_bytes` is within
    `max_bytes`; otherwise return it unchanged, so the optimizer and adaptive
    execution pick a shuffled join (with skew splitting) instead.

    Costs one count of `df`, meant for dimension tables, never fact tables."""
    if df.count() * row_bytes <= max_bytes:
        return F.broadcast(df)
    return df


def dimension(df: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """`df`, to be joined with a far larger table by its unique key: broadcast within
    `max_bytes`, else hashed partition by partition. Either way the larger table is never
    sorted, so that it doesn't spill."""
    if df.count() * row_bytes <= max_bytes:
        return F.broadcast(df)
    return df.hint("shuffle_hash")
