"""Removal of re-sent and replayed messages in batch: one row per event id."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def dedup(df: DataFrame, key: str = "event_id", order_by: str = "ingest_time") -> DataFrame:
    """Keep, per non-NULL ``key``, the row with the smallest ``order_by`` (any one on a tie).

    ``min_by`` over the whole row is an ordinary aggregate, so copies are merged map-side before
    the shuffle and a key with many copies costs one row per partition.
    """
    cols = df.columns
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("_row"))
            .select(*[F.col("_row." + c).alias(c) for c in cols]))
