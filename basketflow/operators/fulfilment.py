"""Fulfilment: reproducible processing, delivery and arrival stamps, and stage latencies.

Delays are derived from the event id (``functions.jitter``), so the same record always gets
the same stamp, also when a stream replays it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from basketflow.functions.jitter import uniform, whole_units
from basketflow.functions.timefmt import add_seconds


def with_processed_time(df: DataFrame, key: str = "event_id") -> DataFrame:
    """``order_processed_time = event_time + 60…119 s``; NULL time or key gives NULL."""
    secs = whole_units(uniform(F.col(key), "processed"), 60, 60)
    return df.withColumn("order_processed_time", add_seconds(F.col("event_time"), secs))


def with_delivered_time(df: DataFrame, key: str = "event_id") -> DataFrame:
    """``delivered_time = order_processed_time + 600…899 s``."""
    secs = whole_units(uniform(F.col(key), "delivered"), 600, 300)
    return df.withColumn("delivered_time", add_seconds(F.col("order_processed_time"), secs))


def with_arrival_time(df: DataFrame, now: dt.datetime, key: str = "event_id") -> DataFrame:
    """Replace ``event_time`` with ``now`` + 0…59 whole minutes; a NULL key gives NULL."""
    mins = whole_units(uniform(F.col(key), "arrival"), 0, 60)
    return df.withColumn("event_time", add_seconds(F.lit(now), mins * 60))


def with_ingest_time(df: DataFrame, name: str = "ingest_time") -> DataFrame:
    """Processing time of the query; in a stream it is one value per micro-batch."""
    return df.withColumn(name, F.current_timestamp())


def _earliest_status(status: DataFrame, status_col: str, wanted: str, name: str) -> DataFrame:
    return (status.filter((F.upper(F.col(status_col)) == wanted) & F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.min("event_time").alias(name)))


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def latency_per_order(placed: DataFrame, processed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per placed order id: placed, processed and delivered times and stage durations.

    Each side is first reduced to one row per order, so the joins are between per-order
    aggregates. ``processing_seconds`` and ``delivery_minutes`` are measured from placement.
    """
    first_city = F.min_by("city", F.struct(
        F.col("event_time").isNull(), F.col("event_time"), F.col("city").isNull(), F.col("city")))
    orders = (placed.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.min("event_time").alias("placed_time"), first_city.alias("city")))
    p = _earliest_status(processed, "processing_status", "PROCESSED", "processed_time")
    d = _earliest_status(delivered, "delivery_status", "DELIVERED", "delivered_time")
    return (orders.join(p, "order_id", "left").join(d, "order_id", "left")
            .select("order_id", "city", "placed_time", "processed_time", "delivered_time",
                    _seconds_between(F.col("processed_time"), F.col("placed_time")).alias("processing_seconds"),
                    (_seconds_between(F.col("delivered_time"), F.col("placed_time")) / 60.0).alias("delivery_minutes")))


def latency_by_city(per_order: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Orders and approximate p50/p90 of processing and delivery time per city."""
    def q(c):
        return F.percentile_approx(c, [0.5, 0.9], accuracy)

    return (per_order.groupBy("city")
            .agg(F.count(F.lit(1)).alias("orders"), q("processing_seconds").alias("_p"),
                 q("delivery_minutes").alias("_d"))
            .select("city", "orders", F.col("_p")[0].alias("processing_p50"), F.col("_p")[1].alias("processing_p90"),
                    F.col("_d")[0].alias("delivery_p50"), F.col("_d")[1].alias("delivery_p90")))



FUNNEL_STAGES = [  # (output column, status topic's status column, status value)
    ("processed", "processing_status", "PROCESSED"),
    ("failed", "processing_status", "FAILED"),
    ("delivered", "delivery_status", "DELIVERED"),
    ("cancelled", "delivery_status", "CANCELLED"),
    ("returned", "delivery_status", "RETURNED"),
]


def order_funnel_daily(placed: DataFrame, processed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per UTC day of placement: orders placed, and how many reached each fulfilment status.

    An order is placed on the day of its earliest placed event time (orders without one are left
    out); it counts for a status when any of its status events carries that status (upper-cased).
    Status events are reduced to one row of flags per order before the join.
    """
    from basketflow.functions.timefmt import utc_date

    orders = (placed.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.min("event_time").alias("placed_time"))
              .filter(F.col("placed_time").isNotNull()))
    p = processed.select("order_id", F.upper("processing_status").alias("processing_status"))
    d = delivered.select("order_id", F.upper("delivery_status").alias("delivery_status"))
    flags_p = p.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.max((F.col(c) == v).cast("int")).alias(name) for name, c, v in FUNNEL_STAGES if c == "processing_status"])
    flags_d = d.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.max((F.col(c) == v).cast("int")).alias(name) for name, c, v in FUNNEL_STAGES if c == "delivery_status"])
    joined = orders.join(flags_p, "order_id", "left").join(flags_d, "order_id", "left")
    return (joined.groupBy(utc_date(F.col("placed_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("placed"),
                 *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _, _ in FUNNEL_STAGES]))
