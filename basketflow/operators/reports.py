"""Aggregate reports over bronze, silver and order lines.

All reports are declarative aggregations: Spark combines partial aggregates on the map side
before the shuffle, so a hot city, user or item is reduced before it is moved. City, zone and
category are compared as stored; NULL forms its own group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from basketflow.functions.timefmt import local_wall_clock, truncate_instant, utc_date
from basketflow.operators.lines import order_lines, unknown_item_lines, with_catalog
from basketflow.operators.silver import flag_amount, is_valid, line_units, with_flags

BUSINESS_TZ = "Asia/Kolkata"


def _line_count():
    return F.size("items_parsed")


def _revenue():
    # Per order: the sum of its lines' totals, skipping NULL totals; 0 for no lines.
    return F.aggregate("items_parsed", F.lit(0.0), lambda acc, p: acc + F.coalesce(p["line_total"], F.lit(0.0)))


def revenue_per_city_day(silver: DataFrame) -> DataFrame:
    """Orders, lines and revenue per city and UTC day of event time."""
    return (silver.filter(F.col("event_time").isNotNull())
            .groupBy("city", utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(_line_count()).cast("long").alias("lines"),
                 F.sum(_revenue()).alias("revenue")))


def hourly_demand_by_city(silver: DataFrame) -> DataFrame:
    """Orders, lines and units per city and UTC hour of event time."""
    return (silver.filter(F.col("event_time").isNotNull())
            .groupBy("city", truncate_instant(F.col("event_time"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(_line_count()).cast("long").alias("lines"),
                 F.coalesce(F.sum(line_units()), F.lit(0)).cast("long").alias("units")))


def local_hour_demand(silver: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Orders per hour of day on the wall clock of ``tz``, over the whole span."""
    return (silver.filter(F.col("event_time").isNotNull())
            .groupBy(F.hour(local_wall_clock(F.col("event_time"), tz)).cast("int").alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


def approx_distinct_users_per_city(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct users (HyperLogLog++) per city."""
    return silver.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_order_amount_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Orders and approximate p50, p90, p99 of order amount per city (rank error ≤ 1/accuracy)."""
    q = F.percentile_approx("order_amount", [0.5, 0.9, 0.99], accuracy)
    return (silver.filter(F.col("order_amount").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("city", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def payment_platform_mix(silver: DataFrame) -> DataFrame:
    """Orders and share of all valid orders per payment method and platform."""
    counts = silver.groupBy("payment_method", "platform").agg(F.count(F.lit(1)).alias("orders"))
    # The grouped result has one row per (method, platform) pair, so the total is taken over it.
    total = F.sum("orders").over(Window.partitionBy())
    return counts.withColumn("share", F.col("orders") / total)


def user_order_stats(silver: DataFrame) -> DataFrame:
    """Per user: orders, lines, units, spend, first and last order time."""
    return (silver.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(_line_count()).cast("long").alias("lines"),
                 F.sum(line_units()).cast("long").alias("units"),
                 F.sum("order_amount").cast("long").alias("spend"),
                 F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")))


def basket_size_distribution(silver: DataFrame) -> DataFrame:
    """Orders and mean order amount per number of lines."""
    return silver.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_amount").alias("avg_amount"))


def lines_per_city(silver: DataFrame) -> DataFrame:
    """Order lines (not orders or units) per city: the gold city table."""
    return order_lines(silver, keep=("city",)).groupBy("city").agg(F.count(F.lit(1)).alias("count_per_city"))


def lines_per_category(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines per item category, through the catalog join."""
    lines = with_catalog(order_lines(silver, keep=()), catalog.select("item_id", "category"))
    return lines.groupBy("category").agg(F.count(F.lit(1)).alias("item_order_count"))


def lines_per_city_category(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines per city and item category."""
    lines = with_catalog(order_lines(silver, keep=("city",)), catalog.select("item_id", "category"))
    return lines.groupBy("city", "category").agg(F.count(F.lit(1)).alias("line_count"))


def revenue_per_category(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, units and revenue per item category."""
    lines = with_catalog(order_lines(silver, keep=()), catalog.select("item_id", "category"))
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum("line_total").alias("revenue"))


def top_items_per_city(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the most lines per city; ties by ``item_id`` ascending.

    The ranking filter lets Spark keep only the top ``k`` per city in each partition before
    the shuffle (window group limit), so a large city does not move all its items.
    """
    per_item = (order_lines(silver, keep=("city",)).filter(F.col("item_id").isNotNull())
                .groupBy("city", "item_id")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units")))
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("lines"), F.asc("item_id")))
    return (per_item.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("city", "rank", "item_id", "lines", "units"))


def unknown_items_report(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item ids on lines that the catalog lacks, with line and distinct order counts."""
    lines = unknown_item_lines(order_lines(silver, keep=("order_id",)), catalog)
    return lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.countDistinct("order_id").alias("orders"))


def recent(df: DataFrame, as_of: dt.datetime, minutes: int = 120, date_column: str = "event_date") -> DataFrame:
    """Rows with ``event_time >= as_of − minutes``; no upper bound; NULL times excluded.

    The bound is a literal, so the filter reaches the Parquet scan. On a table partitioned by the
    UTC event date, a matching date bound prunes the older partitions.
    """
    bound = as_of - dt.timedelta(minutes=minutes)
    rows = df.filter(F.col("event_time") >= F.lit(bound))
    if date_column in df.columns:
        rows = rows.filter(F.col(date_column) >= F.lit(bound.astimezone(dt.timezone.utc).date()))
    return rows


def recent_orders_per_city(silver: DataFrame, as_of: dt.datetime, minutes: int = 120) -> DataFrame:
    """Recent orders per city, counting non-NULL order ids (not distinct)."""
    return recent(silver, as_of, minutes).groupBy("city").agg(F.count("order_id").alias("total_orders"))


LAG_BUCKETS = [  # (name, upper bound in seconds, exclusive), in ascending order
    ("under_10s", 10), ("under_10m", 600), ("under_1h", 3600), ("under_1d", 86400)]


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Rows and largest lag per bucket of ``ingest_time − event_time``."""
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    bucket = F.when(F.col("event_time").isNull(), "unknown").when(F.col("lag") < 0, "negative")
    for name, upper in LAG_BUCKETS:
        bucket = bucket.when(F.col("lag") < upper, name)
    bucket = bucket.otherwise("over_1d")
    return (bronze.select(lag.alias("lag"), "event_time").withColumn("bucket", bucket)
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.max("lag").alias("max_lag_seconds")))


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Per topic: records, tombstones, distinct values byte for byte, and duplicates."""
    return (messages.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.countDistinct("value").alias("distinct_values"))
            .withColumn("duplicates", F.col("records") - F.col("tombstones") - F.col("distinct_values")))


def order_id_reuse_report(bronze: DataFrame) -> DataFrame:
    """Order ids seen under two or more distinct event ids."""
    return (bronze.filter(F.col("order_id").isNotNull() & F.col("event_id").isNotNull())
            .groupBy("order_id")
            .agg(F.countDistinct("event_id").alias("events"), F.count(F.lit(1)).alias("rows"),
                 F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
            .filter(F.col("events") >= 2))


def fault_summary_daily(bronze: DataFrame) -> DataFrame:
    """Per UTC ingest date: rows, valid, invalid and valid rows with a wrong amount."""
    flagged = flag_amount(with_flags(bronze)).withColumn("_valid", is_valid())
    return (flagged.groupBy(utc_date(F.col("ingest_time")).alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_valid").alias("valid"),
                 F.count_if(F.col("_valid") & F.coalesce(F.col("amount_mismatch"), F.lit(False))).alias("amount_mismatch"))
            .withColumn("invalid", F.col("rows") - F.col("valid"))
            .select("ingest_date", "rows", "valid", "invalid", "amount_mismatch"))


def check_order_amount(silver: DataFrame) -> DataFrame:
    """Claimed amount against the sum of line totals, per valid order."""
    return flag_amount(silver).select("event_id", "order_id", "order_amount", "line_sum", "amount_mismatch")


