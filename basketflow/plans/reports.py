"""Batch report jobs over the bronze table, the item dimension and the order topics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.functions.timefmt import local_wall_clock, utc_text
from basketflow.operators import baskets, fulfilment, reports, retention, road, stock
from basketflow.operators.dedup import dedup
from basketflow.operators.lines import order_lines as explode_lines, with_catalog
from basketflow.operators.series import demand_windows as windows_of
from basketflow.operators.silver import SPLIT_COLUMN, tag_reasons, with_flags
from basketflow.plans import inputs, sql_tables
from basketflow.schemas import BRONZE_COLUMNS
from basketflow.session import run_folder, table_path
from basketflow.sources.sinks import export_report, read_report, write_table
from basketflow.sources.tables import read_table
from basketflow.sources.versions import current_path


def revenue_per_city_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_per_city_day(inputs.silver(spark, source_dir))


def revenue_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_per_category(inputs.silver(spark, source_dir), inputs.catalog(spark, source_dir))


def top_items_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_items_per_city(inputs.silver(spark, source_dir))


def hourly_demand_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_demand_by_city(inputs.silver(spark, source_dir))


def local_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.local_hour_demand(inputs.silver(spark, source_dir))


def approx_distinct_users_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_users_per_city(inputs.silver(spark, source_dir))


def approx_order_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_order_amount_quantiles(inputs.silver(spark, source_dir))


def payment_platform_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_platform_mix(inputs.silver(spark, source_dir))


def user_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_order_stats(inputs.silver(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.basket_size_distribution(inputs.silver(spark, source_dir))


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return explode_lines(inputs.silver(spark, source_dir))


def lines_with_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = with_catalog(explode_lines(inputs.silver(spark, source_dir)),
                         inputs.catalog(spark, source_dir).select("item_id", "category", "price"))
    return lines.select("event_id", "order_id", "city", "line_no", "item_id", "quantity", "line_total",
                        "category", "price")


def lines_per_city_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lines_per_city_category(inputs.silver(spark, source_dir), inputs.catalog(spark, source_dir))


def unknown_items_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unknown_items_report(inputs.silver(spark, source_dir), inputs.catalog(spark, source_dir))


def recent_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid recent orders; the time filter reaches the scan."""
    since = inputs.REPORT_AS_OF - dt.timedelta(minutes=inputs.REPORT_MINUTES)
    return reports.recent(inputs.silver(spark, source_dir, since), inputs.REPORT_AS_OF, inputs.REPORT_MINUTES)


def recent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_silver(spark, source_dir).select("event_id", "order_id", "city", "event_time")


def recent_orders_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_orders_per_city(recent_silver(spark, source_dir), inputs.REPORT_AS_OF,
                                          inputs.REPORT_MINUTES)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_report(inputs.bronze(spark, source_dir))


def duplicate_message_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_message_report(inputs.messages(spark, source_dir))


def order_id_reuse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_id_reuse_report(inputs.bronze(spark, source_dir))


def fault_summary_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fault_summary_daily(inputs.bronze(spark, source_dir))


def check_order_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.check_order_amount(inputs.silver(spark, source_dir))


def demand_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return windows_of(inputs.silver(spark, source_dir))


def zone_demand_series(spark: SparkSession, source_dir: str) -> DataFrame:
    w = windows_of(inputs.silver(spark, source_dir), keys=("city", "zone"))
    return w.select("city", "zone", F.col("window_start").alias("time"), "order_count")


def dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup(inputs.bronze(spark, source_dir)).select(*BRONZE_COLUMNS)


def dedup_silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    kept = dedup(inputs.silver(spark, source_dir).select(*BRONZE_COLUMNS))
    return kept.select("event_id", "order_id", "city", "event_time", "ingest_time", "order_amount")


def parse_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_flags(inputs.bronze(spark, source_dir)).select("event_id", "ingest_time", "item_count", "items_parsed")


def silver_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_flags(inputs.bronze(spark, source_dir)).select(
        "event_id", "ingest_time", "item_count", "payment_method", "check_count", "has_negative_qty",
        "missing_payment_method")


def silver_sql_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.silver(spark, source_dir).select(
        "event_id", "event_type", utc_text(F.col("event_time")).alias("event_time_text"), "order_id", "user_id",
        "city", "zone", "items_parsed", "item_count", "order_amount", "payment_method", "platform")


def local_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.bronze(spark, source_dir).select(
        "event_id", "event_time", local_wall_clock(F.col("event_time"), reports.BUSINESS_TZ).alias("local_time"))


def read_table_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.bronze(spark, source_dir)


def restamp_arrival_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfilment.with_arrival_time(inputs.bronze(spark, source_dir), inputs.ARRIVAL_NOW).select(*BRONZE_COLUMNS)


def stamp_processed_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfilment.with_processed_time(inputs.bronze(spark, source_dir)).select(
        "event_id", "order_id", "event_time", "order_processed_time")


def stamp_delivered_time(spark: SparkSession, source_dir: str) -> DataFrame:
    stamped = fulfilment.with_delivered_time(fulfilment.with_processed_time(inputs.bronze(spark, source_dir)))
    return stamped.select("event_id", "event_time", "order_processed_time", "delivered_time")


def fulfilment_latency_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    processed, delivered = inputs.status_events(spark, source_dir)
    per_order = fulfilment.latency_per_order(inputs.placed_events(spark, source_dir), processed, delivered)
    return per_order.drop("city")


def fulfilment_latency_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    processed, delivered = inputs.status_events(spark, source_dir)
    per_order = fulfilment.latency_per_order(inputs.placed_events(spark, source_dir), processed, delivered)
    return fulfilment.latency_by_city(per_order)


def assemble_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from basketflow.operators.assemble import assemble_orders as assemble
    return assemble(inputs.silver(spark, source_dir), inputs.catalog(spark, source_dir))


def gold_lines_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the gold city table (Parquet) and read it back."""
    path = run_folder(spark, "gold_lines_per_city") + "/item_categories_per_city"
    write_table(reports.lines_per_city(inputs.silver(spark, source_dir)), path, "parquet", "overwrite")
    return read_table(spark, path)


def _stored_silver(spark: SparkSession, source_dir: str, job: str) -> str:
    """The kept silver table, or a new one in the job's folder."""
    path = spark.conf.get(inputs.SILVER_TABLE_CONF, None)
    return current_path(spark, path) if path else inputs.write_silver(spark, source_dir, run_folder(spark, job) + "/orders_silver")


def sql_lines_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    sql_tables.register_tables(spark, table_path(source_dir, "item_catalog"),
                               _stored_silver(spark, source_dir, "sql_lines_per_category"))
    return sql_tables.lines_per_category_sql(spark)


def register_sql_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    sql_tables.register_tables(spark, table_path(source_dir, "item_catalog"),
                               _stored_silver(spark, source_dir, "register_sql_tables"))
    return sql_tables.row_counts_sql(spark)


def report_folder(as_of) -> str:
    """``orders_city_count_<YYYYMMDD>_<YYYYMMDDTHHMMSS>`` for the report instant (UTC)."""
    return f"orders_city_count_{as_of:%Y%m%d}_{as_of:%Y%m%dT%H%M%S}"


def recent_city_orders_export(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_folder(spark, "recent_city_orders_export")
    counts = reports.recent_orders_per_city(recent_silver(spark, source_dir), inputs.REPORT_AS_OF,
                                            inputs.REPORT_MINUTES)
    path = export_report(counts, root, report_folder(inputs.REPORT_AS_OF))
    return read_report(spark, path, "city string, total_orders bigint")


def quarantine_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows to silver and invalid rows with every failed rule to a quarantine table.

    Both tables come out of one pass over bronze: the rows are written partitioned by their
    split, so ``…/split=silver`` is the silver table and ``…/split=quarantine`` the quarantine.
    """
    root = run_folder(spark, "quarantine") + "/orders"
    write_table(tag_reasons(inputs.bronze(spark, source_dir)), root, partition_by=[SPLIT_COLUMN])
    return read_table(spark, f"{root}/{SPLIT_COLUMN}=quarantine").select(*BRONZE_COLUMNS, "reasons")


def order_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    processed, delivered = inputs.status_events(spark, source_dir)
    return fulfilment.order_funnel_daily(inputs.placed_events(spark, source_dir), processed, delivered)


def peak_deliveries_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return road.peak_on_road(road.trips(road.order_events(inputs.messages(spark, source_dir))))


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets are stored first, since items, pairs and their total are all counted from them."""
    path = run_folder(spark, "items_bought_together") + "/baskets"
    write_table(baskets.baskets(inputs.silver(spark, source_dir)), path)
    return baskets.bought_together(read_table(spark, path))


def user_retention_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.weekly_retention(inputs.silver(spark, source_dir))


def item_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.item_demand_forecast(inputs.silver(spark, source_dir))
