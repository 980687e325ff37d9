"""Round trips and rerun laws: encode/decode, catalog layouts, idempotent writes."""

from __future__ import annotations

from pyspark.sql import functions as F
from basketflow.plans import catalog, forecast, inputs, reports
from basketflow.session import run_folder
from basketflow.sources.catalog import ARRAY_LAYOUT, LINES_LAYOUT
from basketflow.sources.tables import read_table
from tests.conftest import rows_of


def test_both_catalog_layouts_agree(spark, sf_dir):
    rows = catalog.read_catalog_json(spark, sf_dir)
    array = rows.filter(F.col("file_name") == ARRAY_LAYOUT).select("item_id", "category", "price")
    lines = rows.filter((F.col("file_name") == LINES_LAYOUT) & F.col("item_id").isNotNull()).select(
        "item_id", "category", "price").distinct()
    assert rows_of(array.collect()) == rows_of(lines.collect())


def test_catalog_merge_rerun_changes_nothing(spark, sf_dir):
    path = run_folder(spark, "merge_rerun") + "/items"
    from basketflow.operators.catalog import latest_per_item
    from basketflow.sources.catalog import catalog_rows
    from basketflow.sources.sinks import write_table
    write_table(inputs.catalog(spark, sf_dir).select(*catalog.DIMENSION_COLUMNS), path)
    snapshot = latest_per_item(catalog_rows(inputs.catalog_files(spark, sf_dir).filter(
        F.col("file_name") == LINES_LAYOUT)))
    first = catalog.merge_into_dimension(spark, path, snapshot)
    assert {r.change for r in first.collect()} >= {"updated", "inserted"}
    after_one = rows_of(read_table(spark, path).collect())
    again = catalog.merge_into_dimension(spark, path, snapshot)
    assert {r.change for r in again.collect()} <= {"unchanged", "kept"}
    assert rows_of(read_table(spark, path).collect()) == after_one


def test_publish_and_gold_reruns_leave_the_same_table(spark, sf_dir):
    path = run_folder(spark, "publish_rerun") + "/items"
    files = inputs.catalog_files(spark, sf_dir)
    first = rows_of(catalog.publish_catalog(spark, files, path).collect())
    assert rows_of(catalog.publish_catalog(spark, files, path).collect()) == first


def test_series_append_repeats_every_window(spark, sf_dir):
    twice = forecast.demand_series_append(spark, sf_dir)
    once = forecast.demand_series_publish(spark, sf_dir)
    assert twice.count() == 2 * once.count()
    assert twice.groupBy("time").agg(F.countDistinct("order_count").alias("c"), F.count(F.lit(1)).alias("n")) \
        .filter("c != 1 OR n != 2").count() == 0


def test_line_counts_add_up(spark, sf_dir):
    silver = inputs.silver(spark, sf_dir)
    per_city = reports.gold_lines_per_city(spark, sf_dir).agg(F.sum("count_per_city")).first()[0]
    assert per_city == silver.agg(F.sum("item_count")).first()[0]
    windows = reports.demand_windows(spark, sf_dir).agg(F.sum("order_count")).first()[0]
    assert windows == silver.filter(F.col("event_time").isNotNull()).count()


def test_reports_agree_with_and_without_kept_silver(spark, small_dir):
    jobs = [reports.revenue_per_city_day, reports.recent_orders, reports.sql_lines_per_category]
    direct = [rows_of(job(spark, small_dir).collect()) for job in jobs]
    spark.conf.set(inputs.SILVER_TABLE_CONF, inputs.write_silver(spark, small_dir, run_folder(spark, "silver") + "/table"))
    try:
        assert [rows_of(job(spark, small_dir).collect()) for job in jobs] == direct
    finally:
        spark.conf.unset(inputs.SILVER_TABLE_CONF)


def test_recent_report_pushes_its_time_filter(spark, small_dir):
    plan = reports.recent_orders(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time" in plan


def test_a_replaced_bronze_file_shows_in_the_next_report(spark, small_dir):
    folder = run_folder(spark, "changed")
    bronze = inputs.bronze(spark, small_dir)
    bronze.limit(50).write.parquet(folder + "/bronze_orders.parquet")
    few = reports.order_lines(spark, folder).count()
    bronze.write.mode("overwrite").parquet(folder + "/bronze_orders.parquet")
    assert few < reports.order_lines(spark, folder).count() == reports.order_lines(spark, small_dir).count()
