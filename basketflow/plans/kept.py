"""Jobs that keep tables from run to run: compacted bronze, silver with its gold tables, the city report's history.

Each takes the folder ``root`` that holds its tables, so that a scheduled run goes on from the one
before. Without it, a run starts in a folder of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.functions.timefmt import utc_date
from basketflow.operators import history, reports, stock
from basketflow.operators.series import demand_series
from basketflow.operators.silver import to_silver
from basketflow.plans import inputs
from basketflow.session import run_folder
from basketflow.sources.compact import compact_by_day
from basketflow.sources.versions import replace_table

#: Stretches in which the query below brings the report's history up to date.
HISTORY_STEPS = 3


def compact_bronze_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite bronze as few files for each ingest day."""
    return compact_by_day(inputs.bronze(spark, source_dir), f"{root or run_folder(spark, 'compact_bronze')}/bronze_orders")


def gold_refresh_from_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Validate bronze into the kept silver table and publish the city, category and demand tables from it.

    Bronze is validated once. Other reports read the same silver table when the session names it in
    ``basketflow.silver.table``. All gold tables of a run come from the silver version of that run.
    """
    root = root or run_folder(spark, "gold_refresh")
    dated = to_silver(inputs.bronze(spark, source_dir)).withColumn("event_date", utc_date(F.col("event_time")))
    silver = replace_table(dated.hint("rebalance", "event_date"), f"{root}/orders_silver", partition_by=["event_date"])
    gold = {
        "city": reports.lines_per_city(silver).withColumnRenamed("count_per_city", "value"),
        "category": reports.lines_per_category(silver, inputs.catalog(spark, source_dir)).withColumnRenamed("item_order_count", "value"),
        "demand": demand_series(silver).withColumnRenamed("order_count", "value"),
    }
    found = None
    for name, table in gold.items():
        rows = replace_table(table, f"{root}/gold_{name}").withColumn("gold", F.lit(name))
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found.select("gold", "city", "category", "time", "value")


def demand_features(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the features of every city's demand as a gold table, replacing the one before."""
    features = stock.demand_features(inputs.silver(spark, source_dir))
    return replace_table(features, f"{root or run_folder(spark, 'demand_features')}/gold_demand_features")


def city_report_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The city report of every five minutes from the first to the last arrival in bronze."""
    root = root or run_folder(spark, "city_report_history")
    bronze = inputs.bronze(spark, source_dir)
    first, last = bronze.agg(F.min(F.unix_seconds("ingest_time")), F.max(F.unix_seconds("ingest_time")) + 300).first()
    for step in range(1, HISTORY_STEPS + 1 if first is not None else 0):
        until = dt.datetime.fromtimestamp(first + (last - first) * step // HISTORY_STEPS, dt.timezone.utc)
        history.advance_report(bronze, root, until)
    return history.read_report_history(spark, root)
