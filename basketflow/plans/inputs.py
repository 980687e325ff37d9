"""The tables a job reads from a folder of tables, and the derived inputs shared by jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.operators.decode import conform, decode
from basketflow.operators.silver import to_silver
from basketflow.schemas import TOPIC_DELIVERED, TOPIC_PLACED, TOPIC_PROCESSED
from basketflow.session import table_path
from basketflow.sources.messages import read_topic
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import load
from basketflow.sources.versions import read_current

UTC = dt.timezone.utc
# Report parameters: the instant the scheduled city report runs for, and its lookback.
REPORT_AS_OF = dt.datetime(2025, 10, 26, 12, 0, 0, tzinfo=UTC)
REPORT_MINUTES = 120
# The clock used when bronze restamps arrival time.
ARRIVAL_NOW = dt.datetime(2025, 10, 27, 0, 0, 0, tzinfo=UTC)


def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "bronze_orders")


# Session setting: path of a kept silver table, as ``write_silver`` or ``kept.gold_refresh_from_silver``
# makes it. Without it, each job validates bronze in its own plan.
SILVER_TABLE_CONF = "basketflow.silver.table"


def silver(spark: SparkSession, source_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Valid orders, from the kept silver table if the session names one, else from bronze.

    With ``since``, only orders placed from then on; the scan gets that filter before validation.
    """
    path = spark.conf.get(SILVER_TABLE_CONF, None)
    rows = read_current(spark, path) if path else bronze(spark, source_dir)
    if since is not None:
        rows = rows.filter(F.col("event_time") >= F.lit(since))
    return rows if path else to_silver(rows)


def write_silver(spark: SparkSession, source_dir: str, path: str) -> str:
    """Validate bronze into a silver table at ``path``, replacing the one before; returns ``path``."""
    write_table(to_silver(bronze(spark, source_dir)), path, mode="overwrite")
    return path


def catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "item_catalog")


def catalog_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "catalog_files")


def messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "order_messages")


def messages_path(source_dir: str) -> str:
    return table_path(source_dir, "order_messages")


def bronze_path(source_dir: str) -> str:
    return table_path(source_dir, "bronze_orders")


def placed_events(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Placed-order records decoded with the wire schema."""
    return decode(read_topic(spark, messages_path(source_dir), TOPIC_PLACED), keep=keep)


def status_events(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Processing and delivery records decoded with their contracts."""
    path = messages_path(source_dir)
    return (conform(read_topic(spark, path, TOPIC_PROCESSED), "processed"),
            conform(read_topic(spark, path, TOPIC_DELIVERED), "delivered"))
