"""Jobs that read catalog snapshots and maintain the item dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators.catalog import latest_per_item, merge_catalog as merge, price_changes
from basketflow.plans import inputs
from basketflow.session import run_folder
from basketflow.sources.catalog import ARRAY_LAYOUT, LINES_LAYOUT, catalog_rows, read_catalog
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import read_table

DIMENSION_COLUMNS = ["item_id", "item_name", "category", "price"]


def read_catalog_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_rows(inputs.catalog_files(spark, source_dir))


def publish_catalog(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Replace the dimension table at ``path`` with the array snapshot's objects; read it back."""
    write_table(read_catalog(files, ARRAY_LAYOUT), path, mode="overwrite")
    return read_table(spark, path)


def catalog_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "catalog_publish") + "/items"
    return publish_catalog(spark, inputs.catalog_files(spark, source_dir), path)


def merge_into_dimension(spark: SparkSession, path: str, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the dimension table at ``path``, in place; returns the change list.

    The merged rows are checkpointed to the shared checkpoint folder before the table is
    overwritten, so the write never reads the files it replaces. Merging the same snapshot
    again leaves the table as it is.
    """
    merged = merge(read_table(spark, path), snapshot).checkpoint(eager=True)
    write_table(merged.select(*DIMENSION_COLUMNS), path, mode="overwrite")
    return merged


def catalog_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "catalog_merge") + "/items"
    write_table(inputs.catalog(spark, source_dir).select(*DIMENSION_COLUMNS), path)
    snapshot = latest_per_item(catalog_rows(inputs.catalog_files(spark, source_dir).filter(
        f"file_name = '{LINES_LAYOUT}'")))
    return merge_into_dimension(spark, path, snapshot)


def catalog_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot = read_catalog(inputs.catalog_files(spark, source_dir), ARRAY_LAYOUT)
    return price_changes(inputs.catalog(spark, source_dir), snapshot).select(
        "item_id", "old_price", "new_price", "pct_change")
