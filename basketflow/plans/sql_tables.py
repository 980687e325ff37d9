"""The SQL layer: external tables over stored files, a typed view, and the SQL reports.

The tables live in a schema of the library's own, so a user's tables of the same names are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.functions.timefmt import utc_text

SCHEMA = "basketflow_sql"
SQL_COLUMNS = ["event_id", "event_type", "event_time_text", "event_time", "order_id", "user_id", "city", "zone",
               "items_parsed", "item_count", "order_amount", "payment_method", "platform"]

# Lines are counted for each item before the dimension is joined, so few rows reach the join.
LINES_PER_CATEGORY_SQL = f"""
SELECT items.category, sum(sold.n) AS item_order_count
FROM {SCHEMA}.items
JOIN (SELECT item_id, count(*) AS n
      FROM (SELECT inline(items_parsed) FROM {SCHEMA}.orders_silver)
      WHERE item_id IS NOT NULL
      GROUP BY item_id) AS sold USING (item_id)
GROUP BY items.category
"""

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {SCHEMA}.{name}" for name in ("items", "orders_silver"))


def _register(spark: SparkSession, name: str, path: str, fmt: str) -> None:
    """Point ``name`` at existing files. A managed table, which owns its files, is left alone and is an error."""
    full = f"{SCHEMA}.{name}"
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType == "MANAGED":
            raise ValueError(f"{full} is a managed table; dropping it would delete its files")
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=path, source=fmt)
    if any(column.isPartition for column in spark.catalog.listColumns(full)):
        spark.catalog.recoverPartitions(full)


def register_tables(spark: SparkSession, items_path: str, silver_path: str, fmt: str = "parquet") -> None:
    """Register ``items`` and ``orders_silver`` over existing files, in place of earlier definitions.

    ``orders_silver_sql`` is a view with the SQL shape of silver: event time as UTC text next to
    the typed column.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMA}")
    _register(spark, "items", items_path, fmt)
    _register(spark, "orders_silver", silver_path, fmt)
    silver = spark.table(f"{SCHEMA}.orders_silver").withColumn("event_time_text", utc_text(F.col("event_time")))
    silver.select(*SQL_COLUMNS).createOrReplaceTempView("orders_silver_sql")


def lines_per_category_sql(spark: SparkSession) -> DataFrame:
    return spark.sql(LINES_PER_CATEGORY_SQL)


def row_counts_sql(spark: SparkSession) -> DataFrame:
    return spark.sql(ROW_COUNTS_SQL)
