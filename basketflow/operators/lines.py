"""Order lines: one row per element of a valid order's items, and the join to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def order_lines(silver: DataFrame, keep: tuple[str, ...] = ("event_id", "order_id", "city")) -> DataFrame:
    """One row per line: ``keep`` columns, ``line_no`` (1-based), ``item_id, quantity, line_total``.

    Orders with empty or NULL items give no line; repeated items stay separate lines.
    """
    return (silver.select(*keep, F.posexplode("items_parsed").alias("_pos", "_line"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"),
                    F.col("_line.item_id").alias("item_id"),
                    F.col("_line.quantity").alias("quantity"),
                    F.col("_line.line_total").alias("line_total")))


def with_catalog(lines: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Lines joined to the item dimension on exactly equal ``item_id``.

    The inner join drops NULL and unknown ids. No broadcast hint is forced: the planner
    broadcasts the dimension when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides, with adaptive
    execution splitting skewed item keys.
    """
    return lines.join(catalog, on="item_id", how=how)


def unknown_item_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose non-NULL ``item_id`` has no catalog row."""
    return lines.filter(F.col("item_id").isNotNull()).join(
        catalog.select("item_id"), on="item_id", how="left_anti")
