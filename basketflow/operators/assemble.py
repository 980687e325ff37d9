"""Repricing of orders against the item dimension: rebuilt lines, line count and amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from basketflow.operators.lines import order_lines

LINE_TYPE = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.IntegerType()),
    T.StructField("line_total", T.LongType()),
]))


def assemble_orders(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per order row (repeats kept): lines priced from the catalog, ``item_count``, ``unknown_lines``
    and ``order_amount`` (sum of known line totals, 0 if none).

    Lines join the dimension and are regrouped per order row; the planner broadcasts the dimension
    when it is small. An item that the dimension lists more than once has its highest price.
    """
    prices = catalog.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.max("price").cast("int").alias("price"))
    rows = silver.withColumn("_rid", F.monotonically_increasing_id())
    priced = (order_lines(rows, keep=("_rid", "event_id", "order_id"))
              .join(prices.withColumnRenamed("price", "unit_price"), on="item_id", how="left")
              .withColumn("line_total", F.col("unit_price").cast("long") * F.col("quantity")))
    line = F.struct("line_no", "item_id", "quantity", "unit_price", "line_total")
    grouped = priced.groupBy("_rid", "event_id", "order_id").agg(F.sort_array(F.collect_list(line)).alias("_l"))
    lines = F.transform("_l", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["quantity"].alias("quantity"),
        p["unit_price"].alias("unit_price"), p["line_total"].alias("line_total")))
    with_lines = grouped.select("event_id", "order_id", lines.alias("lines"))
    empty = rows.filter(F.size("items_parsed") == 0).select(
        "event_id", "order_id", F.array().cast(LINE_TYPE).alias("lines"))
    staged = with_lines.unionByName(empty)
    lines_col, count, unknown, amount = _priced_totals(F.col("lines"))
    return staged.select("event_id", "order_id", lines_col, count, unknown, amount)


def _priced_totals(lines):
    return (lines,
            F.size(lines).cast("int").alias("item_count"),
            F.size(F.filter(lines, lambda x: x["unit_price"].isNull())).cast("int").alias("unknown_lines"),
            F.aggregate(lines, F.lit(0).cast("long"),
                        lambda acc, x: acc + F.coalesce(x["line_total"], F.lit(0).cast("long"))).alias("order_amount"))
