"""Items that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketflow.operators.lines import order_lines


def baskets(silver: DataFrame) -> DataFrame:
    """``items``: the different item ids of each order, sorted. Re-sent and retried messages add to the same basket."""
    lines = order_lines(silver, keep=("order_id",)).where("order_id is not null and item_id is not null")
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")).select("items")


def bought_together(stored: DataFrame) -> DataFrame:
    """``item_a, item_b, orders_together, orders_a, orders_b, lift`` for all pairs of items that share a basket.

    ``stored`` holds the baskets; it is read three times. Pairs come out of each basket one by one and
    are counted where they arise, so only each task's different pairs are exchanged. Lift compares the
    baskets with both items to the number that chance would give.
    """
    total = F.lit(stored.count()).cast("double")
    single = stored.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("orders"))
    first = stored.select("items", F.posexplode("items").alias("place", "item_a"))
    later = F.slice("items", F.col("place") + 2, F.greatest(F.size("items") - F.col("place") - 1, F.lit(0)))
    pairs = (first.select("item_a", F.explode(later).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together")))
    return (pairs.join(single.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a")
            .join(single.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b")
            .select("item_a", "item_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
