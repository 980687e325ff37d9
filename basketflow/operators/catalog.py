"""Maintenance of the item dimension from catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_per_item(snapshot_rows: DataFrame) -> DataFrame:
    """One row per non-NULL ``item_id``: the last line that mentions it wins."""
    return (snapshot_rows.filter(F.col("item_id").isNotNull()).groupBy("item_id")
            .agg(F.max_by(F.struct("category", "price"), "pos").alias("_s"))
            .select("item_id", F.col("_s.category").alias("category"), F.col("_s.price").alias("price")))


def merge_catalog(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot (``item_id, category, price``) into the dimension.

    Ids in both take category and price from the snapshot and keep ``item_name``; ``change`` is
    'updated' if category or price differs (NULL equals NULL), else 'unchanged'. Snapshot-only
    ids are 'inserted' with a NULL name; dimension-only ids are 'kept' unchanged.
    """
    cur = current.select("item_id", "item_name", F.col("category").alias("_c_cat"), F.col("price").alias("_c_price"))
    new = snapshot.select("item_id", F.col("category").alias("_n_cat"), F.col("price").alias("_n_price"),
                          F.lit(True).alias("_in_new"))
    joined = cur.withColumn("_in_cur", F.lit(True)).join(new, on="item_id", how="full_outer")
    in_cur, in_new = F.col("_in_cur").isNotNull(), F.col("_in_new").isNotNull()
    same = F.col("_c_cat").eqNullSafe(F.col("_n_cat")) & F.col("_c_price").eqNullSafe(F.col("_n_price"))
    change = (F.when(in_cur & in_new, F.when(same, "unchanged").otherwise("updated"))
              .when(in_new, "inserted").otherwise("kept"))
    return joined.select(
        "item_id", F.col("item_name"),
        F.when(in_new, F.col("_n_cat")).otherwise(F.col("_c_cat")).alias("category"),
        F.when(in_new, F.col("_n_price")).otherwise(F.col("_c_price")).alias("price"),
        change.alias("change"))


def price_changes(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Items in both whose non-NULL prices differ, with the relative change in percent."""
    old = current.select("item_id", F.col("price").alias("old_price"))
    new = snapshot.select("item_id", F.col("price").alias("new_price"))
    both = old.join(new, on="item_id", how="inner").filter(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return both.withColumn(
        "pct_change", (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price") * 100.0)
