"""Connected components of a table of links, by alternating star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
knows. The number of rounds grows with the logarithm of the longest chain. Links stay a
distributed table throughout; only a row count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import kept


def _hung(sides: DataFrame, least: DataFrame) -> DataFrame:
    return (sides.join(least, "node").where("other <> least")
            .select(F.greatest("other", "least").alias("node"), F.least("other", "least").alias("other")).distinct())


def _star(links: DataFrame) -> DataFrame:
    both = links.select("node", "other").union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    large = _hung(both.where("other > node").union(both.select("node", F.col("node").alias("other")).distinct()), least)
    lower = large.groupBy("node").agg(F.min("other").alias("least"))
    small = large.union(large.select("node", F.col("node").alias("other")).distinct())
    return _hung(small, lower)


def connected(links: DataFrame) -> DataFrame:
    """``links(node, other)`` of comparable ids to ``(node, root)``, the smallest node it reaches.

    Every linked node but the roots themselves gets one row. Links from a node to itself and
    repeated links change nothing; null ends are ignored. An empty table gives an empty result.
    """
    current = kept(links.where("node <> other")
                   .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
    before = None
    while (now := current.agg(mark).first()[0]) != before and now[0]:
        before, current = now, kept(_star(current), "links")
    return current.withColumnRenamed("other", "root")
