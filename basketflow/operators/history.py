"""The city report of every scheduled run, kept up from newly arrived orders.

A valid order counts in each run from its arrival until it is no longer recent. Orders with the same
first and last run in a city are counted as one row, so what a run must remember is small: the counts
that reach beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.operators.silver import to_silver
from basketflow.sources.sinks import write_table

UTC = dt.timezone.utc
COUNTS = "city string, first long, last long, orders long"
RUNS = "after long, until long"


def _run_at_or_after(time: Column, step: int) -> Column:
    """Epoch seconds of the first run that doesn't come before ``time``."""
    return F.ceil(F.unix_micros(time) / (step * 1_000_000)) * step


def run_counts(silver: DataFrame, minutes: int, step: int) -> DataFrame:
    """Orders by city and by the first and last run that they count in, as epoch seconds."""
    last = F.floor((F.unix_micros("event_time") + minutes * 60_000_000) / (step * 1_000_000)) * step
    return (silver.select("city", "order_id", _run_at_or_after(F.col("ingest_time"), step).alias("first"), last.alias("last"))
            .where("first <= last").groupBy("city", "first", "last")
            .agg(F.count("order_id").alias("orders")))


def _finished(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(RUNS).parquet(f"{root}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def advance_report(bronze: DataFrame, root: str, until: dt.datetime, minutes: int = 120, step: int = 300) -> None:
    """Add the report of every run after the last finished one, up to ``until``.

    Only rows that arrived since then are read and validated. What they and earlier rows still add to
    later runs is stored for the next call. A call that failed is simply repeated; nothing counts before
    its runs are entered as finished, and a call for finished runs does nothing.
    """
    spark = bronze.sparkSession
    end = int(until.timestamp()) // step * step
    finished = _finished(spark, root)
    if finished is None:
        begin = bronze.agg(_run_at_or_after(F.min("ingest_time"), step)).first()[0]
        after = None if begin is None else begin - step
        new, open_counts = bronze, spark.createDataFrame([], COUNTS)
    else:
        after = finished.agg(F.max("until")).first()[0]
        new = bronze.where(F.col("ingest_time") > F.lit(dt.datetime.fromtimestamp(after, UTC)))
        open_counts = spark.read.schema(COUNTS).parquet(f"{root}/open/until={after}")
    if after is None or end <= after:
        return
    new = new.where(F.col("ingest_time") <= F.lit(dt.datetime.fromtimestamp(end, UTC)))
    counts = open_counts.unionByName(run_counts(to_silver(new), minutes, step)).persist()
    still = counts.where(F.col("last") > end).groupBy("city", "first", "last").agg(F.sum("orders").alias("orders"))
    write_table(still, f"{root}/open/until={end}")
    own = F.sequence(F.greatest("first", F.lit(after + step)), F.least("last", F.lit(end)), F.lit(step))
    report = (counts.where(F.col("last") > after).select("city", "orders", F.explode(own).alias("run"))
              .groupBy("run", "city").agg(F.sum("orders").alias("total_orders")))
    write_table(report.select(F.timestamp_seconds("run").alias("run_time"), "city", "total_orders"), f"{root}/report/until={end}")
    counts.unpersist()
    write_table(spark.createDataFrame([(after, end)], RUNS).coalesce(1), f"{root}/runs", mode="append")


def read_report_history(spark: SparkSession, root: str) -> DataFrame:
    """``run_time, city, total_orders`` of all finished runs."""
    finished = _finished(spark, root)
    if finished is None:
        return spark.createDataFrame([], "run_time timestamp, city string, total_orders long")
    report = spark.read.schema("run_time timestamp, city string, total_orders long, until long").parquet(f"{root}/report")
    return report.join(finished.select("until"), "until", "left_semi").select("run_time", "city", "total_orders")
