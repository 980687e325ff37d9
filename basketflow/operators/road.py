"""Orders on the road: from the end of processing to the first delivery message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketflow.functions.timefmt import parse_utc_instant, truncate_instant
from basketflow.operators.decode import parsed, text_of
from basketflow.operators.series import WIDTH_SECONDS
from basketflow.schemas import STATUS_SCHEMA, TOPIC_DELIVERED, TOPIC_PLACED, TOPIC_PROCESSED


def order_events(records: DataFrame) -> DataFrame:
    """Placed, processed and delivered messages with an order id: ``topic, order_id, event_time, city, processed``.

    ``processed`` tells whether a processing message says that the order was processed.
    """
    events = parsed(records.where(F.col("topic").isin(TOPIC_PLACED, TOPIC_PROCESSED, TOPIC_DELIVERED)), STATUS_SCHEMA, keep=("topic",))
    status = F.upper(text_of(F.col("_e.processing_status")))
    return events.select(
        "topic", text_of(F.col("_e.order_id")).alias("order_id"), parse_utc_instant(text_of(F.col("_e.event_time"))).alias("event_time"),
        text_of(F.col("_e.city")).alias("city"), F.coalesce(status == "PROCESSED", F.lit(False)).alias("processed"),
    ).where(F.col("order_id").isNotNull())


def trips(events: DataFrame) -> DataFrame:
    """``city, start, end`` of each placed order that left after its processing and before its delivery.

    All three topics are grouped at once, so an order's messages meet in one exchange and repeats change nothing.
    """
    time, topic = F.col("event_time"), F.col("topic")
    placed = F.when(topic == TOPIC_PLACED, F.struct(time.isNull(), time, F.col("city").isNull(), F.col("city")))
    orders = events.groupBy("order_id").agg(
        F.min(placed).alias("placed"), F.min(F.when((topic == TOPIC_PROCESSED) & F.col("processed"), time)).alias("start"),
        F.min(F.when(topic == TOPIC_DELIVERED, time)).alias("end"))
    return orders.where("placed is not null and start < end").select("placed.city", "start", "end")


def peak_on_road(on_road: DataFrame, width_seconds: int = WIDTH_SECONDS) -> DataFrame:
    """``city, time, started, ended, peak`` for each window in which a trip of the city starts or ends.

    A trip is on the road from ``start`` up to, but without, ``end``. Changes are added up by instant
    first, then in order within each window, so a busy city is spread over its windows. Only one row for
    each window is then added up in the city's order of time; their number depends on the time span alone.
    """
    change = on_road.select("city", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("started")), F.struct(F.col("end").alias("at"), F.lit(0).alias("started")))).alias("c"))
    instants = (change.groupBy("city", F.col("c.at").alias("at"))
                .agg(F.sum("c.started").alias("started"), F.count("*").alias("changes"))
                .select("city", "at", truncate_instant(F.col("at"), width_seconds).alias("time"), "started",
                        (F.col("changes") - F.col("started")).alias("ended")))
    within = Window.partitionBy("city", "time").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    windows = (instants.withColumn("level", F.sum(F.col("started") - F.col("ended")).over(within))
               .groupBy("city", "time").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"),
                                            F.max("level").alias("highest"), F.min("at").alias("first")))
    earlier = Window.partitionBy("city").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("started") - F.col("ended")).over(earlier), F.lit(0))
    # Those already on the road count by themselves unless something changes at the window's very first instant.
    highest = F.when(F.col("first") > F.col("time"), F.greatest("highest", F.lit(0))).otherwise(F.col("highest"))
    return windows.select("city", "time", "started", "ended", (before + highest).alias("peak"))
