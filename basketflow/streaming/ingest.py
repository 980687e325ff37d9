"""Stateless streams: topic → bronze, bronze → silver, placed → processed → delivered.

Every stream appends to its own table with its own checkpoint, so a restart resumes where the
last committed micro-batch ended, without losing or repeating rows. ``available_now`` runs a
bounded catch-up (everything there, then stop); otherwise a query fires every 2 seconds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.encoding import JSON_OPTIONS, encode
from basketflow.operators.decode import decode
from basketflow.operators.fulfilment import with_arrival_time, with_delivered_time, with_ingest_time, with_processed_time
from basketflow.operators.silver import to_silver
from basketflow.schemas import BRONZE_SCHEMA, PROCESSED_COLUMNS, TOPIC_PLACED
from basketflow.sources.messages import read_channel_stream, read_topic_stream
from basketflow.sources.sinks import write_events, write_stream
from basketflow.sources.tables import read_table_stream

TRIGGER = "2 seconds"


@dataclass
class Layout:
    """Sibling folders of one deployment: tables, channels and one checkpoint per stream."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def channel(self, name: str) -> str:
        return f"{self.root}/channels/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


# The channel the processed job publishes to and the delivery job subscribes to.
PROCESSED_CHANNEL = "orders_processed"


def placed_stream(spark: SparkSession, source: str, keep: tuple[str, ...] = (),
                  kafka_options: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                  starting: str = "earliest", start_path: str | None = None) -> DataFrame:
    """The placed-order topic, decoded with the wire schema, one row per record."""
    raw = read_topic_stream(spark, source, TOPIC_PLACED, starting, kafka_options, max_files_per_trigger, start_path)
    return decode(raw, keep=keep)


def bronze_ingest(spark: SparkSession, source: str, layout: Layout, keep: tuple[str, ...] = (),
                  restamp_arrival: dt.datetime | None = None, available_now: bool = False,
                  kafka_options: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                  table: str = "bronze") -> StreamingQuery:
    """Topic → bronze. Keeps every message; the event time is kept unless restamping is asked for."""
    events = placed_stream(spark, source, keep, kafka_options, max_files_per_trigger)
    if restamp_arrival is not None:
        events = with_arrival_time(events, restamp_arrival)
    return write_stream(events, layout.table(table), layout.checkpoint(table), trigger=TRIGGER,
                        available_now=available_now)


def raw_ingest(spark: SparkSession, source: str, layout: Layout, available_now: bool = False,
               kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Topic → raw table with the true event time plus the micro-batch ``ingest_time``."""
    events = with_ingest_time(placed_stream(spark, source, kafka_options=kafka_options), "ingest_time")
    return write_stream(events, layout.table("raw"), layout.checkpoint("raw"), trigger=TRIGGER,
                        available_now=available_now)


def silver_validate(spark: SparkSession, bronze_path: str, layout: Layout, schema=BRONZE_SCHEMA,
                    available_now: bool = False, table: str = "silver") -> StreamingQuery:
    """Bronze (read as a stream) → silver: parsed lines, flags, valid rows only."""
    silver = to_silver(read_table_stream(spark, bronze_path, schema))
    return write_stream(silver, layout.table(table), layout.checkpoint(table), trigger=TRIGGER,
                        available_now=available_now)


def processed_orders(spark: SparkSession, source: str, layout: Layout, publish: bool = True,
                     available_now: bool = False, kafka_options: dict[str, str] | None = None,
                     starting: str = "earliest") -> list[StreamingQuery]:
    """Placed orders → processed table, stamped 60–119 s after placement; optionally republished.

    The table keeps the decoded fields except items. The stamped records are also sent as keyed
    JSON (key = order id, NULL fields omitted) to the processed channel,
    from a second query with its own checkpoint, so a replay publishes nothing twice.
    """
    placed = placed_stream(spark, source, kafka_options=kafka_options, starting=starting,
                           start_path=f"{layout.root}/starts/processed")
    stamped = with_processed_time(placed)
    processed = stamped.select(*PROCESSED_COLUMNS)
    queries = [write_stream(processed, layout.table("processed"), layout.checkpoint("processed"),
                            trigger=TRIGGER, available_now=available_now)]
    if publish:
        # The published message carries the whole decoded record, items included.
        messages = encode(stamped, key="order_id").select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        queries.append(write_events(messages, layout.checkpoint("processed_publish"),
                                    channel=layout.channel(PROCESSED_CHANNEL), kafka_options=kafka_options,
                                    topic=PROCESSED_CHANNEL, available_now=available_now, trigger=TRIGGER))
    return queries


# A published order: the decoded event with its items, and the processing stamp.
PUBLISHED_SCHEMA = T.StructType([*[f for f in BRONZE_SCHEMA.fields if f.name != "ingest_time"],
                                 T.StructField("order_processed_time", T.TimestampType())])
DELIVERED_COLUMNS = ("event_id", "order_id", "city", "event_time", "order_processed_time", "delivered_time", "delivery_ingest_time")


def delivered_orders(spark: SparkSession, layout: Layout, available_now: bool = False,
                     columns: tuple[str, ...] = DELIVERED_COLUMNS, kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Processed channel (as a stream) → delivered table, stamped 600–899 s after processing."""
    channel = read_channel_stream(spark, layout.channel(PROCESSED_CHANNEL), kafka_options, PROCESSED_CHANNEL)
    rows = channel.select(F.from_json(F.col("value").cast("string"), PUBLISHED_SCHEMA, JSON_OPTIONS).alias("r")).select("r.*")
    delivered = with_ingest_time(with_delivered_time(rows), "delivery_ingest_time").select(*columns)
    return write_stream(delivered, layout.table("delivered"), layout.checkpoint("delivered"),
                        trigger=TRIGGER, available_now=available_now)


def fulfilment_chain(spark: SparkSession, source: str, layout: Layout, starting: str = "earliest",
                     kafka_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Order processing and delivery as running streams, joined by the processed channel.

    The delivered table holds the whole order with all stamps. Each stream goes on from its own
    checkpoint after a restart. ``sinks.supervise`` keeps them together; ``sinks.run_chain`` stops them
    once they have caught up.
    """
    processing = processed_orders(spark, source, layout, kafka_options=kafka_options, starting=starting)
    columns = (*PUBLISHED_SCHEMA.fieldNames(), "delivered_time", "delivery_ingest_time")
    return [*processing, delivered_orders(spark, layout, columns=columns, kafka_options=kafka_options)]


def stamp_stream(spark: SparkSession, bronze_path: str, layout: Layout, available_now: bool = False) -> StreamingQuery:
    """Bronze as a stream, plus ``stamp_time``: the processing time of each micro-batch."""
    stamped = with_ingest_time(read_table_stream(spark, bronze_path, BRONZE_SCHEMA), "stamp_time")
    return write_stream(stamped, layout.table("stamped"), layout.checkpoint("stamped"), trigger=TRIGGER,
                        available_now=available_now)


