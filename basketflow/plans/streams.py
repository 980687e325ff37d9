"""Streaming jobs run as bounded catch-up runs: start, process everything there, stop, read back.

Each run uses a fresh folder under the shared checkpoint root for its tables, channels and
checkpoints. In production the same functions in ``basketflow.streaming`` run continuously with
a 2-second trigger instead of ``available_now``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from basketflow.operators.decode import conform, decode
from basketflow.plans import inputs
from basketflow.schemas import BRONZE_COLUMNS, EVENT_COLUMNS, MESSAGE_SCHEMA, PROCESSED_COLUMNS, TOPIC_PLACED, TOPIC_PROCESSED
from basketflow.session import run_folder
from basketflow.sources.messages import read_topic, read_topic_stream
from basketflow.sources.sinks import print_rows, run_chain, run_to_end, write_stream
from basketflow.sources.tables import read_table, read_table_stream
from basketflow.streaming import ingest, stateful
from basketflow.streaming.ingest import Layout


#: Files that the restart job's topic is dealt into, and how long its first one may take.
RESTART_FILES, COMMIT_SECONDS = 6, 600


def _layout(spark: SparkSession, job: str) -> Layout:
    return Layout(run_folder(spark, job))


def _finish(*queries) -> None:
    for q in queries:
        run_to_end(q)


def bronze_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "bronze_ingest")
    _finish(ingest.bronze_ingest(spark, inputs.messages_path(source_dir), lay, available_now=True))
    return read_table(spark, lay.table("bronze")).select(*EVENT_COLUMNS)


def raw_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "raw_ingest")
    _finish(ingest.raw_ingest(spark, inputs.messages_path(source_dir), lay, available_now=True))
    return read_table(spark, lay.table("raw")).select(*EVENT_COLUMNS, "ingest_time")


def read_order_messages(spark: SparkSession, source_dir: str, topic: str = TOPIC_PLACED) -> DataFrame:
    lay = _layout(spark, "read_order_messages")
    records = read_topic_stream(spark, inputs.messages_path(source_dir), topic)
    _finish(write_stream(records, lay.table("records"), lay.checkpoint("records"), available_now=True))
    return read_table(spark, lay.table("records")).select("msg_offset", "msg_partition", "msg_key", "msg_time", "value")


def stream_restart_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest a topic of several files until one of them is committed, stop, and resume with the rest."""
    lay = _layout(spark, "restart_resume")
    source = lay.table("topic")
    inputs.messages(spark, source_dir).where(F.col("topic") == TOPIC_PLACED).repartition(RESTART_FILES).write.parquet(source)
    if read_table(spark, source).isEmpty():
        return decode(read_topic(spark, source, TOPIC_PLACED), keep=("msg_offset",))
    first = ingest.bronze_ingest(spark, source, lay, keep=("msg_offset",), max_files_per_trigger=1)
    deadline = time.time() + COMMIT_SECONDS
    while not first.recentProgress or all(p["numInputRows"] == 0 for p in first.recentProgress):
        if first.exception() is not None:
            break
        if time.time() > deadline:
            first.stop()
            raise TimeoutError(f"no micro-batch was committed within {COMMIT_SECONDS} seconds")
        time.sleep(0.2)
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    _finish(ingest.bronze_ingest(spark, source, lay, keep=("msg_offset",), available_now=True))
    return read_table(spark, lay.table("bronze")).select("msg_offset", *EVENT_COLUMNS)


def sink_stream_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Print every decoded micro-batch untruncated; the shown rows are kept for reading back."""
    lay = _layout(spark, "stream_preview")
    shown = lay.table("shown")

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{shown}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        print_rows(spark.read.schema(batch.schema).parquet(path))

    events = ingest.placed_stream(spark, inputs.messages_path(source_dir))
    q = (events.writeStream.option("checkpointLocation", lay.checkpoint("preview"))
         .foreachBatch(show_batch).trigger(availableNow=True).start())
    _finish(q)
    return read_table(spark, shown).select(*EVENT_COLUMNS)


def read_table_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "read_table_stream")
    stream = read_table_stream(spark, inputs.bronze_path(source_dir), inputs.bronze(spark, source_dir).schema)
    _finish(write_stream(stream, lay.table("copy"), lay.checkpoint("copy"), available_now=True))
    return read_table(spark, lay.table("copy")).select(*BRONZE_COLUMNS)


def stamp_ingest_time(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "stamp_ingest_time")
    _finish(ingest.stamp_stream(spark, inputs.bronze_path(source_dir), lay, available_now=True))
    return read_table(spark, lay.table("stamped")).select(*BRONZE_COLUMNS, "stamp_time")


def silver_validate_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "silver_validate")
    _finish(ingest.silver_validate(spark, inputs.bronze_path(source_dir), lay, available_now=True))
    return read_table(spark, lay.table("silver"))


def bronze_silver_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic → bronze → silver as two chained streams with separate checkpoints."""
    lay = _layout(spark, "medallion")
    _finish(ingest.bronze_ingest(spark, inputs.messages_path(source_dir), lay, available_now=True))
    bronze_schema = T.StructType([f for f in read_table(spark, lay.table("bronze")).schema.fields])
    _finish(ingest.silver_validate(spark, lay.table("bronze"), lay, schema=bronze_schema, available_now=True))
    return read_table(spark, lay.table("silver")).select(*EVENT_COLUMNS, "items_parsed", "check_count")


def processed_orders_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "processed_orders")
    _finish(*ingest.processed_orders(spark, inputs.messages_path(source_dir), lay, publish=True, available_now=True))
    return read_table(spark, lay.table("processed")).select(*PROCESSED_COLUMNS)


def republish_processed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "republish_processed")
    _finish(*ingest.processed_orders(spark, inputs.messages_path(source_dir), lay, publish=True, available_now=True))
    channel = read_table(spark, lay.channel(ingest.PROCESSED_CHANNEL))
    return channel.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def delivered_orders_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "delivered_orders")
    _finish(*ingest.processed_orders(spark, inputs.messages_path(source_dir), lay, publish=True, available_now=True))
    _finish(ingest.delivered_orders(spark, lay, available_now=True))
    return read_table(spark, lay.table("delivered"))


def fulfilment_chain_stream(spark: SparkSession, source_dir: str, starting: str = "earliest") -> DataFrame:
    """Processing and delivery as two running streams, stopped once the last placed order is delivered."""
    lay = _layout(spark, "fulfilment_chain")
    run_chain(*ingest.fulfilment_chain(spark, inputs.messages_path(source_dir), lay, starting))
    return read_table(spark, lay.table("delivered"))


def stream_demand_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "stream_demand_windows")
    stream = read_table_stream(spark, inputs.bronze_path(source_dir), inputs.bronze(spark, source_dir).schema)
    _finish(stateful.upsert_sink(stateful.demand_window_counts(stream), lay.table("windows"),
                                 lay.checkpoint("windows"), ["window_start"], available_now=True))
    return stateful.read_upserts(spark, lay.table("windows"), ["window_start"]).select(
        "window_start", "window_end", "order_count")


def stream_city_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "stream_city_lines")
    stream = read_table_stream(spark, inputs.bronze_path(source_dir), inputs.bronze(spark, source_dir).schema)
    _finish(stateful.upsert_sink(stateful.city_line_counts(stream), lay.table("cities"),
                                 lay.checkpoint("cities"), ["city"], available_now=True))
    return stateful.read_upserts(spark, lay.table("cities"), ["city"])


def order_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "order_status")
    records = read_table_stream(spark, inputs.messages_path(source_dir), MESSAGE_SCHEMA)
    status = stateful.current_status(stateful.status_events(records))
    _finish(stateful.upsert_sink(status, lay.table("status"), lay.checkpoint("status"), ["order_id"],
                                 available_now=True))
    return stateful.read_upserts(spark, lay.table("status"), ["order_id"]).select(
        "order_id", "status", "status_time", "source_topic", "events")


def stuck_orders_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders not processed, or not delivered, within an hour of the stage before.

    The stream keeps one row of progress for each order; the report can be read from it at any time.
    """
    lay = _layout(spark, "stuck_orders")
    progress = stateful.order_progress(read_table_stream(spark, inputs.messages_path(source_dir), MESSAGE_SCHEMA))
    _finish(stateful.upsert_sink(progress, lay.table("progress"), lay.checkpoint("progress"), ["order_id"], available_now=True))
    return stateful.stuck_orders(stateful.read_upserts(spark, lay.table("progress"), ["order_id"]))


def placed_processed_stream_join(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "placed_processed_join")
    source = inputs.messages_path(source_dir)
    placed = ingest.placed_stream(spark, source)
    processed = conform(read_topic_stream(spark, source, TOPIC_PROCESSED), "processed")
    pairs = stateful.placed_processed_join(placed, processed)
    _finish(write_stream(pairs, lay.table("pairs"), lay.checkpoint("pairs"), available_now=True))
    return read_table(spark, lay.table("pairs"))


def stream_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layout(spark, "stream_dedup")
    stream = read_table_stream(spark, inputs.bronze_path(source_dir), inputs.bronze(spark, source_dir).schema)
    _finish(stateful.dedup_sink(stream, lay.table("dedup"), lay.checkpoint("dedup"), available_now=True))
    return read_table(spark, lay.table("dedup")).select(*BRONZE_COLUMNS)
