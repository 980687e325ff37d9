"""Stateful streams: running aggregates with a keyed upsert sink, stream joins, deduplication.

Running aggregates run in ``update`` mode: each micro-batch emits the new totals of the keys it
touched. The upsert sink writes each micro-batch to its own folder named by batch id, with
overwrite, so a replayed batch replaces itself; the table's current rows are, per key, those
of the latest batch. Spark keeps the aggregation state in the checkpoint across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.timefmt import parse_utc_instant
from basketflow.operators.decode import parsed, text_of
from basketflow.operators.lines import order_lines
from basketflow.operators.silver import to_silver
from basketflow.schemas import STATUS_SCHEMA, TOPIC_DELIVERED, TOPIC_PLACED, TOPIC_PROCESSED

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "upto"


def upsert_sink(df: DataFrame, path: str, checkpoint: str, keys: list[str], available_now: bool = False,
                trigger: str = "2 seconds", compact_every: int = 50) -> StreamingQuery:
    """Write an update-mode stream as a keyed upsert log under ``path``.

    Micro-batch ``b`` goes to ``path/log/batch_id=b`` (overwritten on replay). Every
    ``compact_every`` batches the current rows are written to ``path/snapshot/upto=b``, so
    readers only combine the latest snapshot with the batches after it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/log/{BATCH_COLUMN}={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            current = read_upserts(batch.sparkSession, path, keys, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{path}/snapshot/{SNAPSHOT_COLUMN}={batch_id}")

    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _latest_snapshot(spark: SparkSession, path: str, upto: int | None) -> int | None:
    try:
        snaps = spark.read.parquet(f"{path}/snapshot")
    except AnalysisException:
        return None
    if upto is not None:
        snaps = snaps.filter(F.col(SNAPSHOT_COLUMN) < upto)
    return snaps.agg(F.max(SNAPSHOT_COLUMN)).first()[0]


def read_upserts(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Current rows of an upsert log: per key, the row written by the latest micro-batch.

    Only the latest snapshot and the log batches after it are read (partition pruning on the
    batch id); ``upto`` limits the view to batches up to and including that id.
    """
    log = spark.read.parquet(f"{path}/log")
    snap_id = _latest_snapshot(spark, path, upto)
    if snap_id is not None:
        log = log.filter(F.col(BATCH_COLUMN) > snap_id)
        snap = (spark.read.parquet(f"{path}/snapshot").filter(F.col(SNAPSHOT_COLUMN) == snap_id)
                .withColumnRenamed(SNAPSHOT_COLUMN, BATCH_COLUMN))
        log = log.unionByName(snap.select(*log.columns))
    if upto is not None:
        log = log.filter(F.col(BATCH_COLUMN) <= upto)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def demand_window_counts(bronze_stream: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Running count of valid orders per epoch-aligned window; no row is dropped for lateness.

    No watermark is set, so a row arriving days late still updates its window. The state holds
    one counter per window, which grows with the time span, not with the number of orders.
    """
    valid = to_silver(bronze_stream).filter(F.col("event_time").isNotNull())
    return (valid.groupBy(F.window("event_time", width).alias("w")).agg(F.count(F.lit(1)).alias("order_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_count"))


def city_line_counts(bronze_stream: DataFrame) -> DataFrame:
    """Running count of order lines per city."""
    lines = order_lines(to_silver(bronze_stream), keep=("city",))
    return lines.groupBy("city").agg(F.count(F.lit(1)).alias("count_per_city"))


_STATUS_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("processing_status", T.StringType()),
    T.StructField("delivery_status", T.StringType()),
])

LONG_MIN = -(2 ** 63)


def status_events(records: DataFrame) -> DataFrame:
    """Processing and delivery records → ``order_id, status, status_time, source_topic, msg_offset``."""
    events = parsed(records.filter(F.col("topic").isin(TOPIC_PROCESSED, TOPIC_DELIVERED)), _STATUS_SCHEMA, keep=("topic", "msg_offset"))
    field = {f.name: text_of(F.col("_e." + f.name)) for f in _STATUS_SCHEMA.fields}
    status = F.when(F.col("topic") == TOPIC_PROCESSED, field["processing_status"]).otherwise(field["delivery_status"])
    return (events.select(field["order_id"].alias("order_id"), F.upper(status).alias("status"),
                          parse_utc_instant(field["event_time"], allow_space_form=False).alias("status_time"),
                          F.col("topic").alias("source_topic"), "msg_offset")
            .filter(F.col("order_id").isNotNull()))


def current_status(events: DataFrame) -> DataFrame:
    """Per order: the event with the latest time (NULL oldest), then the highest offset; and a count."""
    order = F.struct(F.coalesce(F.unix_micros("status_time"), F.lit(LONG_MIN)), F.col("msg_offset"))
    best = F.max_by(F.struct("status", "status_time", "source_topic"), order)
    return (events.groupBy("order_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("events"))
            .select("order_id", "_b.status", "_b.status_time", "_b.source_topic", "events"))


def order_progress(records: DataFrame) -> DataFrame:
    """Per order id, the earliest time of each stage so far and the latest broker time.

    Messages without an order id share one row, which only tells how far the stream has come. The state
    keeps one row for each order, so a late or repeated message corrects or confirms it.
    """
    known = F.col("topic").isin(TOPIC_PLACED, TOPIC_PROCESSED, TOPIC_DELIVERED)
    fields = {c: text_of(F.col(f"_e.{c}")) for c in ("order_id", "event_time", "processing_status")}
    events = parsed(records, STATUS_SCHEMA, keep=("topic", "msg_time")).select(
        "topic", "msg_time", F.when(known, fields["order_id"]).alias("order_id"), parse_utc_instant(fields["event_time"]).alias("at"),
        F.upper(fields["processing_status"]).alias("status"))

    def earliest(condition: str) -> Column:
        return F.min(F.expr(f"if(order_id is not null and {condition}, at, null)"))

    return events.groupBy("order_id").agg(
        earliest(f"topic = '{TOPIC_PLACED}'").alias("placed"), earliest(f"topic = '{TOPIC_PROCESSED}'").alias("processed"),
        earliest(f"topic = '{TOPIC_PROCESSED}' and status = 'PROCESSED'").alias("ready"),
        earliest(f"topic = '{TOPIC_DELIVERED}'").alias("delivered"), F.max("msg_time").alias("seen"))


def stuck_orders(progress: DataFrame, hours: int = 1) -> DataFrame:
    """``order_id, stage, due_time, done_time`` of stages that took longer than ``hours`` or are overdue now.

    Now is the latest broker time that the stream has seen.
    """
    now = progress.agg(F.max("seen")).first()[0]
    stages = F.array(F.struct(F.lit("processing").alias("stage"), F.col("placed").alias("start"), F.col("processed").alias("done_time")),
                     F.struct(F.lit("delivery").alias("stage"), F.col("ready").alias("start"), F.col("delivered").alias("done_time")))
    due = progress.where("order_id is not null").select("order_id", F.inline(stages)).withColumn("due_time", F.expr(f"start + interval {hours} hour"))
    late = F.coalesce(F.col("done_time") > F.col("due_time"), F.col("due_time") < F.lit(now))
    return due.where(late).select("order_id", "stage", "due_time", "done_time")


def placed_processed_join(placed: DataFrame, processed: DataFrame, within: str = "1 hour",
                          max_lateness: str = "2 days") -> DataFrame:
    """Stream–stream inner join of placed orders with their processing events.

    Watermarks on both event times, with the join's time bounds, let Spark drop join state
    once no later row can match; ``max_lateness`` is how late a row may arrive and still pair.
    """
    a = (placed.filter(F.col("event_time").isNotNull() & F.col("order_id").isNotNull())
         .select("order_id", "city", F.col("event_time").alias("placed_time"))
         .withWatermark("placed_time", max_lateness))
    b = (processed.filter(F.col("event_time").isNotNull() & F.col("order_id").isNotNull())
         .select(F.col("order_id").alias("_oid"), F.col("event_time").alias("processed_time"),
                 F.upper("processing_status").alias("processing_status"),
                 F.col("msg_offset").alias("processed_offset"))
         .withWatermark("processed_time", max_lateness))
    cond = ((F.col("order_id") == F.col("_oid"))
            & (F.col("processed_time") >= F.col("placed_time"))
            & (F.col("processed_time") <= F.col("placed_time") + F.expr(f"INTERVAL {within}")))
    return a.join(b, cond, "inner").select("order_id", "city", "placed_time", "processed_time",
                                           "processing_status", "processed_offset")


def dedup_sink(stream: DataFrame, table: str, checkpoint: str, horizon_seconds: int = 600, key: str = "event_id",
               time_col: str = "ingest_time", lateness_seconds: int = 7_200, trigger: str = "2 seconds",
               available_now: bool = False) -> StreamingQuery:
    """Append a stream to ``table`` without copies: rows whose key was kept at most the horizon before.

    Rows are taken in ``time_col`` order, so a copy re-sent later than the horizon after the kept one
    is kept again. A row that arrives late is compared with the kept rows on both sides of its time,
    and stays if none is near.

    The keys and times of kept rows are stored next to ``table`` until they are older than the horizon
    and ``lateness_seconds`` together, counted from the newest row; then they are forgotten. A row later
    than that is kept if nothing known is near. Two folders take turns: a batch reads the one before it and
    replaces the other, so a replayed batch finds what it found the first time. Only keys and times are
    grouped; payloads join the result.
    """
    horizon, memory = horizon_seconds * 1_000_000, (horizon_seconds + lateness_seconds) * 1_000_000
    schema = f"{key} string, kept_us long"

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col(key).isNotNull()).withColumn("kept_us", F.unix_micros(F.col(time_col))).persist()
        known = (spark.read.schema(schema).parquet(f"{table}_seen/{(batch_id - 1) % 2}") if batch_id
                 else spark.createDataFrame([], schema))
        before = known.groupBy(key).agg(F.collect_set("kept_us").alias("before"))
        times = rows.groupBy(key).agg(F.sort_array(F.collect_set("kept_us")).alias("times"))
        seen = F.coalesce("before", F.array().cast("array<bigint>"))
        kept = F.aggregate("times", seen, lambda old, t: F.when(
            F.exists(old, lambda k: F.abs(t - k) <= horizon), old).otherwise(F.array_append(old, t)))
        fresh = times.join(before, key, "left").select(key, F.explode(F.array_except(kept, seen)).alias("kept_us")).persist()
        newest = fresh.select("kept_us").unionAll(known.select("kept_us")).agg(F.max("kept_us")).first()[0]
        (known.unionAll(fresh).filter(F.col("kept_us") >= (newest or 0) - memory)
         .write.mode("overwrite").parquet(f"{table}_seen/{batch_id % 2}"))
        (rows.join(fresh, [key, "kept_us"]).dropDuplicates([key, "kept_us"]).select(*batch.columns)
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))
        fresh.unpersist()
        rows.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep_first)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
