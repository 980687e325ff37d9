"""Streaming jobs: equal to their batch form, exactly once across restarts, stateful semantics."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from basketflow.operators.decode import decode
from basketflow.operators.silver import to_silver
from basketflow.plans import inputs, streams
from basketflow.schemas import BRONZE_COLUMNS, EVENT_COLUMNS
from basketflow.session import run_folder
from basketflow.sources.sinks import print_rows, run_to_end, write_stream
from basketflow.sources.tables import read_table, read_table_stream
from basketflow.streaming.ingest import Layout
from basketflow.streaming.stateful import dedup_sink
from tests.conftest import rows_of


def test_bronze_ingest_equals_batch_decode(spark, sf_dir):
    streamed = streams.bronze_ingest_stream(spark, sf_dir)
    batch = inputs.placed_events(spark, sf_dir).select(*EVENT_COLUMNS)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_restart_resumes_without_loss_or_repeats(spark, sf_dir):
    out = streams.stream_restart_resume(spark, sf_dir)
    offsets = [r.msg_offset for r in out.select("msg_offset").collect()]
    expected = [r.msg_offset for r in inputs.messages(spark, sf_dir).filter("topic = 'orders.placed'")
                .select("msg_offset").collect()]
    assert sorted(offsets) == sorted(expected)


def test_appended_files_are_read_once_after_restart(spark, small_dir):
    lay = Layout(run_folder(spark, "append_test"))
    bronze = inputs.bronze(spark, small_dir)
    source = lay.table("landing")
    bronze.limit(100).write.parquet(source)

    def copy():
        return write_stream(read_table_stream(spark, source, bronze.schema), lay.table("copy"),
                            lay.checkpoint("copy"), available_now=True)

    run_to_end(copy())
    assert read_table(spark, lay.table("copy")).count() == 100
    bronze.limit(30).write.mode("append").parquet(source)
    run_to_end(copy())
    run_to_end(copy())
    assert read_table(spark, lay.table("copy")).count() == 130


def test_silver_stream_equals_batch_silver(spark, sf_dir):
    streamed = streams.silver_validate_stream(spark, sf_dir)
    batch = to_silver(inputs.bronze(spark, sf_dir))
    assert rows_of(streamed.select(*BRONZE_COLUMNS).collect()) == rows_of(batch.select(*BRONZE_COLUMNS).collect())


def test_medallion_chain_equals_batch(spark, small_dir):
    chained = streams.bronze_silver_stream(spark, small_dir)
    placed = decode(spark.read.parquet(small_dir + "/order_messages.parquet").filter("topic = 'orders.placed'"))
    batch = to_silver(placed).select(*EVENT_COLUMNS, "items_parsed", "check_count")
    assert rows_of(chained.collect()) == rows_of(batch.collect())


def brute_force_dedup(pdf: pd.DataFrame, horizon: dt.timedelta) -> list:
    """The rule stated plainly: in time order, keep a row unless a kept copy is at most the horizon older."""
    kept, last = [], {}
    for row in pdf.sort_values("ingest_time", kind="stable").itertuples(index=False):
        if row.event_id is None:
            continue
        prev = last.get(row.event_id)
        if prev is None or row.ingest_time - prev > horizon:
            kept.append((row.event_id, row.ingest_time))
            last[row.event_id] = row.ingest_time
    return sorted(kept)


def test_stream_dedup_matches_brute_force(spark, sf_dir):
    out = streams.stream_dedup_events(spark, sf_dir)
    got = sorted((r.event_id, pd.Timestamp(r.ingest_time)) for r in out.select("event_id", "ingest_time").collect())
    pdf = inputs.bronze(spark, sf_dir).select("event_id", "ingest_time").toPandas()
    pdf["ingest_time"] = pd.to_datetime(pdf["ingest_time"])
    want = [(k, pd.Timestamp(t)) for k, t in brute_force_dedup(pdf, dt.timedelta(minutes=10))]
    assert got == want


def test_stream_dedup_keeps_copy_after_horizon(spark):
    # Made-up rows: one event re-sent 5 and 11 minutes after the first copy, and an exact repeat.
    base = dt.datetime(2025, 9, 1, 12, 0, tzinfo=dt.timezone.utc)
    times = [base, base, base + dt.timedelta(minutes=5), base + dt.timedelta(minutes=11), base + dt.timedelta(minutes=16)]
    rows = [("e1", t) for t in times] + [("e2", base + dt.timedelta(minutes=30))]
    lay = Layout(run_folder(spark, "dedup_case"))
    spark.createDataFrame(rows, "event_id string, ingest_time timestamp").write.parquet(lay.table("in"))
    stream = read_table_stream(spark, lay.table("in"))
    run_to_end(dedup_sink(stream, lay.table("out"), lay.checkpoint("out"), available_now=True))
    got = sorted((r.event_id, r.ingest_time.replace(tzinfo=None)) for r in read_table(spark, lay.table("out")).collect())
    naive = base.replace(tzinfo=None)
    assert got == [("e1", naive), ("e1", naive + dt.timedelta(minutes=11)), ("e2", naive + dt.timedelta(minutes=30))]


def test_stream_dedup_keeps_late_unique_events(spark):
    # Made-up rows in two runs: the second brings an older unique event, a copy within the horizon and a late copy.
    base = dt.datetime(2025, 9, 1, 12, 0, tzinfo=dt.timezone.utc)
    lay = Layout(run_folder(spark, "dedup_late"))
    runs = [[("a", 0), ("c", 60)], [("b", -300), ("a", 9), ("c", 55), ("a", 11)]]
    for rows in runs:
        rows = [(name, base + dt.timedelta(minutes=m)) for name, m in rows]
        spark.createDataFrame(rows, "event_id string, ingest_time timestamp").write.mode("append").parquet(lay.table("in"))
        stream = read_table_stream(spark, lay.table("in"))
        run_to_end(dedup_sink(stream, lay.table("out"), lay.checkpoint("out"), available_now=True))
    naive = base.replace(tzinfo=None)
    got = sorted((r.event_id, (r.ingest_time.replace(tzinfo=None) - naive).total_seconds() / 60) for r in read_table(spark, lay.table("out")).collect())
    assert got == [("a", 0), ("a", 11), ("b", -300), ("c", 60)]


def test_processed_and_delivered_stamps_follow_the_channel(spark, small_dir):
    delivered = streams.delivered_orders_stream(spark, small_dir)
    n_placed = inputs.messages(spark, small_dir).filter("topic = 'orders.placed'").count()
    assert delivered.count() == n_placed
    gaps = delivered.select(
        (F.unix_seconds("order_processed_time") - F.unix_seconds("event_time")).alias("p"),
        (F.unix_seconds("delivered_time") - F.unix_seconds("order_processed_time")).alias("d")).dropna()
    bounds = gaps.agg(F.min("p"), F.max("p"), F.min("d"), F.max("d")).first()
    assert 60 <= bounds[0] and bounds[1] <= 119 and 600 <= bounds[2] and bounds[3] <= 899
    assert delivered.select("delivery_ingest_time").distinct().count() >= 1


def test_republished_values_decode_to_the_rows(spark, small_dir):
    from basketflow.operators.fulfilment import with_processed_time
    channel = streams.republish_processed_events(spark, small_dir)
    expected = with_processed_time(inputs.placed_events(spark, small_dir, keep=()))
    decoded = channel.select(F.from_json("value", expected.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
                                                                    "timeZone": "UTC"}).alias("r")).select("r.*")
    assert rows_of(decoded.collect()) == rows_of(expected.collect())
    keys = channel.filter(F.col("key").isNotNull()).count()
    assert keys == expected.filter(F.col("order_id").isNotNull()).count()


def test_running_counts_survive_compaction_and_restart(spark, small_dir):
    from basketflow.operators.reports import lines_per_city
    from basketflow.streaming.stateful import city_line_counts, read_upserts, upsert_sink
    lay = Layout(run_folder(spark, "compaction_test"))
    bronze = inputs.bronze(spark, small_dir)
    landing = lay.table("landing")
    # Split the table into five files so the stream sees several micro-batches.
    parts = bronze.randomSplit([1.0] * 5, seed=3)
    parts[0].write.parquet(landing)

    def run():
        stream = read_table_stream(spark, landing, bronze.schema, max_files_per_trigger=1)
        run_to_end(upsert_sink(city_line_counts(stream), lay.table("cities"), lay.checkpoint("cities"), ["city"],
                               available_now=True, compact_every=2))

    run()
    for p in parts[1:]:
        p.write.mode("append").parquet(landing)
    run()
    got = read_upserts(spark, lay.table("cities"), ["city"])
    assert rows_of(got.collect()) == rows_of(lines_per_city(to_silver(bronze)).collect())
    assert spark.read.parquet(lay.table("cities") + "/snapshot").select("upto").distinct().count() >= 1


def test_stream_dedup_ignores_the_session_zone(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = streams.stream_dedup_events(spark, small_dir)
        got = sorted((r.event_id, r.us) for r in out.select("event_id", F.unix_micros("ingest_time").alias("us")).collect())
        rows = inputs.bronze(spark, small_dir).select("event_id", F.unix_micros("ingest_time").alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    pdf = pd.DataFrame([(r.event_id, pd.Timestamp(r.us, unit="us")) for r in rows], columns=["event_id", "ingest_time"])
    want = sorted((k, int(t.value // 1000)) for k, t in brute_force_dedup(pdf, dt.timedelta(minutes=10)))
    assert got == want


def test_rows_are_printed_in_full_by_the_tasks_that_hold_them(spark, tmp_path):
    log = str(tmp_path / "printed")

    def to_file(line: str, flush: bool) -> None:
        with open(log, "a") as file:
            print(TaskContext.get() is not None, line, file=file, flush=flush)

    rows = spark.range(5).select("id", F.repeat(F.lit("x"), 300).alias("long"), F.lit(None).cast("string").alias("none"))
    print_rows(rows.repartition(3), to_file)
    with open(log) as file:
        assert sorted(file.read().splitlines()) == [f"True {i} | {'x' * 300} | None" for i in range(5)]


def test_stream_preview_sends_no_rows_to_the_driver(spark, sf_dir, monkeypatch):
    def refuse(*_args, **_options):
        raise AssertionError("rows were sent to the driver")

    with monkeypatch.context() as patched:
        for name in ("collect", "toLocalIterator", "toPandas", "toArrow"):
            patched.setattr(type(spark.range(1)), name, refuse)
        shown = streams.sink_stream_preview(spark, sf_dir)
    assert shown.count() == inputs.placed_events(spark, sf_dir).count()
