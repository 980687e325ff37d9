"""The fulfilment chain and streaming deduplication: starts, restarts, failures and what is forgotten."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from basketflow.plans import inputs, streams
from basketflow.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from basketflow.sources.sinks import run_chain, run_to_end, supervise
from basketflow.sources.tables import read_table, read_table_stream
from basketflow.streaming import ingest, stateful
from basketflow.streaming.ingest import Layout
from tests.conftest import rows_of

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def _publish(spark, path, offsets):
    """Made-up placed orders; the message at offset 3 is broken."""
    rows = [(i, "orders.placed", 0, None, START, bytearray(json.dumps(
        {"event_id": f"e{i}", "order_id": f"o{i}", "event_time": "2025-09-01T10:00:00.000001Z", "items": [{"a": i}]}).encode()[:9 if i == 3 else None]))
        for i in offsets]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _delivered(spark, lay):
    return read_table(spark, lay.table("delivered"))


def test_chain_goes_on_after_a_restart(spark, tmp_path):
    source, lay = str(tmp_path / "messages"), Layout(str(tmp_path / "chain"))
    _publish(spark, source, range(5))
    run_chain(*ingest.fulfilment_chain(spark, source, lay))
    _publish(spark, source, range(5, 8))
    run_chain(*ingest.fulfilment_chain(spark, source, lay))
    rows = _delivered(spark, lay).orderBy("order_id").collect()
    assert [r.order_id for r in rows] == [None, "o0", "o1", "o2", "o4", "o5", "o6", "o7"]
    assert rows[1].items == ['{"a":0}'] and rows[1].event_time.microsecond == 1
    assert all(600 <= (r.delivered_time - r.order_processed_time).total_seconds() < 900 for r in rows[1:])
    assert read_table(spark, lay.table("processed")).count() == 8


def test_latest_start_also_gets_what_arrives_while_it_is_down(spark, tmp_path):
    source, lay = str(tmp_path / "messages"), Layout(str(tmp_path / "chain"))
    _publish(spark, source, range(3))
    run_chain(*ingest.fulfilment_chain(spark, source, lay, "latest"))
    _publish(spark, source, range(4, 6))
    run_chain(*ingest.fulfilment_chain(spark, source, lay, "latest"))
    assert sorted(r.order_id for r in _delivered(spark, lay).collect()) == ["o4", "o5"]


@pytest.mark.parametrize("wait", [run_chain, supervise])
def test_all_streams_stop_when_one_fails(spark, tmp_path, wait):
    source, lay = str(tmp_path / "messages"), Layout(str(tmp_path / "chain"))
    _publish(spark, source, range(2))
    chain = ingest.fulfilment_chain(spark, source, lay)

    def fail(batch, batch_id):
        raise ValueError("made-up failure")

    broken = (read_table_stream(spark, source, MESSAGE_SCHEMA).writeStream.foreachBatch(fail)
              .option("checkpointLocation", lay.checkpoint("broken")).start())
    with pytest.raises(Exception, match="made-up failure"):
        wait(*chain, broken)
    assert not any(query.isActive for query in [*chain, broken])


def _dedup(spark, tmp_path, batches, **options):
    """The minutes kept of each made-up event id; every batch of (id, minute) arrives as one file."""
    source, table = str(tmp_path / "bronze"), str(tmp_path / "dedup")
    for batch in batches:
        rows = [[{"event_id": e, "ingest_time": START + dt.timedelta(minutes=m)}.get(n) for n in BRONZE_SCHEMA.fieldNames()] for e, m in batch]
        spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_to_end(stateful.dedup_sink(read_table_stream(spark, source, BRONZE_SCHEMA), table, str(tmp_path / "checkpoint"),
                                       available_now=True, **options))
    kept = spark.read.schema(BRONZE_SCHEMA).parquet(table).select("event_id", F.unix_seconds("ingest_time")).collect()
    return sorted((e, (s - int(START.timestamp())) // 60) for e, s in kept)


def test_deduplication_forgets_old_ids_and_keeps_late_rows(spark, tmp_path):
    batches = [[("a", 0), ("a", 10), ("a", 11), (None, 1)], [("b", 25), ("a", 12)], [("c", 60), ("c", 60)], [("d", 1), ("a", 12), ("c", 55)]]
    # The last batch comes 48 minutes late: its copy of a, forgotten by then, stays, and c is still known.
    assert _dedup(spark, tmp_path, batches, lateness_seconds=600) == [("a", 0), ("a", 11), ("a", 12), ("b", 25), ("c", 60), ("d", 1)]
    known = {folder: {r.event_id for r in spark.read.parquet(str(tmp_path / "dedup_seen" / folder)).collect()} for folder in "01"}
    assert known == {"0": {"c"}, "1": {"c"}}


def test_deduplication_and_restart_of_empty_tables(spark, tmp_path):
    assert _dedup(spark, tmp_path, [[]]) == []
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(inputs.messages_path(str(tmp_path)))
    assert rows_of(streams.stream_restart_resume(spark, str(tmp_path)).collect()) == []
