"""Tables that are replaced as a whole, compaction, and reports kept up from run to run."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from basketflow.operators import history, road
from basketflow.plans import inputs, kept, reports
from basketflow.schemas import BRONZE_SCHEMA
from basketflow.sources.compact import compact_by_day
from basketflow.sources.versions import current_path, read_current, replace_table
from tests.conftest import rows_of

UTC = dt.timezone.utc
START = dt.datetime(2025, 9, 1, tzinfo=UTC)


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure"))).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(broken, path)
    assert read_current(spark, path).count() == 3
    assert replace_table(read_current(spark, path).where("id > 0"), path).count() == 2


def test_a_plain_table_reads_as_its_only_version(spark, tmp_path):
    path = str(tmp_path / "plain")
    spark.range(4).write.parquet(path)
    assert current_path(spark, path) == path and read_current(spark, path).count() == 4


def test_compaction_makes_few_files_a_day(spark, tmp_path):
    times = [START + dt.timedelta(hours=7 * i) for i in range(40)]
    rows = spark.createDataFrame([(i % 9, t) for i, t in enumerate(times)] * 2, "a long, ingest_time timestamp").repartition(60)
    rows.write.parquet(str(tmp_path / "bronze"))
    path = str(tmp_path / "compacted")
    once = compact_by_day(spark.read.parquet(str(tmp_path / "bronze")), path)
    days = {t.date() for t in times}
    assert once.select(F.input_file_name()).distinct().count() == len(days)
    twice = compact_by_day(once, path)
    assert rows_of(twice.collect()) == rows_of([(i % 9, t, t.date()) for i, t in enumerate(times)] * 2)
    plan = twice.where(F.col("ingest_date") == F.lit(START.date()))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def _order(i: int, placed: dt.datetime, arrived: dt.datetime, city: str | None = "X", order_id: str | None = "o", units: int = 1) -> dict:
    """A made-up bronze order with one line."""
    return {"event_id": f"e{i}", "event_time": placed, "ingest_time": arrived, "city": city, "order_id": order_id, "item_count": 1,
            "payment_method": "CARD", "items": [f'{{"item_id":"a","quantity":{units}}}']}


def _bronze(spark, path, orders, mode="overwrite"):
    rows = [[o.get(name) for name in BRONZE_SCHEMA.fieldNames()] for o in orders]
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.mode(mode).parquet(f"{path}/bronze_orders.parquet")


def test_gold_tables_follow_bronze_and_share_one_silver(spark, tmp_path):
    folder, root = str(tmp_path), str(tmp_path / "kept")
    spark.createDataFrame([("a", "fruit")], "item_id string, category string").write.parquet(f"{folder}/item_catalog.parquet")
    _bronze(spark, folder, [_order(1, START, START), _order(2, START, START, units=-1)])
    first = kept.gold_refresh_from_silver(spark, folder, root).collect()
    assert sorted((r.gold, r.value) for r in first) == [("category", 1), ("city", 1), ("demand", 1)]
    _bronze(spark, folder, [_order(3, START, START, city=None)], "append")
    second = kept.gold_refresh_from_silver(spark, folder, root).collect()
    assert sorted((r.gold, r.value) for r in second) == [("category", 2), ("city", 1), ("city", 1), ("demand", 2)]
    plain = [reports.order_lines(spark, folder), reports.register_sql_tables(spark, folder), reports.recent_orders(spark, folder)]
    wanted = [rows_of(df.collect()) for df in plain]
    spark.conf.set(inputs.SILVER_TABLE_CONF, f"{root}/orders_silver")
    try:
        found = [reports.order_lines(spark, folder), reports.register_sql_tables(spark, folder), reports.recent_orders(spark, folder)]
        assert [rows_of(df.collect()) for df in found] == wanted
    finally:
        spark.conf.unset(inputs.SILVER_TABLE_CONF)


def test_report_history_in_any_steps(spark, tmp_path):
    rng = random.Random(5)
    orders = []
    for i in range(60):
        placed = START + dt.timedelta(seconds=rng.randint(0, 20_000), microseconds=rng.choice([0, 1]))
        late = rng.choice([0, 1, 60, 7_000, 9_000])
        orders.append(_order(i, placed, placed + dt.timedelta(seconds=late), rng.choice(["X", "y", None]), rng.choice(["o", None])))
    orders.append(_order(99, START + dt.timedelta(days=2), START + dt.timedelta(hours=1), "future"))
    runs, step = {}, dt.timedelta(minutes=5)
    arrivals = [o["ingest_time"] for o in orders]
    run = START + -(-(min(arrivals) - START) // step) * step
    while run < max(arrivals) + step:
        for o in orders:
            if o["ingest_time"] <= run and o["event_time"] >= run - dt.timedelta(hours=2):
                runs[run, o["city"]] = runs.get((run, o["city"]), 0) + (o["order_id"] is not None)
        last, run = run, run + step
    root = str(tmp_path / "history")
    for hours in (1, 3, 3, 2, 4):
        # Orders arrive between the runs; the third and fourth call have nothing to do.
        now = START + dt.timedelta(hours=hours)
        _bronze(spark, str(tmp_path), [o for o in orders if o["ingest_time"] <= now])
        history.advance_report(inputs.bronze(spark, str(tmp_path)), root, now)
    _bronze(spark, str(tmp_path), orders)
    history.advance_report(inputs.bronze(spark, str(tmp_path)), root, last)
    assert rows_of(history.read_report_history(spark, root).collect()) == rows_of([(*k, n) for k, n in runs.items()])


def test_report_history_of_an_empty_table(spark, tmp_path):
    _bronze(spark, str(tmp_path), [])
    assert kept.city_report_history(spark, str(tmp_path)).count() == 0


def test_peak_on_road_equals_a_count_at_every_instant(spark):
    rng = random.Random(11)
    # Whole minutes, so that trips often start and end together and on a window's border.
    trips = [(rng.choice(["X", None]), a, a + rng.randint(1, 25)) for a in (rng.randint(0, 90) for _ in range(70))]
    rows = [(c, START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=b)) for c, a, b in trips]
    found = road.peak_on_road(spark.createDataFrame(rows, "city string, start timestamp, end timestamp")).collect()
    wanted = []
    for city in ("X", None):
        own = [(a, b) for c, a, b in trips if c == city]
        for w in range(0, 120, 5):
            started, ended = sum(w <= a < w + 5 for a, _ in own), sum(w <= b < w + 5 for _, b in own)
            if started or ended:
                peak = max(sum(a <= t < b for a, b in own) for t in range(w, w + 5))
                wanted.append((city, START + dt.timedelta(minutes=w), started, ended, peak))
    assert rows_of(found) == rows_of(wanted)
