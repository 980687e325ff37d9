"""Validation, decoding and time rules on small made-up rows, including the odd ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from basketflow.functions.timefmt import local_wall_clock, parse_utc_instant, utc_date, utc_text
from basketflow.operators.decode import decode
from basketflow.operators.lines import order_lines
from basketflow.operators.series import demand_windows
from basketflow.operators.silver import quarantine_split, to_silver, with_flags
from basketflow.operators.reports import recent
from basketflow.schemas import BRONZE_SCHEMA, EVENT_COLUMNS

UTC = dt.timezone.utc


def line(item="sku_1", qty=2, total=300, **extra):
    d = {"item_id": item, "quantity": qty, "unit_price": 150, "line_total": total}
    d.update(extra)
    return json.dumps(d)


DEFAULT = object()


def order(event_id="e1", items=DEFAULT, item_count=None, payment="UPI", city="Pune", order_id="ord_1",
          event_time=dt.datetime(2024, 1, 1, 10, 2, 30, tzinfo=UTC)):
    items = [line(), line("sku_2", 1, 54)] if items is DEFAULT else items
    count = len(items) if item_count is None and items is not None else item_count
    return (event_id, "order_placed", event_time, order_id, "usr_1000", city, "Baner", items, count, 354,
            payment, "Web", dt.datetime(2024, 1, 1, 10, 2, 33, tzinfo=UTC))


# Made-up bronze rows, each changing one thing of a valid base order.
CASES = {
    "base": (order(), True),
    "zero_quantity": (order(items=[line(qty=0)]), True),
    "empty_payment": (order(payment=""), True),
    "empty_items": (order(items=[]), True),
    "unknown_item": (order(items=[line("nope")]), True),
    "null_city": (order(city=None), True),
    "null_order_id": (order(order_id=None), True),
    "null_time": (order(event_time=None), True),
    "negative_quantity": (order(items=[line(qty=-1), line()]), False),
    "fraction_quantity": (order(items=[line(qty=1.5)]), False),
    "string_quantity": (order(items=[line(qty="2")]), False),
    "missing_quantity": (order(items=[json.dumps({"item_id": "sku_1", "line_total": 3})]), False),
    "broken_element": (order(items=['{"item_id": "sku_1", "quantity": 2']), False),
    "missing_payment": (order(payment=None), False),
    "count_too_high": (order(item_count=3), False),
    "count_missing": (order()[:8] + (None,) + order()[9:], False),
    "items_missing": (order(items=None, item_count=2), False),
}


def test_silver_keeps_exactly_the_valid_cases(spark):
    rows = [(name,) + r[1:] for name, (r, _) in CASES.items()]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    kept = {r.event_id for r in to_silver(df).collect()}
    assert kept == {n for n, (_, ok) in CASES.items() if ok}


def test_quarantine_reasons_partition_bronze(spark):
    rows = [(name,) + r[1:] for name, (r, _) in CASES.items()]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    good, bad = quarantine_split(df)
    good_ids = {r.event_id for r in good.collect()}
    reasons = {r.event_id: r.reasons for r in bad.collect()}
    assert good_ids.isdisjoint(reasons) and good_ids | set(reasons) == set(CASES)
    assert reasons["negative_quantity"] == ["negative_quantity"]
    assert reasons["string_quantity"] == ["unknown_quantity"]
    assert reasons["broken_element"] == ["unknown_quantity"]
    assert reasons["missing_payment"] == ["missing_payment"]
    assert reasons["count_too_high"] == ["count_mismatch"]
    assert reasons["items_missing"] == ["missing_items"]
    assert all(r == sorted(set(r)) for r in reasons.values())


def test_flags_are_three_valued(spark):
    rows = [(name,) + r[1:] for name, (r, _) in CASES.items()]
    flags = {r.event_id: r for r in with_flags(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()}
    assert flags["negative_quantity"].has_negative_qty is True
    assert flags["string_quantity"].has_negative_qty is None
    assert flags["empty_items"].has_negative_qty is False
    assert flags["items_missing"].has_negative_qty is None and flags["items_missing"].check_count is None
    assert flags["empty_payment"].missing_payment_method is False


def test_lines_keep_order_and_repeats(spark):
    rows = [("x",) + order(items=[line("a"), line("a"), line("b", 1, 5)])[1:]]
    out = order_lines(to_silver(spark.createDataFrame(rows + rows, BRONZE_SCHEMA))).collect()
    assert sorted((r.line_no, r.item_id) for r in out) == [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, "b")]


def test_decode_is_permissive_and_one_row_per_message(spark):
    # Made-up raw messages: valid, unknown field, truncated, not an object, NULL, and odd times.
    msgs = [
        json.dumps({"event_id": "a", "event_time": "2024-01-01T10:00:00.123456Z", "items": [{"item_id": "x", "quantity": 1}],
                    "item_count": 1, "coupon_code": "HELLO"}),
        '{"event_id": "b", "event_time": "2024-01-01T10:00',
        "[1, 2, 3]",
        None,
        json.dumps({"event_id": "c", "event_time": "soon"}),
        json.dumps({"event_id": "d", "event_time": "2024-01-01 10:00:00"}),
        json.dumps({"event_id": "e", "event_time": "2024-01-01T10:00:00+05:30", "item_count": "3"}),
    ]
    raw = spark.createDataFrame([(i, m.encode() if m else None) for i, m in enumerate(msgs)], "msg_offset long, value binary")
    out = {r.msg_offset: r for r in decode(raw, keep=("msg_offset",)).collect()}
    assert len(out) == len(msgs)
    assert out[0].event_id == "a" and out[0].event_time == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert json.loads(out[0].items[0]) == {"item_id": "x", "quantity": 1}
    for i in (1, 2, 3):
        assert all(out[i][c] is None for c in EVENT_COLUMNS)
    assert out[4].event_id == "c" and out[4].event_time is None
    assert out[5].event_time == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert out[6].event_time is None and out[6].item_count is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_functions_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2025-11-02T05:30:00.120000Z",), ("2025-03-09 23:59:59",)], "t string")
        r = df.select(parse_utc_instant(F.col("t")).alias("ts")).select(
            F.unix_micros("ts").alias("us"), utc_date(F.col("ts")).alias("d"), utc_text(F.col("ts")).alias("txt"),
            local_wall_clock(F.col("ts"), "Asia/Kolkata").cast("string").alias("local")).collect()
        assert r[0].us == 1762061400120000 and r[0].d == dt.date(2025, 11, 2)
        assert r[0].txt == "2025-11-02 05:30:00.12" and r[0].local == "2025-11-02 11:00:00.12"
        assert r[1].txt == "2025-03-09 23:59:59" and r[1].d == dt.date(2025, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_window_and_report_edges(spark):
    def t(h, m, s):
        return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)

    rows = [("w1",) + order(event_time=t(0, 4, 59))[1:], ("w2",) + order(event_time=t(0, 5, 0))[1:],
            ("w3",) + order(event_time=None)[1:]]
    silver = to_silver(spark.createDataFrame(rows, BRONZE_SCHEMA))
    w = sorted((r.window_start.minute, r.order_count) for r in demand_windows(silver).collect())
    assert w == [(0, 1), (5, 1)]
    as_of = t(12, 0, 0)
    rows = [("r1",) + order(event_time=t(10, 0, 0))[1:], ("r2",) + order(event_time=t(9, 59, 59))[1:],
            ("r3",) + order(event_time=t(12, 30, 0))[1:]]
    kept = {r.event_id for r in recent(spark.createDataFrame(rows, BRONZE_SCHEMA), as_of, 120).collect()}
    assert kept == {"r1", "r3"}


def test_decode_reads_fields_only_with_their_json_type(spark):
    # Made-up message whose fields carry the wrong JSON types.
    msg = json.dumps({"event_id": 7, "city": {"name": "x"}, "zone": "Z", "item_count": 2.0, "order_amount": "10",
                      "items": "not a list", "payment_method": True, "event_time": 20240101})
    raw = spark.createDataFrame([(0, msg.encode())], "msg_offset long, value binary")
    r = decode(raw, keep=("msg_offset",)).first()
    assert r.zone == "Z"
    assert all(r[c] is None for c in ["event_id", "city", "item_count", "order_amount", "items", "payment_method",
                                      "event_time"])
