"""Jobs without reference SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import json
import math

from basketflow.plans import inputs, reference_sql as ref, reports
from tests.conftest import rows_of


def _valid_python(row) -> bool:
    """The validity rule written out in Python over one bronze row."""
    if row.payment_method is None or row.items is None or row.item_count != len(row.items):
        return False
    for text in row.items:
        try:
            obj = json.loads(text)
        except ValueError:
            return False
        q = obj.get("quantity") if isinstance(obj, dict) else None
        if isinstance(q, bool) or not isinstance(q, int) or q < 0 or q >= 2 ** 31:
            return False
    return True


def test_assemble_orders_matches_python(spark, sf_dir):
    prices = {r.item_id: r.price for r in inputs.catalog(spark, sf_dir).collect()}
    want = []
    for row in inputs.bronze(spark, sf_dir).collect():
        if not _valid_python(row):
            continue
        lines = []
        for text in row.items:
            obj = json.loads(text)
            price = prices.get(obj.get("item_id"))
            q = obj["quantity"]
            lines.append((obj.get("item_id"), q, price, None if price is None else price * q))
        want.append((row.event_id, row.order_id, tuple(lines), len(lines),
                     sum(1 for x in lines if x[2] is None), sum(x[3] for x in lines if x[3] is not None)))
    from basketflow.operators.assemble import assemble_orders
    got = assemble_orders(inputs.silver(spark, sf_dir), inputs.catalog(spark, sf_dir)).collect()
    assert rows_of(got) == rows_of(want)


def test_dedup_events_keeps_earliest_copy(spark, sf_dir):
    earliest = {}
    for r in inputs.bronze(spark, sf_dir).select("event_id", "ingest_time").collect():
        if r.event_id is not None and (r.event_id not in earliest or r.ingest_time < earliest[r.event_id]):
            earliest[r.event_id] = r.ingest_time
    got = {r.event_id: r.ingest_time for r in reports.dedup_events(spark, sf_dir).collect()}
    assert got == earliest


def test_approximate_distinct_users_within_five_percent(spark, sf_dir, duck):
    exact = {r[0]: (r[1], r[2]) for r in duck.execute(ref.APPROX_DISTINCT_USERS_PER_CITY).fetchall()}
    got = {r.city: (r.orders, r.users) for r in reports.approx_distinct_users_per_city(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for city, (orders, users) in got.items():
        assert orders == exact[city][0]
        assert abs(users - exact[city][1]) <= 0.05 * exact[city][1]


def test_approximate_quantiles_are_group_values_near_their_rank(spark, sf_dir):
    amounts = {}
    for r in inputs.silver(spark, sf_dir).select("city", "order_amount").collect():
        if r.order_amount is not None:
            amounts.setdefault(r.city, []).append(r.order_amount)
    for r in reports.approx_order_amount_quantiles(spark, sf_dir).collect():
        values = sorted(amounts[r.city])
        n = len(values)
        assert r.orders == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_parsed_items_and_sql_projection_match_python(spark, sf_dir):
    parsed = {}
    for r in reports.parse_order_items(spark, sf_dir).collect():
        parsed.setdefault(r.event_id, []).append(r.items_parsed)
    for row in inputs.bronze(spark, sf_dir).limit(2000).collect():
        if row.items is None:
            assert None in parsed[row.event_id]
            continue
        want = []
        for text in row.items:
            obj = json.loads(text)
            q, t = obj.get("quantity"), obj.get("line_total")
            want.append((obj.get("item_id"), q if isinstance(q, int) and not isinstance(q, bool) else None,
                         float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else None))
        assert any([tuple(p) for p in got] == want for got in parsed[row.event_id] if got is not None)
    text = reports.silver_sql_projection(spark, sf_dir).select("event_id", "event_time_text").limit(500).collect()
    times = {r.event_id: r.event_time for r in inputs.bronze(spark, sf_dir).collect()}
    for r in text:
        t = times[r.event_id]
        if t is None:
            assert r.event_time_text is None
            continue
        frac = f"{t.microsecond:06d}".rstrip("0")
        assert r.event_time_text == t.strftime("%Y-%m-%d %H:%M:%S") + (f".{frac}" if frac else "")
