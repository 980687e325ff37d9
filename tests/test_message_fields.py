"""Fields and types of messages. All messages here are made up for the test."""

import datetime as dt

import pytest

from basketflow.operators.message_fields import fields, message_fields


@pytest.mark.parametrize("message, found", [
    (b'{"a": 1, "A": 1.0, "b": 1e3, "c": -0}', {("a", "integer"), ("A", "number"), ("b", "number"), ("c", "integer")}),
    (b' {"a": [], "b": {}} \n', {("a", "array"), ("b", "object")}),
    (b'{"a": [1, "x", null, {"b": [true]}]}', {("a", "array"), ("a[]", "integer"), ("a[]", "string"), ("a[]", "null"), ("a[]", "object"),
                                               ("a[].b", "array"), ("a[].b[]", "boolean")}),
    (b'{"a": 1, "a": "x", "": {"b": null}}', {("a", "integer"), ("a", "string"), ("", "object"), (".b", "null")}),
    (b'{"n": ' + b"9" * 5000 + b"}", {("n", "integer")}),
    (b'{"\\ud800": 1}', {("?", "integer")}),
    ('{"größe": 1}'.encode(), {("größe", "integer")}),
    ('{"größe": 1}'.encode("latin-1"), set()),
    (b'{"a": 1} x', set()), (b'{"a": 1},{"a": 1}', set()), (b'{"a": NaN}', set()), (b"{'a': 1}", set()), (b'{"a": 1', set()),
    (b'[{"a": 1}]', set()), (b"5", set()), (b"{}", set()), (b"", set()), (None, set()), (b'{"a":' * 200_000, set()),
])
def test_fields_of_one_message(message, found):
    assert fields(message) == found


def test_counts_and_times(spark):
    day = [dt.datetime(2025, 9, d) for d in range(1, 5)]
    rows = [("x", b'{"a": [1, 2]}', day[2]), ("x", b'{"a": [1, 2]}', day[0]), ("x", b'{"a": null}', day[3]), ("x", b"{", day[1]),
            ("y", b'{"a": [1]}', None), ("y", None, day[1])]
    table = spark.createDataFrame([(t, None if v is None else bytearray(v), at) for t, v, at in rows], "topic string, value binary, msg_time timestamp")
    assert sorted(map(tuple, message_fields(table.repartition(3)).collect())) == [
        ("x", "a", "array", 2, day[0], day[2]), ("x", "a", "null", 1, day[3], day[3]), ("x", "a[]", "integer", 2, day[0], day[2]),
        ("y", "a", "array", 1, None, None), ("y", "a[]", "integer", 1, None, None)]
    assert message_fields(table.limit(0)).collect() == []
