"""Broken JSON, the SQL tables and repricing, with results written by hand."""

import pytest
from pyspark.sql import functions as F

from basketflow.functions.jsontext import json_object
from basketflow.operators.assemble import assemble_orders
from basketflow.operators.decode import decode
from basketflow.operators.silver import parsed_items, to_silver
from basketflow.plans import reports, sql_tables
from basketflow.schemas import BRONZE_SCHEMA
from basketflow.sources.catalog import catalog_rows

# Made-up texts that a lenient reader would take for objects.
BROKEN = ['{"a":1} x', '{"a":1}]', '{"a":1}}', "{'a':1}", '{"a":[1,2', '{"a":NaN}', "[1]", "5", '"{}"', "", '{"a":1},{"b":2}', '{"a":1}],[0', '{"a":1},0]',
          '{"a":1},"b"]', '{"a":1},0] }', '{"a":1},"v":[2],0]}', '{"a":[1]},"v":{"b":[2]}', None]


def test_only_whole_objects_count(spark):
    good = ['{"a":1}', ' {"a":{"b":"]"}} ', "{}"]
    rows = spark.createDataFrame([(t,) for t in good + BROKEN], "t string")
    assert [r[0] for r in rows.select(json_object(F.col("t"))).collect()] == good + [None] * len(BROKEN)


def test_cut_off_message_and_broken_item(spark):
    cut = '{"event_id":"e1","city":"Varanel","items":[{"item_id":"sku_1"'
    row = decode(spark.createDataFrame([(bytearray(cut.encode()),)], "value binary")).first()
    assert all(value is None for value in row)
    items = spark.createDataFrame([(['{"item_id":"a","quantity":1,"line_total":"NaN"}', "{'item_id':'a'}", ""],)], "items array<string>")
    found = items.select(parsed_items("items")).first()[0]
    assert [tuple(x) for x in found] == [("a", 1, None), (None, None, None), (None, None, None)]


def test_catalog_array_keeps_its_good_elements(spark):
    content = '[{"item_id":"a","price":3}, 5, {"item_id":"b","category":"c","price":"4"}]'
    found = catalog_rows(spark.createDataFrame([("x.json", content)], "file_name string, content string")).orderBy("pos").collect()
    assert [(r.pos, r.item_id, r.category, r.price) for r in found] == [(1, "a", None, 3), (2, None, None, None), (3, "b", "c", None)]


def _silver(spark, *orders):
    names = BRONZE_SCHEMA.fieldNames()
    rows = [[{"event_id": e, "payment_method": "CARD", "items": items, "item_count": len(items)}.get(n) for n in names] for e, items in orders]
    return to_silver(spark.createDataFrame(rows, BRONZE_SCHEMA))


def test_repricing_with_a_repeated_dimension_item(spark):
    item = '{"item_id":"%s","quantity":2,"line_total":1}'
    prices = spark.createDataFrame([("a", 5), ("a", 7), (None, 1)], "item_id string, price int")
    found = assemble_orders(_silver(spark, ("e1", [item % "a", item % "z"]), ("e2", [])), prices).orderBy("event_id").collect()
    assert [(r.event_id, r.item_count, r.unknown_lines, r.order_amount) for r in found] == [("e1", 2, 1, 14), ("e2", 0, 0, 0)]


def test_sql_jobs_leave_other_tables_alone(spark, small_dir):
    spark.sql("CREATE TABLE IF NOT EXISTS default.items AS SELECT 1 AS mine")
    reports.register_sql_tables(spark, small_dir).collect()
    reports.sql_lines_per_category(spark, small_dir).collect()
    assert spark.table("default.items").columns == ["mine"]
    spark.sql("DROP TABLE default.items")
    name = f"{sql_tables.SCHEMA}.items"
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} AS SELECT 1 AS mine")
    with pytest.raises(ValueError, match="managed"):
        reports.register_sql_tables(spark, small_dir)
    spark.sql(f"DROP TABLE {name}")
