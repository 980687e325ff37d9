"""The item catalog as delivered: one JSON array per file, or one JSON object per line.

Snapshot files arrive as rows ``(file_name, content, published_at)``. Both layouts are read
with Spark's JSON functions; positions are 1-based in the file's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketflow.functions.jsontext import STRICT, json_object
from basketflow.schemas import CATALOG_SCHEMA

ARRAY_LAYOUT = "catalog_snapshot.json"
LINES_LAYOUT = "catalog_snapshot.jsonl"

_ITEM_FIELDS = [f.name for f in CATALOG_SCHEMA.fields]


def _item(text: Column) -> Column:
    return F.from_json(F.coalesce(json_object(text), F.lit("{}")), CATALOG_SCHEMA, STRICT)


def catalog_rows(files: DataFrame) -> DataFrame:
    """One row per catalog object in each file: ``file_name, pos, item_id, category, price``.

    A file whose name ends in ``.jsonl`` is split into lines; empty lines are skipped (``pos`` stays the line number), and a line
    that does not parse gives a row of NULLs. Any other file is one JSON array; an element that is
    not an object gives a row of NULLs and the others stay.
    ``price`` is NULL unless it is a JSON integer.
    """
    is_lines = F.col("file_name").endswith(".jsonl")
    array_rows = (files.filter(~is_lines)
                  .select("file_name", F.posexplode(F.from_json("content", "array<string>", STRICT)))
                  .select("file_name", (F.col("pos") + 1).alias("pos"), _item(F.col("col")).alias("o"))
                  .select("file_name", "pos", "o.*"))
    # Lines layout: split on line breaks, keep non-empty lines, number them in file order.
    lines = (files.filter(is_lines)
             .select("file_name", F.posexplode(F.split(F.col("content"), r"\r?\n")).alias("line_no", "line"))
             .filter(F.length(F.trim(F.col("line"))) > 0))
    lines = lines.withColumn("pos", (F.col("line_no") + 1).cast("int"))
    line_rows = lines.select("file_name", "pos", _item(F.col("line")).alias("o")).select(
        "file_name", "pos", *[F.col("o." + c).alias(c) for c in _ITEM_FIELDS])
    return array_rows.select("file_name", F.col("pos").cast("int"), *_ITEM_FIELDS).unionByName(line_rows)


def read_catalog(files: DataFrame, file_name: str = ARRAY_LAYOUT) -> DataFrame:
    """The catalog objects of one snapshot file: ``item_id, category, price``."""
    return catalog_rows(files.filter(F.col("file_name") == file_name)).select(*_ITEM_FIELDS)
