"""JSON encoding of rows as keyed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Timestamps in messages: UTC, microseconds, trailing 'Z'.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC",
                "ignoreNullFields": "true"}


def row_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row as one JSON object; NULL fields are omitted."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def encode(df: DataFrame, key: str = "order_id", columns: list[str] | None = None) -> DataFrame:
    """``key`` (text, NULL when the key column is NULL) and ``value``: the row as JSON."""
    return df.select(F.col(key).cast("string").alias("key"), row_json(df, columns).alias("value"))
