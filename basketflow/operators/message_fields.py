"""The fields that messages really carry, whatever a schema says, with their JSON types and since when."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

TYPES = {tuple: "object", list: "array", str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null"}
COUNTS = pa.schema([("topic", pa.string()), ("path", pa.string()), ("type", pa.string()),
                    ("records", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def fields(message: bytes | None) -> set[tuple[str, str]]:
    """Path and type of all that a message holds; nothing if it isn't one whole JSON object in UTF-8.

    ``.`` leads to a nested name and ``[]`` to an array's elements.
    """
    try:
        # Objects become tuples of names and values, which keeps repeated names. Only a number's type
        # matters, so whole numbers of any length are read as their length.
        top = json.loads((message or b"").decode(), object_pairs_hook=tuple, parse_int=len, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return set()
    found, inside = set(), list(top) if type(top) is tuple else []
    while inside:
        path, value = inside.pop()
        found.add((path, TYPES[type(value)]))
        if type(value) is tuple:
            inside += [(f"{path}.{name}", x) for name, x in value]
        elif type(value) is list:
            inside += [(f"{path}[]", x) for x in value]
    # A name may hold half of a surrogate pair, which no column can store.
    return {(path.encode(errors="replace").decode(), kind) for path, kind in found}


def message_fields(messages: DataFrame) -> DataFrame:
    """``topic, path, type, records, first_time, last_time`` over ``messages(topic, value, msg_time)``.

    A message counts once for each path and type that it has; repeated messages count again. Every batch of
    messages is reduced to its different fields before anything is exchanged. Times that are NULL are
    left out of the first and last one. Objects nested deeper than Python's reader can follow count as broken.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = defaultdict(list)
            for topic, message, at in zip(*(column.to_pylist() for column in batch.columns)):
                for field in fields(message):
                    times[topic, *field].append(at)
            known = {field: [at for at in found if at is not None] for field, found in times.items()}
            yield pa.RecordBatch.from_pylist([
                {"topic": topic, "path": path, "type": kind, "records": len(times[topic, path, kind]),
                 "first": min(found, default=None), "last": max(found, default=None)}
                for (topic, path, kind), found in known.items()], schema=COUNTS)

    rows = messages.select("topic", "value", F.unix_micros("msg_time").alias("at"))
    return (rows.mapInArrow(counted, "topic string, path string, type string, records long, first long, last long")
            .groupBy("topic", "path", "type").agg(
                F.sum("records").alias("records"), F.timestamp_micros(F.min("first")).alias("first_time"),
                F.timestamp_micros(F.max("last")).alias("last_time")))
