"""Sinks: table writes, streaming appends, delimited report export, stream preview, channels."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Hive's text form of NULL, used in exported reports.
HIVE_NULL = "\\N"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Batch write. ``overwrite`` replaces the table; ``append`` adds the rows again on a rerun."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: str | None = "2 seconds", available_now: bool = False,
                 query_name: str | None = None) -> StreamingQuery:
    """Append every micro-batch to a table, exactly once across restarts of the checkpoint.

    ``available_now`` processes what is there and stops (bounded runs); otherwise the query
    fires every ``trigger``.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_chain(*queries: StreamingQuery) -> None:
    """Let chained streams work off what is there, each after the one that feeds it, then stop them all.

    If one fails, the others stop too, and its error is raised.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def supervise(*queries: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Wait while all streams run. When one ends, stop the others; if it failed, raise its error."""
    try:
        while all(query.isActive for query in queries):
            time.sleep(poll_seconds)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def print_rows(df: DataFrame, show: Callable[..., None] = print) -> None:
    """Print every row in full, one line each, by the tasks that hold the rows.

    The lines appear in the executors' logs (locally on the console), so no row passes through the
    driver, however large ``df`` is.
    """
    def show_part(rows) -> None:
        for row in rows:
            show(" | ".join(map(str, row)), flush=True)

    df.foreachPartition(show_part)


# Comma-separated text as the SQL layer writes it: no header, NULL as \\N, values untrimmed.
DELIMITED_OPTIONS = {"header": "false", "nullValue": HIVE_NULL, "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}


def export_report(df: DataFrame, root: str, folder: str) -> str:
    """Overwrite ``root/folder`` with headerless comma-separated text; NULL is written as ``\\N``."""
    path = f"{root.rstrip('/')}/{folder}"
    df.write.mode("overwrite").options(**DELIMITED_OPTIONS).csv(path)
    return path


def read_report(spark, path: str, schema: str) -> DataFrame:
    """Read an exported report back with the same text options."""
    return spark.read.options(**DELIMITED_OPTIONS).schema(schema).csv(path)


def write_events(df: DataFrame, checkpoint: str, channel: str | None = None,
                 kafka_options: dict[str, str] | None = None, topic: str | None = None,
                 available_now: bool = False, trigger: str = "2 seconds") -> StreamingQuery:
    """Publish keyed messages (``key``, ``value``) to a downstream channel, exactly once.

    With ``kafka_options`` the channel is a broker topic; offline it is a Parquet folder of
    records that a later stream can subscribe to.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    if kafka_options:
        return writer.format("kafka").options(**kafka_options).option("topic", topic).start()
    return writer.format("parquet").start(channel)
