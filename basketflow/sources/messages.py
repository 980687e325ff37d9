"""Order topics: records with key, value, position and broker time.

A topic is read from a message broker (``kafka_options``) or, offline, from a table of
recorded messages with the same record columns (``msg_offset, topic, msg_partition, msg_key,
msg_time, value``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.schemas import MESSAGE_SCHEMA
from basketflow.sources.tables import read_table, read_table_stream

RECORD_COLUMNS = ["msg_offset", "msg_partition", "msg_key", "msg_time", "value"]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"), F.col("topic"), F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"), F.col("timestamp").alias("msg_time"), F.col("value"))


def read_topic(spark: SparkSession, source: str, topic: str,
               kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of every record of one topic (exact name), tombstones and repeats included."""
    if kafka_options:
        raw = (spark.read.format("kafka").options(**kafka_options).option("subscribe", topic)
               .option("startingOffsets", "earliest").load())
        return _from_kafka(raw).select(*RECORD_COLUMNS)
    return spark.read.parquet(source).filter(F.col("topic") == topic).select(*RECORD_COLUMNS)


def first_offset(spark: SparkSession, source: str, topic: str, path: str) -> int:
    """The position after all records that a topic held when this was first asked for ``path``.

    The answer is kept at ``path``, so a stream that starts at the latest record and is restarted
    also gets the records that arrived while it was down.
    """
    try:
        return read_table(spark, path).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    last = read_topic(spark, source, topic).agg(F.max("msg_offset")).first()[0]
    spark.createDataFrame([(0 if last is None else last + 1,)], "first_offset long").coalesce(1).write.parquet(path)
    return read_table(spark, path).first()[0]


def read_topic_stream(spark: SparkSession, source: str, topic: str, starting: str = "earliest",
                      kafka_options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None, start_path: str | None = None) -> DataFrame:
    """Subscribe to one topic as a stream of records, from the ``earliest`` or the ``latest`` on.

    With ``kafka_options`` this is the broker source, whose checkpoint keeps the start. Offline,
    ``source`` is a recorded-message table read as a file stream; each file is one batch of
    records and is read once. To start at the latest there, ``start_path`` must say where the first
    position is kept.
    """
    if kafka_options:
        raw = (spark.readStream.format("kafka").options(**kafka_options).option("subscribe", topic)
               .option("startingOffsets", starting).load())
        return _from_kafka(raw).select(*RECORD_COLUMNS)
    stream = read_table_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    stream = stream.filter(F.col("topic") == topic)
    if starting == "latest":
        if start_path is None:
            raise ValueError("a recorded topic needs start_path to start at its latest record")
        stream = stream.filter(F.col("msg_offset") >= first_offset(spark, source, topic, start_path))
    elif starting != "earliest":
        raise ValueError(f"a recorded topic starts at earliest or latest, not at {starting}")
    return stream.select(*RECORD_COLUMNS)


def read_channel_stream(spark: SparkSession, channel: str, kafka_options: dict[str, str] | None = None,
                        topic: str | None = None) -> DataFrame:
    """Subscribe to a channel of keyed messages (``key``, ``value``) from its first message on.

    Offline the channel is a folder that a stream publishes to. It is read by its own path, so Spark
    takes only the files that the publishing stream has committed.
    """
    if kafka_options:
        return (spark.readStream.format("kafka").options(**kafka_options).option("subscribe", topic)
                .option("startingOffsets", "earliest").load().select("key", "value"))
    return spark.readStream.schema("key binary, value binary").parquet(channel)
