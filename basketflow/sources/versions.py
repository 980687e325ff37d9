"""Tables that are replaced as a whole: a new version is written beside the old one, then takes its place.

A table's folder holds ``versions``, with the files of each version, and ``published``, with one row
for each version that was finished. Readers take the version published last. That row is written in
one file, which appears at once, so a run that fails half-way leaves the earlier version in place, and
a job that is still reading it isn't disturbed. One writer at a time may replace a table. Files of
earlier versions stay until a retention job removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.sources.sinks import write_table
from basketflow.sources.tables import read_table

PUBLISHED_SCHEMA = "number long, version string"


def _published(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        rows = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.agg(F.max(F.struct("number", "version"))).first()[0]


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table's new version, switch to it and read it back. ``df`` may come from the old version."""
    spark = df.sparkSession
    last = _published(spark, path)
    version = uuid.uuid4().hex
    write_table(df, f"{path}/versions/{version}", fmt, partition_by=partition_by)
    row = spark.createDataFrame([((last[0] if last else 0) + 1, version)], PUBLISHED_SCHEMA)
    write_table(row.coalesce(1), f"{path}/published", mode="append")
    return read_current(spark, path, fmt)


def current_path(spark: SparkSession, path: str) -> str:
    """The folder of the version published last; ``path`` itself if the table has no versions."""
    last = _published(spark, path)
    return f"{path}/versions/{last[1]}" if last else path


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rows of the version published last, also of a plain table without versions."""
    return read_table(spark, current_path(spark, path), fmt)
