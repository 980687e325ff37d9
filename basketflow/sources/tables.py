"""Batch and streaming reads of stored tables.

``fmt`` selects the table format. Parquet is the default and is what is tested here; a Delta
table works the same way once the Delta package is on the classpath.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketflow.session import table_path


#: Files in one micro-batch of a table read as a stream.
BATCH_FILES = 1_000


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Committed rows of a table, with its stored schema."""
    return spark.read.format(fmt).load(path)


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A named table from a folder of Parquet tables."""
    return read_table(spark, table_path(source_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for either a table folder or a single file.

    The stream source takes its partition base from a plain path, which fails for one file;
    a one-alternative glob on the last component matches the same file or folder.
    """
    head, tail = posixpath.split(path.rstrip("/"))
    if any(ch in tail for ch in "{}[]*?"):
        return path
    return f"{head}/{{{tail}}}"


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: its existing rows, then each later append, once each.

    File sources need the schema given explicitly; when ``schema`` is omitted it is taken from
    the table as it is now. A micro-batch takes ``max_files_per_trigger`` files, ``BATCH_FILES``
    unless given, so a backlog is worked off in steps.
    """
    if fmt != "parquet":
        return spark.readStream.format(fmt).load(path)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger or BATCH_FILES))
    return reader.parquet(stream_path(path))
