"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketflow.session import run_folder


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later jobs start from the files, so losing an executor repeats no earlier step.
    """
    path = run_folder(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
