"""Few files for each day of a table that grows by small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketflow.functions.timefmt import utc_date
from basketflow.sources.versions import replace_table

DAY = "ingest_date"


def compact_by_day(rows: DataFrame, path: str, time: str = "ingest_time", day: str = DAY) -> DataFrame:
    """Replace the table at ``path`` with ``rows``, stored by the UTC day of ``time`` in few files; read it back.

    Rows keep their values and number. Spark joins a day's rows in files of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a large day has several and a small one has
    one, however many files there were. Days are folders, so a filter on ``day`` opens only that day's.
    """
    dated = rows.withColumn(day, utc_date(F.col(time)))
    # Whole days first, then parts of the days that are too large for one task.
    return replace_table(dated.hint("rebalance", day), path, partition_by=[day])
