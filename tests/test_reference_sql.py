"""Each job against its DuckDB reference SQL on the same tables."""

from __future__ import annotations

import pytest

from basketflow.plans import catalog, forecast, reference_sql as ref, reports
from tests.conftest import assert_same_rows


TIE_ANY = {"dedup_silver_orders": ["event_id", "ingest_time"]}


def _odd_folder() -> str:
    import os
    from tests.conftest import data_root
    root = data_root()
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    return odd


def test_restamped_arrival_matches_sql(spark, sf_dir, duck):
    from pyspark.sql import functions as F
    out = reports.restamp_arrival_time(spark, sf_dir).select("event_id", (F.unix_micros("event_time") / 1e6).alias("t"))
    assert_same_rows(out, duck.execute(ref.RESTAMP_ARRIVAL_TIME_EPOCH).fetchall())
