"""The 5-minute demand series and the training samples cut from it.

Windows are epoch-aligned tumbling windows ``[start, start + width)``; a time on a boundary
belongs to the later window. Empty windows have no row unless the series is gap-filled.

Sample positions are computed without a global sort in one task: each day's windows are
numbered within the day, and the days' window counts give each day's offset. Samples are
then assembled by sending every window to the (at most ``lookback + horizon``) samples it
belongs to and grouping by sample, so every group has a fixed, small size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

WIDTH_SECONDS = 300
DAY_SECONDS = 86400


def demand_windows(silver: DataFrame, width: str = "5 minutes", keys: tuple[str, ...] = ()) -> DataFrame:
    """Valid orders per tumbling window: ``keys…, window_start, window_end, order_count``."""
    return (silver.filter(F.col("event_time").isNotNull())
            .groupBy(*keys, F.window("event_time", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "order_count"))


def demand_series(silver: DataFrame, width: str = "5 minutes", keys: tuple[str, ...] = ()) -> DataFrame:
    """The series ``keys…, time, order_count``: one row per non-empty window, time = its start."""
    return demand_windows(silver, width, keys).select(*keys, F.col("window_start").alias("time"), "order_count")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[c] for c in cols], *[left[c] for c in left.columns if c not in cols],
                         *[right[c] for c in right.columns if c not in cols])


def with_positions(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``pos``: 1 for the earliest window of each key, counting non-empty windows only."""
    day = F.floor(F.unix_seconds("time") / DAY_SECONDS)
    dated = series.withColumn("_day", day)
    in_day = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy("time"))
    per_day = dated.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (key, day): a running total over days is cheap even in a single task.
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = per_day.select(*keys, "_day", before.alias("_offset"))
    numbered = dated.withColumn("_in_day", in_day)
    joined = _null_safe_join(numbered, offsets, list(keys) + ["_day"])
    return joined.withColumn("pos", (F.col("_offset") + F.col("_in_day")).cast("long")).drop(
        "_day", "_in_day", "_offset")


def samples_from_positions(positioned: DataFrame, lookback: int = 6, horizon: int = 3,
                           keys: tuple[str, ...] = (), with_pos: bool = False) -> DataFrame:
    """Samples ``keys…, time, x, y`` from a series with consecutive positions.

    Sample ``i`` takes the values at positions ``i … i+lookback+horizon−1``; ``time`` is the
    time at position ``i`` (and ``pos`` = ``i`` with ``with_pos``). Only complete samples are kept.
    """
    span = lookback + horizon
    spread = (positioned.select(*keys, "pos", "time", "order_count",
                                F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("_k"))
              .withColumn("_s", F.col("pos") - F.col("_k")).filter(F.col("_s") >= 1))
    grouped = (spread.groupBy(*keys, "_s")
               .agg(F.sort_array(F.collect_list(F.struct(F.col("_k"), F.col("order_count").cast("double").alias("v"))))
                    .alias("_pts"), F.min_by("time", "_k").alias("time"))
               .filter(F.size("_pts") == span))
    values = F.transform("_pts", lambda p: p["v"])
    extra = [F.col("_s").alias("pos")] if with_pos else []
    return grouped.select(*keys, "time", F.slice(values, 1, lookback).alias("x"),
                          F.slice(values, lookback + 1, horizon).alias("y"), *extra)


def sequences(series: DataFrame, lookback: int = 6, horizon: int = 3, keys: tuple[str, ...] = ()) -> DataFrame:
    """Slide by one row over the non-empty windows: ``x`` = 6 counts, ``y`` = the next 3.

    Time gaps are ignored: neighbours are rows, not 5-minute steps. N rows give max(0, N − 8).
    """
    return samples_from_positions(with_positions(series, keys), lookback, horizon, keys)


def gap_filled(spark: SparkSession, series: DataFrame, width_seconds: int = WIDTH_SECONDS) -> DataFrame:
    """Every window from the first to the last non-empty one, with 0 where empty, and ``pos``.

    The grid is generated by ``spark.range`` across the cluster; only its two bounds pass
    through the driver.
    """
    bounds = series.agg(F.min(F.unix_seconds("time")).alias("lo"), F.max(F.unix_seconds("time")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return series.select("time", "order_count", F.lit(0).cast("long").alias("pos")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    n = (hi - lo) // width_seconds + 1
    grid = spark.range(0, n).select(
        (F.col("id") + 1).alias("pos"),
        F.timestamp_seconds(F.lit(lo) + F.col("id") * width_seconds).alias("time"))
    return (grid.join(series, on="time", how="left")
            .select("time", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"), "pos"))


def sequences_gap_filled(spark: SparkSession, series: DataFrame, lookback: int = 6, horizon: int = 3) -> DataFrame:
    """Samples after filling empty windows with 0, so consecutive samples are one window apart."""
    return samples_from_positions(gap_filled(spark, series), lookback, horizon)


def gap_filled_by_key(series: DataFrame, keys: tuple[str, ...], width_seconds: int = WIDTH_SECONDS) -> DataFrame:
    """Every window between each key's own first and last non-empty one, with 0 where empty.

    Each row also brings the empty windows up to its key's next row, so nothing is joined. A key's
    rows depend on the time span, not on its orders.
    """
    following = F.lead("time").over(Window.partitionBy(*keys).orderBy("time"))
    last = F.coalesce(F.unix_seconds("next") - width_seconds, F.unix_seconds("time"))
    steps = F.sequence(F.lit(0).cast("long"), F.floor((last - F.unix_seconds("time")) / width_seconds))
    return (series.withColumn("next", following).select(*keys, "time", "order_count", F.explode(steps).alias("step"))
            .select(*keys, F.timestamp_seconds(F.unix_seconds("time") + F.col("step") * width_seconds).alias("time"),
                    F.when(F.col("step") == 0, F.col("order_count")).otherwise(0).alias("order_count")))


def sequences_by_key(series: DataFrame, keys: tuple[str, ...], lookback: int = 6, horizon: int = 3) -> DataFrame:
    """Samples ``keys…, time, x, y`` of each key from its own series with empty windows filled by 0."""
    ahead = Window.partitionBy(*keys).orderBy("time").rowsBetween(0, lookback + horizon - 1)
    counts = F.collect_list(F.col("order_count").cast("double")).over(ahead)
    return (gap_filled_by_key(series, keys).withColumn("counts", counts).where(F.size("counts") == lookback + horizon)
            .select(*keys, "time", F.slice("counts", 1, lookback).alias("x"), F.slice("counts", lookback + 1, horizon).alias("y")))


def latest(series: DataFrame, k: int = 6, keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` latest points (per key), with ``pos`` 1 for the oldest of them.

    Without keys this is a distributed top-k (each partition keeps its k latest rows).
    """
    if not keys:
        top = series.orderBy(F.desc("time")).limit(k)
        return top.withColumn("pos", F.row_number().over(Window.orderBy("time")).cast("int"))
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("time")))
    top = series.withColumn("_r", newest).filter(F.col("_r") <= k)
    count = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return top.withColumn("pos", (count - F.col("_r") + 1).cast("int")).drop("_r")


def preview(series: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` earliest points, ``pos`` 1 … n by ascending time."""
    top = series.orderBy("time").limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy("time")).cast("int"))
