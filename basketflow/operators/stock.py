"""Demand ahead: features for learning it by city, and expected units of items for stocking the stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from basketflow.functions.timefmt import local_wall_clock, utc_date
from basketflow.operators.lines import order_lines
from basketflow.operators.reports import BUSINESS_TZ
from basketflow.operators.series import DAY_SECONDS, WIDTH_SECONDS, demand_series, gap_filled_by_key

DAY_WINDOWS = DAY_SECONDS // WIDTH_SECONDS


def demand_features(silver: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Each city's 5-minute demand with its recent past, calendar columns and the demand to predict.

    A city's series has no gaps, so a window some time ago is that many rows back. Its rows depend on the
    time span, not on its orders. Values that need a window outside the series are NULL.
    """
    by_time = Window.partitionBy("city").orderBy("time")

    def total(first: int, last: int) -> Column:
        rows = by_time.rowsBetween(first, last)
        return F.when(F.count("*").over(rows) == last - first + 1, F.sum("order_count").over(rows))

    local = local_wall_clock(F.col("time"), tz)
    return gap_filled_by_key(demand_series(silver, keys=("city",)), ("city",)).select(
        "city", "time", F.col("order_count").alias("orders"), total(-5, 0).alias("last_30_min"),
        F.lag("order_count", DAY_WINDOWS).over(by_time).alias("day_before"),
        F.lag("order_count", 7 * DAY_WINDOWS).over(by_time).alias("week_before"),
        F.hour(local).alias("local_hour"), (F.weekday(local) + 1).alias("local_weekday"), total(1, 3).alias("next_15_min"))


def item_demand_forecast(silver: DataFrame, weeks: int = 4) -> DataFrame:
    """``city, item_id, day, expected_units`` for the seven days after the last one with orders.

    A day's expected units are the mean of its weekday over the last ``weeks`` weeks. Re-sent rows, which
    differ in their ingest time only, count once. An item's seven weekdays are added up in one row, so
    a city or an item with many orders is reduced before the exchange.
    """
    orders = silver.where("event_time is not null").withColumn("date", utc_date(F.col("event_time")))
    last = orders.agg(F.max("date")).first()[0]
    if last is None:
        return silver.sparkSession.createDataFrame([], "city string, item_id string, day date, expected_units double")
    days = 7 * weeks
    recent = orders.where(F.col("date") > F.date_sub(F.lit(last), days))
    once = recent.dropDuplicates([c for c in recent.columns if c not in ("ingest_time", "items_parsed")])
    lines = order_lines(once, keep=("city", "date")).where("item_id is not null")
    # 0 is the weekday of the first day ahead.
    ahead = F.pmod(F.datediff("date", F.lit(last)) - 1, F.lit(7))
    units = lines.groupBy("city", "item_id").agg(F.array(*[
        F.coalesce(F.sum(F.when(ahead == k, F.col("quantity"))), F.lit(0)) for k in range(7)]).alias("units"))
    return (units.select("city", "item_id", F.posexplode("units").alias("k", "n"))
            .select("city", "item_id", F.date_add(F.lit(last), F.col("k") + 1).alias("day"), (F.col("n") / weeks).alias("expected_units")))
