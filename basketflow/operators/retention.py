"""Weekly cohorts of users and how many of each order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketflow.functions.timefmt import utc_date


def weekly_retention(silver: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, users, cohort_users, share``.

    A user belongs to the week of their first order. Weeks start on Monday 00:00 UTC. Orders are reduced
    to each user's different weeks before the exchange, so a user with many orders costs no more
    than the weeks that they ordered in.
    """
    orders = silver.where("user_id is not null and event_time is not null")
    week = F.trunc(utc_date(F.col("event_time")), "week")
    active = orders.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    cohort = F.array_min("weeks")
    later = active.select(cohort.alias("cohort_week"), F.explode(F.transform(
        "weeks", lambda w: (F.datediff(w, cohort) / 7).cast("int"))).alias("weeks_later"))
    users = later.groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("users"))
    # Everyone of a cohort ordered in its first week.
    everyone = F.first("users").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return users.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))
