"""URL filters with dated lists: a capture is judged by the entries that were active when it was fetched.

A list is a table of dated events, each of which lists or unlists a host or a URL prefix. Events
become validity intervals, and captures join the intervals of their host, its parent domains and
their path's prefixes that hold at the time of the fetch. The intervals are stored before the join by
value, so that the planner can split a domain that covers very many captures, such as ``com``; the
results of repeated captures are worked out once.

A capture without URL or time of fetch, or with a URL that has no host, is not blocked. Events
without value or date are ignored. Of events for one value on one day, listing wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import kept


def normalized(url: Column) -> Column:
    """Host in lower case, then the path: no scheme, user, port, query, fragment or closing slash."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*).*$"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(url, parts, 2), "/+$", ""))


def patterns(url: Column) -> Column:
    """All list values that cover a normalized URL: parent domains of its host, and prefixes of its path."""
    pieces = F.split(url, "/")
    labels = F.split(F.get(pieces, F.lit(0)), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(pieces) > 1, F.transform(F.sequence(F.lit(2), F.size(pieces)), lambda i: F.array_join(F.slice(pieces, F.lit(1), i), "/")))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def validity(events: DataFrame) -> DataFrame:
    """``events(value, listed, day)`` to intervals ``(value, since, until)``; ``until`` is null while it lasts."""
    daily = events.where("value is not null and day is not null and listed is not null").groupBy("value", "day").agg(F.max("listed").alias("listed"))
    following = F.lead("day").over(Window.partitionBy("value").orderBy("day"))
    return daily.withColumn("until", following).where("listed").select("value", F.col("day").alias("since"), "until")


def filter_urls(captures: DataFrame, events: DataFrame, *, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and ``entry``, the longest listed value that covered the URL at its fetch."""
    captures = captures.drop("blocked", "entry").withColumn("_url", normalized(F.col(url))).withColumn("_day", F.to_date(fetched))
    intervals = kept(validity(events), "intervals")
    seen = captures.where("_url <> '' and _day is not null").select("_url", "_day").distinct()
    hits = (seen.withColumn("value", F.explode(patterns(F.col("_url")))).join(intervals, "value")
            .where("_day >= since and (until is null or _day < until)")
            .groupBy("_url", "_day").agg(F.max_by("value", F.struct(F.length("value"), "value")).alias("entry")))
    return (captures.join(hits, ["_url", "_day"], "left").withColumn("blocked", F.col("entry").isNotNull())
            .select(*(c for c in captures.columns if c not in ("_url", "_day")), "blocked", "entry"))
