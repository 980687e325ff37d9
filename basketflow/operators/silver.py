"""Validation of bronze orders: parsed lines, the three validity flags and the silver filter.

A bronze row is valid when its payment method is present, its items are present, the claimed
``item_count`` equals the number of items, and every item parses as a JSON object whose
quantity is a JSON integer >= 0. The rules are three-valued as in SQL: a NULL check drops the row.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, functions as F

from basketflow.functions.jsontext import STRICT, json_object
from basketflow.schemas import BRONZE_COLUMNS, LINE_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_items(items: Column | str = "items") -> Column:
    """Each items element parsed into ``(item_id, quantity, line_total)``, in order.

    ``quantity`` is NULL unless a JSON integer, ``line_total`` NULL unless a JSON number; an
    element that does not parse gives a struct of NULLs; NULL items give NULL.
    """
    return F.transform(_col(items), lambda x: F.from_json(F.coalesce(json_object(x), F.lit("{}")), LINE_SCHEMA, STRICT))


def parse_items(df: DataFrame) -> DataFrame:
    """Add ``items_parsed``."""
    return df.withColumn("items_parsed", parsed_items(F.col("items")))


def check_count(items: Column | str = "items") -> Column:
    """Number of items elements; NULL when items is NULL."""
    items = _col(items)
    return F.when(items.isNotNull(), F.size(items)).cast("int")


def has_negative_qty(parsed: Column | str = "items_parsed") -> Column:
    """True if some quantity is below 0; else NULL if some is unknown; else false."""
    return F.exists(_col(parsed), lambda p: p["quantity"] < 0)


def flag_orders(df: DataFrame) -> DataFrame:
    """Add ``check_count``, ``has_negative_qty`` and ``missing_payment_method``."""
    return (df.withColumn("check_count", check_count(F.col("items")))
            .withColumn("has_negative_qty", has_negative_qty(F.col("items_parsed")))
            .withColumn("missing_payment_method", F.col("payment_method").isNull()))


def is_valid() -> Column:
    """The silver rule over the flag columns; NULL counts as false."""
    return F.coalesce(
        (F.col("check_count") == F.col("item_count"))
        & (~F.col("has_negative_qty")) & (~F.col("missing_payment_method")),
        F.lit(False))


def with_flags(bronze: DataFrame) -> DataFrame:
    """Bronze plus parsed lines and flags, every row kept."""
    return flag_orders(parse_items(bronze))


_observations = itertools.count()


def to_silver(bronze: DataFrame) -> DataFrame:
    """Valid orders only, with the helper columns kept. No deduplication, trimming or case change.

    The flagged rows pass through an observation that counts rows checked and rows kept. Besides
    reporting data quality, it keeps the optimizer from pushing the validity filter below the
    projection that parses the items, so each item is parsed once per row.
    """
    flagged = with_flags(bronze).withColumn("_valid", is_valid())
    name = f"silver_validation_{next(_observations)}"
    observed = flagged.observe(name, F.count(F.lit(1)).alias("rows_checked"),
                               F.count_if(F.col("_valid")).alias("rows_valid"))
    return observed.filter(F.col("_valid")).drop("_valid")


def line_sum(parsed: Column | str = "items_parsed") -> Column:
    """Sum of the lines' ``line_total``; 0 for an empty array, NULL if any total is NULL."""
    return F.aggregate(_col(parsed), F.lit(0.0), lambda acc, p: acc + p["line_total"])


def line_units(parsed: Column | str = "items_parsed") -> Column:
    """Sum of the lines' quantities (0 for no lines)."""
    return F.aggregate(_col(parsed), F.lit(0).cast("long"), lambda acc, p: acc + p["quantity"])


def flag_amount(df: DataFrame) -> DataFrame:
    """Add ``line_sum`` and ``amount_mismatch``: the claimed amount differs from the lines' sum."""
    return (df.withColumn("line_sum", line_sum(F.col("items_parsed")))
            .withColumn("amount_mismatch", F.col("order_amount") != F.col("line_sum")))


REASONS = ["count_mismatch", "missing_items", "missing_payment", "negative_quantity", "unknown_quantity"]


def failure_reasons(df: DataFrame) -> Column:
    """Every rule a row fails, distinct and sorted; an empty array for a valid row."""
    items, parsed = F.col("items"), F.col("items_parsed")
    checks = {
        "count_mismatch": F.col("item_count").isNull()
        | (items.isNotNull() & (F.col("item_count") != F.size(items))),
        "missing_items": items.isNull(),
        "missing_payment": F.col("payment_method").isNull(),
        "negative_quantity": F.coalesce(F.exists(parsed, lambda p: p["quantity"] < 0), F.lit(False))
        & items.isNotNull(),
        "unknown_quantity": F.coalesce(F.exists(parsed, lambda p: p["quantity"].isNull()), F.lit(False)),
    }
    # REASONS is in ascending order, so the array comes out sorted.
    return F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]), lambda r: r.isNotNull())


def quarantine_split(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver, quarantine): every bronze row lands in exactly one of the two.

    The quarantine keeps the bronze columns plus ``reasons``; a row is valid iff it has none.
    """
    tagged = tag_reasons(bronze)
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0).select(*BRONZE_COLUMNS, "reasons")
    return good, bad


SPLIT_COLUMN = "split"


def tag_reasons(bronze: DataFrame) -> DataFrame:
    """Bronze with parsed lines, flags, ``reasons`` and ``split`` ('silver' or 'quarantine')."""
    tagged = with_flags(bronze).withColumn("reasons", failure_reasons(bronze))
    return tagged.withColumn(SPLIT_COLUMN, F.when(F.size("reasons") == 0, "silver").otherwise("quarantine"))
