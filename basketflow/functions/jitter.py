"""Reproducible pseudo-random delays derived from a key, stable across replays.

``h(key, stage)`` is the first 8 hex digits of the MD5 of the UTF-8 text ``key + ':' + stage``,
read as an unsigned integer; ``u = h / 2^32`` lies in [0, 1). A NULL key gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TWO_POW_32 = 4294967296.0


def key_hash(key: Column, stage: str) -> Column:
    digest = F.md5(F.concat(key, F.lit(":" + stage)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def uniform(key: Column, stage: str) -> Column:
    """Uniform value in [0, 1) for a key and a stage name."""
    return key_hash(key, stage) / F.lit(TWO_POW_32)


def whole_units(u: Column, base: int, span: int) -> Column:
    """``base + floor(u * span)``: a whole number in [base, base + span)."""
    return F.lit(base) + F.floor(u * F.lit(span))
