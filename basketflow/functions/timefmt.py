"""Time functions that give the same answer in every session time zone.

Timestamps are instants (``TimestampType``). Wall-clock values are computed from epoch
microseconds, never by casting through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text forms accepted for an order's event time: 'T' with a trailing 'Z', or a space and no zone.
ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"
ISO_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

MICROS_PER_SECOND = 1_000_000


def parse_utc_instant(text: Column, allow_space_form: bool = True) -> Column:
    """ISO-8601 text to a UTC instant; NULL for any other text. Never raises.

    With ``allow_space_form`` the form 'YYYY-MM-DD HH:MM:SS[.f]' without a zone is also read as
    UTC. A 'Z' is appended before the cast so the session zone never applies.
    """
    normalized = F.when(text.rlike(ISO_Z), text)
    if allow_space_form:
        normalized = normalized.when(text.rlike(ISO_SPACE), F.concat(text, F.lit("Z")))
    return normalized.try_cast("timestamp")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock date-time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(ts: Column, tz: str) -> Column:
    """The wall-clock date-time of an instant in zone ``tz``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * MICROS_PER_SECOND)).cast("int"))


def truncate_instant(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds the instant."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Instant plus a whole number of seconds, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * MICROS_PER_SECOND)


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, plus '.' and the fraction without trailing zeros if any."""
    return utc_wall_clock(ts).cast("string")
