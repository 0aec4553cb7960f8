"""Parsing of publication times and the calendar parts derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, 'T' or space, time, optional fraction, optional
# 'Z' or +HH:MM / -HH:MM offset. Anything else does not parse.
PUBLISHED_AT_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_iso_instant(s: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP instant, or null if it does not parse.

    Only values of the accepted shape parse, and only when they name a real
    calendar instant (no 30 February, no hour 24). A value without an offset
    is read as UTC; offsets are applied, so the result does not depend on
    the session time zone. Fractions beyond microseconds are truncated.
    """
    shaped = s.rlike(PUBLISHED_AT_SHAPE)
    date_time = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8))
    fraction = F.rpad(F.substring(F.regexp_extract(s, r"^.{19}\.([0-9]+)", 1), 1, 6), 6, "0")
    offset = F.regexp_extract(s, r"([+-][0-9]{2}:[0-9]{2})$", 1)
    offset = F.when(offset == F.lit(""), F.lit("+00:00")).otherwise(offset)
    text = F.concat(date_time, F.lit("."), fraction, offset)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(shaped, parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def day_name(d: Column) -> Column:
    """Full English day name of a DATE, e.g. Monday."""
    return F.date_format(d, "EEEE")


def week_start(d: Column) -> Column:
    """The Monday on or before a DATE."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def month_start(d: Column) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(d, "month")


def stamp_to_instant(stamp: Column, utc_offset_hours: int = 2) -> Column:
    """Run stamp ``YYYYMMDD_HHMM`` (wall clock at a fixed UTC offset) to an instant."""
    sign = "+" if utc_offset_hours >= 0 else "-"
    zone = f"{sign}{abs(utc_offset_hours):02d}:00"
    text = F.concat(
        F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"),
        F.substring(stamp, 7, 2), F.lit("T"), F.substring(stamp, 10, 2), F.lit(":"),
        F.substring(stamp, 12, 2), F.lit(":00"), F.lit(zone),
    )
    return F.when(
        stamp.rlike(r"^[0-9]{8}_[0-9]{4}\z"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
