"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_WEEKDAYS = "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday"

# Accepted free-text date forms, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "MMMM d, yyyy", "MMM d, yyyy", "M/d/yyyy")


def epoch_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds (the session runs in UTC)."""
    return F.to_date(F.timestamp_seconds(seconds))


def month_of(d: Column) -> Column:
    return F.trunc(d, "month")


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later`` (floored)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(_DAY_MICROS)).cast("int")


def midnight(d: Column) -> Column:
    return F.to_timestamp(d)


def parse_free_date(text: Column) -> Column:
    """Parse a free-text date such as 'Saturday, March 14, 2025 at 2:00 PM'.

    A leading weekday with its comma and any ' at ...' suffix are dropped;
    the rest must be one of ``DATE_FORMATS`` or the result is null.
    """
    s = F.regexp_replace(text, rf"^\s*({_WEEKDAYS}),\s*", "")
    s = F.regexp_replace(s, r"\s+at\s+.*$", "")
    s = F.trim(s)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text such as '2025-03-14T10:02:11Z' as a timestamp."""
    return F.try_to_timestamp(text)
