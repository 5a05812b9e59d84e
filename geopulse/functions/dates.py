"""Date keys, week starts and date labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_KEY_FORMAT = "yyyyMMdd"


def parse_date_key(key: Column) -> Column:
    """``yyyyMMdd`` integer to a date; null when it is not a calendar date.

    Values such as 20250229 or 20260000 give null instead of failing the job,
    so callers can quarantine them.
    """
    return F.try_to_date(key.cast("string"), DATE_KEY_FORMAT)


def format_date_key(day: Column) -> Column:
    """Date to its ``yyyyMMdd`` integer key, the inverse of parse_date_key."""
    return F.date_format(day, DATE_KEY_FORMAT).cast("long")


def week_start(day: Column) -> Column:
    """The Monday on or before the date (weeks run Monday to Sunday)."""
    return F.trunc(day, "week")


def iso_label(day: Column) -> Column:
    """Date as ``2026-06-08``."""
    return F.date_format(day, "yyyy-MM-dd")


def short_label(day: Column) -> Column:
    """Date as ``08 Jun 2026``, English month abbreviations."""
    return F.date_format(day, "dd MMM yyyy")


def month_key(date_key: Column) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` key, by integer arithmetic (no parsing)."""
    return F.floor(date_key / F.lit(100)).cast("long")
