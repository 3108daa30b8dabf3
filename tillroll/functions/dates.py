"""Date helpers with the argument order spelled out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(end, start)


def weekday_name(day: Column) -> Column:
    """English day name, 'Monday'..'Sunday'."""
    return F.date_format(day, "EEEE")


def months_between_starts(start_year: Column, start_month: Column,
                          year: Column, month: Column) -> Column:
    """Calendar months from (start_year, start_month) to (year, month)."""
    return (year - start_year) * 12 + (month - start_month)
