"""Month and commercial cycle helpers. ERP timestamps have no time zone, and the session time zone is never used."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, lit


def timestamp_ntz_literal(value: datetime | date | None) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def months_before(timestamp: Column, months: int) -> Column:
    """Subtract calendar months, preserving the time of day, which ``add_months`` would truncate."""
    return timestamp - expr(f"INTERVAL {months:d} MONTHS")


def year_before(timestamp: Column) -> Column:
    """Return the date one year before a timestamp, the exclusive lower bound of the rolling year."""
    return add_months(timestamp.cast("date"), -12)


def month_start(date_col: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc({date_col}, 'month')")


def month_index(date_col: str) -> Column:
    """Return a sequential month index, so that differences in months account for gaps in the data."""
    return expr(f"year({date_col}) * 12 + month({date_col})")


def cycle_start_year(date_col: str, start_month: int) -> Column:
    """Return the year in which the date's commercial cycle began."""
    return expr(f"year(add_months({date_col}, {1 - start_month:d}))")


def cycle_month_no(date_col: str, start_month: int) -> Column:
    """Return the date's month number within its cycle, from 1 to 12."""
    return expr(f"pmod(month({date_col}) - {start_month:d}, 12) + 1")


def cycle_label(start_year: str) -> Column:
    """Return the label of the cycle starting in the given year, such as ``2025/26``."""
    return expr(
        f"concat(string({start_year}), '/', lpad(string(({start_year} + 1) % 100), 2, '0'))"
    )
