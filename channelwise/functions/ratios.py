"""Ratios that handle division by zero: shares default to 0 and percentage changes to null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def rounded_pct(numerator: str, denominator: str) -> Column:
    """Return an integer ratio as a percentage rounded half-up to two places, or 0 if the denominator is zero."""
    exact_pct = f"CAST({numerator} AS decimal(19,0)) * 100 / CAST({denominator} AS decimal(19,0))"
    return expr(f"try_cast(if({denominator} = 0, 0, {exact_pct}) AS decimal(5,2))")


def change_pct(current: str, previous: str) -> Column:
    """Return the percentage change from the previous value, or null if that value is zero or null."""
    return expr(f"100 * try_divide(({current}) - ({previous}), {previous})")
