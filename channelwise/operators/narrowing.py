"""Downcast float columns that contain only whole numbers to integers.

Tools without nullable integers write the code 9000 as ``9000.0``, which a typed load then rejects.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class FloatColumnStats(NamedTuple):
    """Counts of a float column's values that are non-null, fractional, and outside the 64-bit integer range."""

    name: str
    filled: int
    fractional: int
    out_of_range: int

    @property
    def is_integral(self) -> bool:
        """Whether the column has non-null values and all of them cast losslessly to ``bigint``."""
        return self.filled > 0 and self.fractional == 0 and self.out_of_range == 0


def profile_float_columns(df: DataFrame) -> list[FloatColumnStats]:
    """Compute statistics for every float column in a single full scan."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    if not float_cols:
        return []

    def build_counts_expr(name: str) -> str:
        quoted_col = f"`{name}`"
        out_of_range = f"{quoted_col} < {-(2**63)}D OR {quoted_col} >= {2**63}D"
        return f"array(count({quoted_col}), count_if({quoted_col} % 1 <> 0), count_if({out_of_range}))"

    counts_row = df.selectExpr(*map(build_counts_expr, float_cols)).first()
    return [
        FloatColumnStats(name, *counts) for name, counts in zip(float_cols, counts_row)
    ]


def downcast_integral_columns(
    df: DataFrame, stats: list[FloatColumnStats] | None = None
) -> DataFrame:
    """Cast the integral float columns to ``bigint``. Pass ``stats`` to reuse an existing profile."""
    stats = profile_float_columns(df) if stats is None else stats
    return df.withColumns(
        {c.name: col(f"`{c.name}`").cast("bigint") for c in stats if c.is_integral}
    )
