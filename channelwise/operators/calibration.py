"""Scale values so that group sums match target totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from channelwise.functions.columns import decode, alias_columns


def scale_to_targets(
    df: DataFrame,
    value_col: str,
    group_col: str,
    targets: Mapping[str, float],
    baseline: Sequence[str] = (),
) -> Column:
    """Scale ``value_col`` so that each group in ``targets`` sums to its target, computing all factors in one pass.

    A target group whose sum is not positive is left unchanged. Groups not in ``targets`` share one factor
    that matches their mean to the calibrated mean of the ``baseline`` groups, unless either mean is 0 or missing.
    """
    group_key = when(col(group_col).isin(*targets), col(group_col)).alias("group")
    sums = (
        df.groupBy(group_key)
        .agg(*alias_columns(total=f"sum({value_col})", size=f"count({value_col})"))
        .where("size > 0")
    )
    group_stats = {row.group: row for row in sums.collect()}
    other_stats = group_stats.pop(None, None)

    factors = {
        name: targets[name] / row.total if row.total > 0 else 1.0
        for name, row in group_stats.items()
    }
    baseline_stats = [group_stats[name] for name in baseline if name in group_stats]
    baseline_total = sum(row.total * factors[row.group] for row in baseline_stats)
    other_factor = 1.0
    if baseline_total and other_stats is not None and other_stats.total:
        other_factor = (baseline_total / sum(row.size for row in baseline_stats)) / (
            other_stats.total / other_stats.size
        )
    return col(value_col) * decode(group_col, factors, other_factor)
