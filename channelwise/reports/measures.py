"""Shared sales measure definitions that can be evaluated under any grouping.

Sales are first aggregated to additive totals. Distinct buyer counts are non-additive, so they are computed
from per-customer totals. This keeps them exact at every level and shuffles by customer rather than by a
report's low-cardinality, skewed grouping keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelwise import labels
from channelwise.functions.columns import alias_columns
from channelwise.functions.money import cents_to_decimal
from channelwise.functions.ratios import rounded_pct, safe_ratio
from channelwise.model.sales import Sales
from channelwise.operators.subtotals import (
    GroupingLevels,
    aggregate_levels,
    cube_levels,
    get_grouping_columns,
)

# Row-level SQL expression that is summed to produce each metric.
ADDITIVE_METRICS = {
    "invoices": "1",
    "cents": "cents",
    "channel_invoices": "int(by_channel)",
    "channel_cents": "if(by_channel, cents, 0)",
}

MEASURES: dict[str, Callable[[], Column]] = {
    "invoices": lambda: F.expr("invoices"),
    "revenue": lambda: cents_to_decimal("cents"),
    "channel_invoices": lambda: F.expr("channel_invoices"),
    "channel_revenue": lambda: cents_to_decimal("channel_cents"),
    "channel_share": lambda: safe_ratio("channel_cents", "cents"),
    "channel_pct": lambda: rounded_pct("channel_cents", "cents"),
    "average_ticket": lambda: F.expr("try_divide(cents, 100 * invoices)"),
    "channel_ticket": lambda: F.expr(
        "try_divide(channel_cents, 100 * channel_invoices)"
    ),
    "buyers": lambda: F.expr("buyers"),
    "channel_buyers": lambda: F.expr("channel_buyers"),
    "revenue_per_channel_buyer": lambda: F.expr(
        "try_divide(channel_cents, 100 * channel_buyers)"
    ),
}

TEAM_LEVELS = {
    "seller": ("supervisor_id", "seller_id"),
    "supervisor": ("supervisor_id",),
    "total": (),
}
BRANCH_LEVELS = {
    "seller": ("branch_id", "seller_id"),
    "branch": ("branch_id",),
    "total": (),
}

_SALES_SUM_EXPRS = {
    name: f"coalesce(sum({expr}), 0)" for name, expr in ADDITIVE_METRICS.items()
}


def measure_columns(*names: str) -> list[Column]:
    """Return expressions that compute the named measures from aggregated totals."""
    return [MEASURES[name]().alias(name) for name in names]


def aggregate_sales(sales: Sales, *group_cols: str | Column) -> DataFrame:
    """Sum the additive metrics per group."""
    return sales.rows.groupBy(*group_cols).agg(*alias_columns(**_SALES_SUM_EXPRS))


def aggregate_by_buyer(sales: Sales, *group_cols: str | Column) -> DataFrame:
    """Sum the additive metrics per ``customer_id`` within each group."""
    return sales.per_customer(*group_cols, **_SALES_SUM_EXPRS)


def roll_up(
    totals: DataFrame,
    group_cols: Sequence[str] = (),
    levels: GroupingLevels | None = None,
    figures: Iterable[str] = ADDITIVE_METRICS,
) -> DataFrame:
    """Sum finer-grained totals by ``group_cols``, at each of the grouping ``levels`` if given."""
    sum_exprs = _sum_columns(figures)
    return (
        aggregate_levels(totals, group_cols, levels, sum_exprs)
        if levels
        else totals.groupBy(*group_cols).agg(*sum_exprs)
    )


def count_buyers(
    totals: DataFrame,
    group_cols: Sequence[str] = (),
    levels: GroupingLevels | None = None,
) -> DataFrame:
    """Aggregate like ``roll_up`` and add distinct ``buyers`` and ``channel_buyers`` counts.

    ``totals`` must come from ``aggregate_by_buyer`` with the same grouping columns.
    """
    if levels:
        totals = roll_up(totals, [*group_cols, "customer_id"], levels)
        group_cols = ["level", *get_grouping_columns(levels), *group_cols]
    count_exprs = alias_columns(
        buyers="count(*)", channel_buyers="count_if(channel_invoices > 0)"
    )
    return totals.groupBy(*group_cols).agg(
        *count_exprs, *_sum_columns(ADDITIVE_METRICS)
    )


def build_buyer_cube(
    totals: DataFrame,
    dimensions: Sequence[str],
    fixed: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``count_buyers`` over a cube of string dimensions, labelling rolled-up dimensions ``Total``.

    Args:
        fixed: Dimensions with a single value per customer and ``group_cols`` group, such as customer
            group. Buyer counts are additive across these, so each one halves the number of shuffled rows.
    """
    varying_dims = [column for column in dimensions if column not in fixed]
    buyer_counts = count_buyers(
        totals, [*group_cols, *fixed], cube_levels(*varying_dims)
    )
    cube = roll_up(
        buyer_counts,
        [*group_cols, *varying_dims],
        cube_levels(*fixed),
        [*ADDITIVE_METRICS, "buyers", "channel_buyers"],
    )
    return cube.drop("level").fillna(labels.TOTAL, list(dimensions))


def compute_sales_kpis(
    sales: Sales,
    group_cols: Sequence[str] = (),
    measure_names: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Compute the named measures for each group that has sales."""
    totals = aggregate_by_buyer(
        sales, *(column for column in group_cols if column != "customer_id")
    )
    return count_buyers(totals, group_cols).select(
        *group_cols, *measure_columns(*measure_names)
    )


def _sum_columns(figures: Iterable[str]) -> list[Column]:
    return alias_columns(**{name: f"coalesce(sum({name}), 0)" for name in figures})
