"""Transitions between order layouts across each customer's consecutive sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import datediff, lag, struct

from channelwise.functions.columns import alias_columns
from channelwise.functions.dates import cycle_start_year
from channelwise.functions.money import cents_to_decimal
from channelwise.model.sales import layout_name
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources.scratch import checkpoint

_SWITCH_KEYS = ["cycle_start_year", "from_layout", "to_layout"]


def layout_switching(
    valid_sales: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the layout transition matrix per cycle from registered customers' consecutive sales."""
    cycle = cycle_start_year("issue_date", rules.cycle_start_month)
    pairs = _pair_consecutive_sales(valid_sales).withColumn("cycle_start_year", cycle)
    pair_totals = pairs.groupBy(*_SWITCH_KEYS, "customer_id", "gap").agg(
        *alias_columns(pairs="count(*)", cents="sum(cents)")
    )
    agg_exprs = alias_columns(
        pairs="sum(pairs)",
        revenue=cents_to_decimal("sum(cents)"),
        # The exact percentile buffers one count per distinct gap, so its state is bounded by the number of days.
        median_gap_days="percentile(gap, 0.5, pairs)",
    )
    grouped = checkpoint(
        pair_totals.join(customers, "customer_id", "left_semi")
    ).groupBy(_SWITCH_KEYS)
    customer_counts = grouped.agg(
        *alias_columns(customers="count(DISTINCT customer_id)")
    )
    transitions = grouped.agg(*agg_exprs).join(customer_counts, _SWITCH_KEYS)
    share = "pairs / sum(pairs) OVER (PARTITION BY cycle_start_year, from_layout)"
    measure_cols = ["pairs", "customers", "revenue", "median_gap_days"]
    return transitions.select(
        *_SWITCH_KEYS, *measure_cols, *alias_columns(share_of_from=share)
    )


def _pair_consecutive_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the layout of the customer's previous sale and the ``gap`` in days.

    Sales are ordered within each customer and day, then days are linked by their first and last sales.
    This limits skew: no task has to sort the full history of a very large customer.
    """
    sale = struct("issued_at", "invoice_id", layout_name().alias("layout"), "cents")
    sale_rows = sales.select("customer_id", "issue_date", sale.alias("sale"))
    day_window = Window.partitionBy("customer_id", "issue_date").orderBy(
        "sale.issued_at", "sale.invoice_id"
    )
    same_day_pairs = sale_rows.select(
        "*", *alias_columns(before=lag("sale.layout").over(day_window), gap="0")
    )

    day_bounds = sale_rows.groupBy("customer_id", "issue_date").agg(
        *alias_columns(sale="min(sale)", last="max(sale).layout")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("issue_date")
    gap = datediff("issue_date", lag("issue_date").over(customer_window))
    cross_day_pairs = day_bounds.select(
        *sale_rows.columns,
        *alias_columns(before=lag("last").over(customer_window), gap=gap),
    )

    pairs = same_day_pairs.union(cross_day_pairs).where("before IS NOT NULL")
    layout_cols = alias_columns(from_layout="before", to_layout="sale.layout")
    return pairs.select("customer_id", "issue_date", "gap", "sale.cents", *layout_cols)
