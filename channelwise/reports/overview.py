"""Reports that combine the sales and opportunities fact tables.

The fact tables are never joined at row level. Each is aggregated to the shared dimension first to avoid
join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from channelwise.functions.columns import alias_columns
from channelwise.functions.dates import timestamp_ntz_literal, year_before
from channelwise.functions.ratios import safe_ratio
from channelwise.model.sales import Sales
from channelwise.model.star import Slicer, aggregate_by_slicers
from channelwise.operators.joins import union_by_name
from channelwise.operators.subtotals import explode_records
from channelwise.reports.funnel import (
    USER_COUNTS,
    fill_missing_selections,
    explode_branch_selections,
    user_count_columns,
)
from channelwise.reports.measures import (
    ADDITIVE_METRICS,
    aggregate_by_buyer,
    count_buyers,
    measure_columns,
    roll_up,
)
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources.scratch import checkpoint
from channelwise.sources.tables import Tables


def executive_overview(
    sales: Sales, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return trailing twelve-month sales KPIs and portal user counts for each named branch and in total."""
    daily_totals = checkpoint(aggregate_by_buyer(sales, "branch_id", "issue_date"))
    last_sale_date = daily_totals.selectExpr("max(issue_date)").first()[0]
    recent_totals = explode_branch_selections(
        daily_totals.where(
            col("issue_date") > year_before(timestamp_ntz_literal(last_sale_date))
        ),
        rules,
    )
    sales_totals = count_buyers(
        roll_up(recent_totals, ["selection", "customer_id"]), ["selection"]
    )
    count_exprs = user_count_columns("users", "open_users", "integrated")
    user_counts = (
        explode_branch_selections(users, rules).groupBy("selection").agg(*count_exprs)
    )
    return fill_missing_selections(
        sales_totals.join(user_counts, "selection", "full"), rules
    ).select(
        "selection",
        *measure_columns(
            "revenue", "channel_revenue", "channel_share", "channel_buyers"
        ),
        "users",
        "open_users",
        *alias_columns(integrated_share=safe_ratio("integrated", "users")),
    )


def seller_portfolio(sales: Sales, users: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return channel KPIs and opportunity counts per seller. Unassigned users are grouped into one row."""
    sales_totals = count_buyers(aggregate_by_buyer(sales, "seller_id"), ["seller_id"])
    user_counts = users.groupBy("seller_id").agg(
        *user_count_columns("users", "open_users")
    )
    joined = sales_totals.join(user_counts, "seller_id", "full")
    metric_cols = [column for column in joined.columns if column != "seller_id"]
    return (
        joined.fillna(0, metric_cols)
        .join(sellers, "seller_id", "left")
        .select(
            "seller_id",
            "seller_name",
            *measure_columns("revenue", "channel_revenue", "channel_buyers"),
            "users",
            "open_users",
        )
    )


def compare_slices(
    star_tables: Tables, slices: Mapping[str, Sequence[Slicer]]
) -> DataFrame:
    """Aggregate both fact tables under each named set of slicers, scanning each table once."""
    unique_slicers = dict.fromkeys(chain.from_iterable(slices.values()))
    flag_cols = {slicer: f"passes_{i}" for i, slicer in enumerate(unique_slicers)}
    slicers_by_flag = {flag_col: slicer for slicer, flag_col in flag_cols.items()}
    count_exprs = {
        name: f"int({USER_COUNTS[name]})" for name in ("users", "unregistered")
    }
    star_tables = {
        **star_tables,
        "fact_sales": Sales.of_fact(star_tables["fact_sales"]).rows,
    }
    sales_totals = aggregate_by_slicers(
        star_tables, "fact_sales", slicers_by_flag, ADDITIVE_METRICS
    )
    partial_totals = union_by_name(
        [
            sales_totals,
            aggregate_by_slicers(
                star_tables, "fact_opportunities", slicers_by_flag, count_exprs
            ),
        ]
    )

    def build_metrics_expr(slicers: Sequence[Slicer]) -> str:
        predicate = " AND ".join(flag_cols[slicer] for slicer in slicers) or "true"
        sum_exprs = (
            f"coalesce(sum({name}) FILTER (WHERE {predicate}), 0) AS {name}"
            for name in (*ADDITIVE_METRICS, *count_exprs)
        )
        return f"struct({', '.join(sum_exprs)})"

    slice_cols = {name: f"slice_{i}" for i, name in enumerate(slices)}
    totals = partial_totals.agg(
        *alias_columns(
            **{
                slice_cols[name]: build_metrics_expr(slicers)
                for name, slicers in slices.items()
            }
        )
    )
    unpivoted = totals.select(
        explode_records(
            *({"slice": lit(name), "figures": slice_cols[name]} for name in slices)
        )
    )
    return unpivoted.select("slice", "figures.*").select(
        "slice",
        *measure_columns("invoices", "revenue", "channel_revenue"),
        "users",
        *alias_columns(unregistered_users="unregistered"),
    )
