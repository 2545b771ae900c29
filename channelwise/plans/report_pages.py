"""Pre-aggregated tables for the report's five pages, covering every combination of slicer values.

Buyer counts and rates are non-additive, so each table has separate rows for each combination; an unfiltered
slicer has the value ``Total``. The two detail tables carry their slicer values as plain columns instead.

Measures are grouped by ID so that entities with the same name stay separate; names are joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from channelwise import labels
from channelwise.functions.columns import alias_columns, coalesce_label
from channelwise.functions.dates import cycle_label, cycle_start_year, month_start
from channelwise.model.dimensions import join_sellers
from channelwise.model.sales import Sales, branch_name
from channelwise.operators.joins import union_by_name, lookup_join
from channelwise.operators.subtotals import aggregate_levels, cube_levels
from channelwise.reports import funnel, periods
from channelwise.reports.measures import (
    MEASURES,
    build_buyer_cube,
    aggregate_by_buyer,
    measure_columns,
    roll_up,
)
from channelwise.reports.worklists import action_plan
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources.scratch import checkpoint, checkpoint_all
from channelwise.sources.store import Store
from channelwise.sources.tables import Tables

# Slicers that apply to both fact tables. Sales tables can also be sliced by ``cycle``.
SLICERS = ["branch", "supervisor", "customer_group"]


def write_report_pages(
    star: Tables, target: str, rules: Rules = DEFAULT_RULES
) -> Store:
    """Replace all page tables in one commit. Each is named ``<page>_<content>``."""
    sales_totals, users = checkpoint_all(
        _build_base_sales_totals(star, rules), _prepare_users(star, rules)
    )
    tables = {
        "overview_sales": _aggregate_sales_by(sales_totals),
        "overview_funnel": _aggregate_users_by(users),
        "funnel_sellers": _aggregate_users_by(users, "seller_id"),
        "funnel_cities": _aggregate_users_by(users, "portal_state", "portal_city"),
        "commercial_sellers": _aggregate_sales_by(sales_totals, "seller_id"),
        "commercial_customers": _build_customer_list(sales_totals),
        "evolution_months": _build_monthly_trend(sales_totals, rules),
        "evolution_cycles": _build_cycle_comparison(sales_totals, rules),
        "plan_actions": action_plan(users),
    }
    store = Store(sales_totals.sparkSession, target)
    store.replace_all(
        {name: _add_display_names(table, star) for name, table in tables.items()}
    )
    store.commit()
    return store


def build_page_index(pages: Tables) -> DataFrame:
    """Return each page table's size and unfiltered revenue or user count, which must match across pages."""

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        slicers = [column for column in (*SLICERS, "cycle") if column in table.columns]
        is_grand_total = " AND ".join(
            f"{slicer} = '{labels.TOTAL}'" for slicer in slicers
        )

        def grand_total_sql(measure: str) -> str:
            return f"coalesce(sum({measure}) FILTER (WHERE {is_grand_total}), sum({measure}), 0)"

        has_sales = "revenue" in table.columns
        total_users = grand_total_sql("users" if "users" in table.columns else "1")
        return table.agg(
            *alias_columns(
                page=lit(name.partition("_")[0]),
                table_name=lit(name),
                row_count="count(*)",
                slicer_choices=f"count(DISTINCT {', '.join(slicers)})",
                revenue=f"CAST({grand_total_sql('revenue') if has_sales else 'NULL'} AS decimal(18,2))",
                users=f"bigint({'NULL' if has_sales else total_users})",
            )
        )

    return union_by_name(summarize_table(name, table) for name, table in pages.items())


def _add_display_names(table: DataFrame, star: Tables) -> DataFrame:
    """Add any missing customer, seller and supervisor name columns to a page table."""
    if "customer_id" in table.columns and "legal_name" not in table.columns:
        customers = star["dim_customer"].select(
            "customer_id", "legal_name", "trade_name"
        )
        table = table.join(customers, "customer_id", "left")
    if "seller_id" in table.columns and "seller_name" not in table.columns:
        table = table.join(
            star["dim_seller"].select("seller_id", "seller_name"), "seller_id", "left"
        )
    if "supervisor_name" in table.columns:
        return table
    supervisors = (
        star["dim_seller"]
        .selectExpr("string(supervisor_id) AS supervisor", "supervisor_name")
        .distinct()
    )
    with_supervisors = lookup_join(table, supervisors, ["supervisor"], costly=True)
    return with_supervisors.withColumn(
        "supervisor_name", coalesce("supervisor_name", "supervisor")
    )


def _build_base_sales_totals(star: Tables, rules: Rules) -> DataFrame:
    """Aggregate sales to the finest grain any page needs and add slicer labels. This is the only scan of sales."""
    month = month_start("issue_date").alias("month")
    totals = aggregate_by_buyer(
        Sales.of_fact(star["fact_sales"]), "seller_id", "branch", month
    )
    customer_groups = star["dim_customer"].select("customer_id", "customer_group")
    totals = lookup_join(totals, customer_groups, ["customer_id"], costly=True)
    totals = join_sellers(
        totals, star["dim_seller"].select("seller_id", "supervisor_id")
    )
    return totals.withColumn(
        "cycle", cycle_start_year("month", rules.cycle_start_month)
    ).withColumns(
        {
            "cycle": cycle_label("cycle"),
            "supervisor": coalesce_label("string(supervisor_id)", labels.NO_SUPERVISOR),
        }
    )


def _prepare_users(star: Tables, rules: Rules) -> DataFrame:
    return star["fact_opportunities"].withColumns(
        {
            "branch": branch_name("branch_id", rules),
            "supervisor": coalesce_label("string(supervisor_id)", labels.NO_SUPERVISOR),
            "customer_group": coalesce_label("customer_group", labels.UNREGISTERED),
        }
    )


def _aggregate_sales_by(sales_totals: DataFrame, *group_cols: str) -> DataFrame:
    slicers = [*SLICERS, "cycle"]
    fixed_slicers = (
        ["customer_group", "supervisor"]
        if "seller_id" in group_cols
        else ["customer_group"]
    )
    return build_buyer_cube(sales_totals, slicers, fixed_slicers, group_cols).select(
        *slicers, *group_cols, *measure_columns(*MEASURES)
    )


def _aggregate_users_by(users: DataFrame, *group_cols: str) -> DataFrame:
    counts = aggregate_levels(
        users,
        group_cols,
        cube_levels(*SLICERS),
        funnel.user_count_columns(*funnel.USER_COUNTS),
    )
    return counts.select(
        *SLICERS, *group_cols, *funnel.USER_COUNTS, *funnel.rate_columns()
    ).fillna(labels.TOTAL, SLICERS)


def _build_customer_list(sales_totals: DataFrame) -> DataFrame:
    keys = [*SLICERS, "cycle", "customer_id"]
    additive_measures = measure_columns(
        "invoices", "revenue", "channel_invoices", "channel_revenue"
    )
    return roll_up(sales_totals, keys).select(
        *keys, *additive_measures, *measure_columns("average_ticket", "channel_ticket")
    )


def _build_cycle_comparison(sales_totals: DataFrame, rules: Rules) -> DataFrame:
    with_cycle_year = sales_totals.withColumn(
        "cycle_start_year", cycle_start_year("month", rules.cycle_start_month)
    )
    cycle_totals = build_buyer_cube(
        with_cycle_year, SLICERS, ["customer_group"], ["cycle_start_year"]
    )
    return periods.compare_cycles(cycle_totals, SLICERS).withColumn(
        "cycle_label", cycle_label("cycle_start_year")
    )


def _build_monthly_trend(sales_totals: DataFrame, rules: Rules) -> DataFrame:
    keys = [*SLICERS, "month"]
    monthly_totals = checkpoint(
        build_buyer_cube(sales_totals, SLICERS, ["customer_group"], ["month"])
    )
    current = monthly_totals.select(
        *keys,
        *measure_columns(
            "channel_revenue", "channel_share", "buyers", "channel_buyers"
        ),
    )
    prior_cycle = periods.same_month_prior_cycle(monthly_totals, SLICERS).drop(
        "revenue", "channel_revenue"
    )
    running_totals = periods.cycle_to_date(monthly_totals, SLICERS, rules)
    return (
        running_totals.join(current, keys, "left")
        .fillna(0)
        .join(prior_cycle, keys, "left")
    )
