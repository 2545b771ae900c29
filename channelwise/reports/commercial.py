"""Sales KPI reports by customer, seller, branch and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from channelwise import labels
from channelwise.functions.columns import alias_columns
from channelwise.functions.dates import cycle_label, cycle_start_year
from channelwise.functions.money import cents_to_decimal
from channelwise.functions.ratios import safe_ratio
from channelwise.model.dimensions import join_sellers
from channelwise.model.sales import Sales, branch_name, channel_name
from channelwise.operators.joins import lookup_join
from channelwise.operators.ranking import add_row_numbers, top_n_per_key
from channelwise.reports.measures import (
    BRANCH_LEVELS,
    TEAM_LEVELS,
    build_buyer_cube,
    aggregate_by_buyer,
    count_buyers,
    measure_columns,
    compute_sales_kpis,
)
from channelwise.rules import DEFAULT_RULES, Rules

_HEADLINE_MEASURES = (
    "invoices",
    "revenue",
    "channel_revenue",
    "channel_share",
    "buyers",
)


def customer_kpis(sales: Sales, customers: DataFrame) -> DataFrame:
    """Return revenue, channel share and average tickets per buyer.

    Groups by ``customer_id``, so customers with the same name are not merged.
    """
    totals = aggregate_by_buyer(sales).join(customers, "customer_id")
    return totals.select(
        "customer_id",
        "legal_name",
        *measure_columns("invoices", "revenue", "channel_invoices", "channel_revenue"),
        *measure_columns("channel_share", "average_ticket", "channel_ticket"),
    )


def team_kpis(sales: Sales, sellers: DataFrame) -> DataFrame:
    """Return sales KPIs per seller, per supervisor and in total, attributed to the seller on the invoice."""
    team_totals = join_sellers(
        aggregate_by_buyer(sales, "seller_id"),
        sellers.select("seller_id", "supervisor_id"),
    )
    return count_buyers(team_totals, levels=TEAM_LEVELS).select(
        "level",
        "supervisor_id",
        "seller_id",
        *measure_columns(*_HEADLINE_MEASURES, "channel_buyers"),
        *measure_columns(
            "average_ticket", "channel_ticket", "revenue_per_channel_buyer"
        ),
    )


def kpi_cube(
    sales: Sales, dim_customer: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a cube of sales KPIs over the cycle, branch and customer group dimensions."""
    dimensions = ["cycle_label", "branch", "customer_group"]
    cycle_year = cycle_start_year("issue_date", rules.cycle_start_month).alias(
        "cycle_start_year"
    )
    totals = (
        aggregate_by_buyer(sales, "branch_id", cycle_year)
        .join(dim_customer.select("customer_id", "customer_group"), "customer_id")
        .withColumn("cycle_label", cycle_label("cycle_start_year"))
        .withColumn("branch", branch_name("branch_id", rules))
    )
    cube = build_buyer_cube(totals, dimensions, fixed=["customer_group"])
    return cube.select(
        *dimensions, *measure_columns(*_HEADLINE_MEASURES, "channel_buyers")
    )


def daily_sales(sales: Sales, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return invoices, revenue and buyers per day, branch and channel."""
    labeled_sales = sales.with_column("channel", channel_name(rules))
    return compute_sales_kpis(
        labeled_sales,
        ["issue_date", "branch_id", "channel"],
        ["invoices", "revenue", "buyers"],
    )


def portal_base_totals(sales: Sales, users: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate sales by customer, branch and ``group_cols``, keeping only portal users at that branch.

    The semi join on customer and branch prevents double counting when several users match, and excludes
    a user's purchases from branches outside their region.
    """
    join_keys = ["customer_id", "branch_id"]
    return aggregate_by_buyer(sales, "branch_id", *group_cols).join(
        users.select(join_keys).distinct(), join_keys, "left_semi"
    )


def portal_base_revenue(sales: Sales, users: DataFrame) -> DataFrame:
    """Return sales KPIs for portal users only, per seller and branch, per branch and in total."""
    totals = count_buyers(
        portal_base_totals(sales, users, "seller_id"), levels=BRANCH_LEVELS
    )
    return totals.select(
        "level", "branch_id", "seller_id", *measure_columns(*_HEADLINE_MEASURES)
    )


def top_channel_customers(
    sales: Sales, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each seller's top customers by channel revenue, with their share of the seller's channel total."""
    totals = aggregate_by_buyer(sales.where("by_channel"), "seller_id")
    seller_totals = totals.groupBy("seller_id").agg(
        *alias_columns(seller_cents="sum(channel_cents)")
    )
    top_customers = top_n_per_key(
        totals, ["seller_id"], [desc("channel_cents"), "customer_id"], top_n, "position"
    )
    customer_names = customers.select("customer_id", "legal_name")
    return lookup_join(
        top_customers.join(seller_totals, "seller_id"),
        customer_names,
        ["customer_id"],
        costly=True,
    ).select(
        "seller_id",
        "position",
        "customer_id",
        "legal_name",
        *measure_columns("channel_invoices", "channel_revenue"),
        *alias_columns(share_of_seller=safe_ratio("channel_cents", "seller_cents")),
    )


def revenue_concentration(sales: Sales) -> DataFrame:
    """Rank buyers by descending revenue, with cumulative shares of revenue and of customers."""
    buyer_totals = aggregate_by_buyer(sales).select("customer_id", "cents")
    ranked = add_row_numbers(
        buyer_totals, [desc("cents"), "customer_id"], running={"running_cents": "cents"}
    )
    grand_totals = ranked.selectExpr(
        "struct(count(*) AS buyers, sum(cents) AS cents)"
    ).scalar()
    return ranked.withColumn("overall", grand_totals).select(
        "customer_id",
        *measure_columns("revenue"),
        "position",
        *alias_columns(
            cumulative_revenue=cents_to_decimal("running_cents"),
            cumulative_share=safe_ratio("running_cents", "overall.cents"),
            customer_share="position / overall.buyers",
        ),
    )


def customers_by_branch(bridge: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count distinct customers per branch and overall.

    Customers can belong to several branches, so the branch counts may sum to more than the total.
    """
    shared_flags = bridge.groupBy("customer_id").agg(
        *alias_columns(is_shared="count(*) > 1")
    )
    count_exprs = alias_columns(
        customers="count(*)", shared_customers="count_if(is_shared)"
    )
    per_branch = bridge.join(shared_flags, "customer_id").groupBy(
        *alias_columns(is_total="0"),
        "branch_id",
        *alias_columns(branch=branch_name("branch_id", rules)),
    )
    total_row_cols = alias_columns(
        is_total="1", branch_id="int(NULL)", branch=lit(labels.TOTAL)
    )
    return per_branch.agg(*count_exprs).union(
        shared_flags.agg(*total_row_cols, *count_exprs)
    )
