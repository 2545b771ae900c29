"""Sales KPI queries by customer, seller and branch."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from channelwise.model.business import BusinessModel
from channelwise.queries.sql_terms import (
    BUYERS,
    CHANNEL_BUYERS,
    CHANNEL_INVOICES,
    CHANNEL_REVENUE,
    CHANNEL_SHARE,
    REVENUE,
    share_sql,
    with_ctes,
)
from channelwise.reports import commercial, overview, sketches
from channelwise.sources.catalog import open_tables, load_session_rules
from channelwise.sources.scratch import new_scratch_path
from channelwise.sources.store import Store

RUN_TIME = datetime(2026, 8, 15, 12)

_HEADLINE = f"""count(*) AS invoices, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue,
    {CHANNEL_SHARE} AS channel_share, {BUYERS} AS buyers"""
_TICKETS = f"""revenue::DOUBLE / invoices AS average_ticket,
    channel_revenue::DOUBLE / nullif({CHANNEL_INVOICES}, 0) AS channel_ticket"""


def customer_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, channel share and average ticket size per buyer."""
    model = BusinessModel.read(spark, data_dir)
    return commercial.customer_kpis(model.sales, model.customers)


CUSTOMER_SALES_KPIS_SQL = with_ctes(f"""
    SELECT customer_id, legal_name, count(*) AS invoices, {REVENUE} AS revenue,
        {CHANNEL_INVOICES} AS channel_invoices, {CHANNEL_REVENUE} AS channel_revenue,
        {CHANNEL_SHARE} AS channel_share, {_TICKETS}
    FROM sales GROUP BY customer_id, legal_name""")


def sales_team_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, channel share, buyers and average ticket size by seller, supervisor and overall."""
    model = BusinessModel.read(spark, data_dir)
    return commercial.team_kpis(model.sales, model.sellers)


SALES_TEAM_KPIS_SQL = with_ctes(f"""
    SELECT CASE grouping(supervisor_id, seller_id) WHEN 0 THEN 'seller' WHEN 1 THEN 'supervisor' ELSE 'total'
        END AS level, supervisor_id, seller_id, {_HEADLINE}, {CHANNEL_BUYERS} AS channel_buyers, {_TICKETS},
        channel_revenue::DOUBLE / nullif(channel_buyers, 0) AS revenue_per_channel_buyer
    FROM sales LEFT JOIN seller_details USING (seller_id)
    GROUP BY ROLLUP (supervisor_id, seller_id) HAVING count(*) > 0""")


def sales_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales KPIs over cycle, branch and customer group."""
    model = BusinessModel.read(spark, data_dir)
    return commercial.kpi_cube(model.sales, model.dim_customer, model.rules)


SALES_KPI_CUBE_SQL = with_ctes(
    f"""
    SELECT coalesce(c, 'Total') AS cycle_label, coalesce(b, 'Total') AS branch,
        coalesce(g, 'Total') AS customer_group, {_HEADLINE}, {CHANNEL_BUYERS} AS channel_buyers
    FROM labelled GROUP BY CUBE (c, b, g) HAVING count(*) > 0""",
    labelled="""
        SELECT printf('%d/%02d', cycle_start_year, (cycle_start_year + 1) % 100) AS c, branch AS b,
            customer_group AS g, customer_id, amount, is_channel
        FROM sales JOIN customer_details USING (customer_id)""",
)


def daily_sales_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME, months: int = 12
) -> DataFrame:
    """Aggregate daily sales over a window anchored to the run time instead of the latest invoice."""
    rules = replace(load_session_rules(spark), window_months=months)
    return commercial.daily_sales(
        BusinessModel(open_tables(spark, data_dir), rules, as_of).sales, rules
    )


DAILY_SALES_AS_OF_SQL = with_ctes(
    f"""
    SELECT issue_date, branch_id, channel, count(*) AS invoices, {REVENUE} AS revenue, {BUYERS} AS buyers
    FROM sales_history WHERE dat_emissao >= TIMESTAMP '{RUN_TIME}' - INTERVAL 12 MONTH GROUP BY ALL"""
)


def portal_base_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from portal users by seller and branch, without double counting from join fan-out."""
    model = BusinessModel.read(spark, data_dir)
    return commercial.portal_base_revenue(model.sales, model.placed_users)


PORTAL_BASE_REVENUE_SQL = with_ctes(f"""
    SELECT CASE grouping(branch_id, seller_id) WHEN 0 THEN 'seller' WHEN 1 THEN 'branch' ELSE 'total' END
        AS level, branch_id, seller_id, {_HEADLINE}
    FROM sales SEMI JOIN export_rows USING (customer_id, branch_id)
    GROUP BY ROLLUP (branch_id, seller_id) HAVING count(*) > 0""")


def top_channel_customers(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each seller's top channel customers with their share of the seller's channel revenue."""
    model = BusinessModel.read(spark, data_dir)
    return commercial.top_channel_customers(model.sales, model.customers, count)


TOP_CHANNEL_CUSTOMERS_SQL = with_ctes(
    f"""
    SELECT seller_id,
        (row_number() OVER (seller ORDER BY channel_revenue DESC, customer_id))::INT AS position,
        customer_id, legal_name, channel_invoices, channel_revenue,
        {share_sql("channel_revenue", "sum(channel_revenue) OVER seller")} AS share_of_seller
    FROM seller_customers WINDOW seller AS (PARTITION BY seller_id) QUALIFY position <= 5""",
    seller_customers=f"""
        SELECT seller_id, customer_id, legal_name, count(*) AS channel_invoices, {REVENUE} AS channel_revenue
        FROM sales WHERE is_channel = 1 GROUP BY ALL""",
)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by revenue, with cumulative shares for Pareto analysis."""
    return commercial.revenue_concentration(BusinessModel.read(spark, data_dir).sales)


REVENUE_CONCENTRATION_SQL = with_ctes(f"""
    SELECT *, row_number() OVER largest_first AS position,
        (sum(revenue) OVER largest_first)::DECIMAL(18,2) AS cumulative_revenue,
        {share_sql("cumulative_revenue", "sum(revenue) OVER ()")} AS cumulative_share,
        position / count(*) OVER () AS customer_share
    FROM (SELECT customer_id, {REVENUE} AS revenue FROM sales GROUP BY ALL)
    WINDOW largest_first AS (ORDER BY revenue DESC, customer_id)""")


def customers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per branch and overall; branch counts can sum to more than the total."""
    model = BusinessModel.read(spark, data_dir)
    return commercial.customers_by_branch(model.customer_branch_bridge, model.rules)


CUSTOMERS_BY_BRANCH_SQL = with_ctes(f"""
    SELECT grouping(branch_id)::INT AS is_total, branch_id,
        if(grouping(branch_id) = 1, 'Total', any_value(branch)) AS branch,
        {BUYERS} AS customers, {BUYERS} FILTER (branches > 1) AS shared_customers
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS branches FROM bridge)
    GROUP BY ROLLUP (branch_id)""")


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine channel sales and portal user KPIs, applying the same branch filter to both."""
    model = BusinessModel.read(spark, data_dir)
    return overview.executive_overview(model.sales, model.placed_users, model.rules)


EXECUTIVE_OVERVIEW_SQL = with_ctes(
    f"""
    SELECT * FROM (
        SELECT selection, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue,
            {CHANNEL_SHARE} AS channel_share, {CHANNEL_BUYERS} AS channel_buyers
        FROM selections LEFT JOIN last_year ON chosen IS NULL OR chosen = branch_id GROUP BY selection
    ) JOIN (
        SELECT selection, count(reached) AS users, count(*) FILTER (is_open) AS open_users,
            {share_sql("count(*) FILTER (reached >= 3)", "users")} AS integrated_share
        FROM selections LEFT JOIN portal_users ON chosen IS NULL OR chosen = branch_id GROUP BY selection
    ) USING (selection)""",
    last_year="FROM sales WHERE issue_date > (SELECT max(issue_date) - INTERVAL 12 MONTH FROM sales)",
)


def seller_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's channel KPIs and open opportunity count, to show growth potential."""
    model = BusinessModel.read(spark, data_dir)
    return overview.seller_portfolio(model.sales, model.owned_users, model.sellers)


SELLER_PORTFOLIO_SQL = with_ctes(f"""
    SELECT seller_id, seller_name, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue,
        {CHANNEL_BUYERS} AS channel_buyers, count(is_open) AS users, count(*) FILTER (is_open) AS open_users
    FROM (SELECT seller_id, customer_id, amount, is_channel FROM sales
          UNION ALL BY NAME SELECT seller_id, is_open FROM portal_users)
    LEFT JOIN seller_details USING (seller_id) GROUP BY ALL""")


def approx_buyer_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers for any combination of month, branch and channel from stored sketches."""
    model = BusinessModel.read(spark, data_dir)
    store = Store(spark, target or new_scratch_path(spark, "buyer-sketches"))
    stored_sketches = store.replace(
        "buyer_sketches", sketches.build_buyer_sketches(model.sales, model.rules)
    )
    store.commit()
    return sketches.approx_buyer_counts(stored_sketches)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket size quantiles per cycle, branch and channel, since the mean hides the long tail."""
    model = BusinessModel.read(spark, data_dir)
    return sketches.ticket_quantiles(model.sales, model.rules)
