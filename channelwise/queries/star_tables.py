"""Queries for the star schema's fact tables, dimensions and views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from channelwise.audits.modelled import summarize_table
from channelwise.model.business import VIEW_NAMES, BusinessModel
from channelwise.model.star import Slicer, build_base_tables, build_star_schema
from channelwise.operators.joins import union_by_name
from channelwise.plans.report_pages import build_page_index, write_report_pages
from channelwise.plans.star_refresh import REFRESH_STAMP_TABLE, refresh_star
from channelwise.queries.sql_terms import (
    CHANNEL_REVENUE,
    REVENUE,
    branch_sql,
    with_ctes,
)
from channelwise.reports.overview import compare_slices
from channelwise.sources.scratch import new_scratch_path

LOAD_TIME = datetime(2026, 7, 1, 6)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales from the last 24 months with their channel, branch and amount."""
    return BusinessModel.read(spark, data_dir).fact_sales


FACT_SALES_SQL = with_ctes("""
    SELECT invoice_id, issue_date, customer_id, tax_id, branch_id, branch,
        coalesce(des_layoutpde, 'Sem layout cadastrado') AS order_layout,
        channel, is_channel, amount, seller_id
    FROM sales""")


def fact_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal users with their customer, seller, last purchases, funnel state, action and priority."""
    return BusinessModel.read(spark, data_dir).fact_opportunities


FACT_OPPORTUNITIES_SQL = with_ctes("""
    SELECT tax_id, nome AS portal_name, municipio AS portal_city, uf AS portal_state, is_integrated,
        branch_id, customer_id, legal_name, customer_group, city, state, customer_blocked, customer_status,
        seller_id, seller_name, supervisor_id, supervisor_name, last_date, last_channel_date,
        (last_date IS NOT NULL)::INT AS has_bought,
        (last_channel_date IS NOT NULL)::INT AS has_bought_channel, funnel_state,
        if(is_blocked, 'validar cadastro e financeiro',
           ['avaliar cadastro', 'solicitar integração', 'ativar uso do canal', 'acompanhar cliente ativo']
           [reached]) AS action,
        if(is_blocked, 'validação', ['média', 'alta', 'alta', 'monitoramento'][reached]) AS priority
    FROM portal_users""")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with codes mapped to labels and defaults for missing values."""
    return BusinessModel.read(spark, data_dir).dim_customer


DIM_CUSTOMER_SQL = with_ctes("SELECT * FROM customer_details")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension, denormalized with supervisor attributes."""
    return BusinessModel.read(spark, data_dir).dim_seller


DIM_SELLER_SQL = with_ctes("SELECT * FROM seller_details")


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the years spanned by sales, with July-to-June cycles and range flags."""
    return BusinessModel.read(spark, data_dir).dim_calendar


DIM_CALENDAR_SQL = with_ctes(
    """
    SELECT calendar_date, year(calendar_date)::INT AS year, month(calendar_date)::INT AS month,
        (year - (month < 7)::INT)::INT AS cycle_start_year,
        printf('%d/%02d', cycle_start_year, (cycle_start_year + 1) % 100) AS cycle_label,
        if(month < 7, month + 6, month - 6)::INT AS cycle_month_no,
        string_split('jan fev mar abr mai jun jul ago set out nov dez', ' ')[month] AS cycle_month,
        (calendar_date BETWEEN first_sale AND last_sale)::INT AS in_data_range,
        (calendar_date > last_sale - INTERVAL 12 MONTH AND calendar_date <= last_sale)::INT
            AS in_last_12_months
    FROM whole_years""",
    sale_span="SELECT min(issue_date) AS first_sale, max(issue_date) AS last_sale FROM sales",
    whole_years="""
        SELECT *, unnest(generate_series(make_date(year(first_sale), 1, 1),
            make_date(year(last_sale), 12, 31), INTERVAL 1 DAY))::DATE AS calendar_date
        FROM sale_span""",
)


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed branch dimension shared by both fact tables."""
    return BusinessModel.read(spark, data_dir).dim_branch


DIM_BRANCH_SQL = with_ctes(
    f"""
    SELECT branch_id, {branch_sql("branch_id")} AS branch
    FROM (SELECT branch_id FROM sales UNION SELECT branch_id FROM export_rows) WHERE branch_id IS NOT NULL"""
)


def customer_branch_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table linking customers to branches and sellers, including unassigned customers."""
    return BusinessModel.read(spark, data_dir).customer_branch_bridge


CUSTOMER_BRANCH_BRIDGE_SQL = with_ctes("SELECT * FROM bridge")


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest valid sale and latest channel sale across the full history."""
    return BusinessModel.read(spark, data_dir).last_purchase


LAST_PURCHASE_SQL = with_ctes(
    """
    SELECT cod_cli AS customer_id, cgc_cpf AS tax_id,
        a.issue_date AS last_date, c.issue_date AS last_channel_date,
        a.invoice_id AS last_invoice_id, c.invoice_id AS last_channel_invoice_id,
        a.branch_id AS last_branch_id, coalesce(a.branch_name, 'Sem compra') AS last_branch,
        c.branch_id AS last_channel_branch_id,
        coalesce(c.branch_name, 'Sem compra no portal') AS last_channel_branch,
        (a.invoice_id IS NOT NULL)::INT AS has_bought, (c.invoice_id IS NOT NULL)::INT AS has_bought_channel
    FROM cadcli
    LEFT JOIN newest_first a ON a.customer_id = cod_cli AND a.place = 1
    LEFT JOIN newest_first c ON c.customer_id = cod_cli AND c.place_in_channel = 1 AND c.is_channel = 1""",
    newest_first=f"""
        SELECT *, {branch_sql("branch_id", "Estabelecimento não identificado")} AS branch_name,
            row_number() OVER (PARTITION BY customer_id ORDER BY dat_emissao DESC, num_nota DESC) AS place,
            row_number() OVER (PARTITION BY customer_id, is_channel ORDER BY dat_emissao DESC, num_nota DESC)
                AS place_in_channel
        FROM valid_sales""",
)


def purchase_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as active, lapsed (a reactivation candidate) or never purchased (a prospect)."""
    statuses = BusinessModel.read(spark, data_dir).situations
    return statuses.select("customer_id", "situation", "last_date", "days_since")


PURCHASE_SITUATION_SQL = with_ctes("""
    SELECT customer_id, situation, last_date,
        ((SELECT latest::DATE FROM anchor) - last_date)::INT AS days_since
    FROM purchases""")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five business views for SQL users, then query each by name and return its counts."""
    BusinessModel.read(spark, data_dir).publish_views()
    summaries = union_by_name(
        summarize_table(name, spark.table(name)) for name in VIEW_NAMES
    )
    return summaries.selectExpr(
        "table_name AS view_name", "row_count", "customers", "sellers"
    )


PUBLISH_VIEWS_SQL = with_ctes("""
    SELECT 'fact_sales' AS view_name, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
        count(DISTINCT seller_id) AS sellers FROM sales
    UNION ALL SELECT 'dim_customer', count(*), count(*), NULL FROM cadcli
    UNION ALL SELECT 'last_purchase', count(*), count(*), NULL FROM cadcli
    UNION ALL SELECT 'dim_seller', count(*), NULL, count(*) FROM cadven
    UNION ALL SELECT 'customer_branch_bridge', count(*), count(DISTINCT customer_id),
        count(DISTINCT seller_id) FROM bridge""")


def star_model_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Refresh the star schema (two fact tables, four dimensions) and summarize the stored tables."""
    model = BusinessModel.read(spark, data_dir)
    tables = refresh_star(
        spark, model, target or new_scratch_path(spark, "star"), loaded_at
    )
    summaries = union_by_name(
        summarize_table(name, table) for name, table in tables.items()
    )
    return summaries.drop("sellers").withColumn(
        "loaded_at", tables[REFRESH_STAMP_TABLE].scalar()
    )


STAR_MODEL_REFRESH_SQL = with_ctes(f"""
    SELECT *, TIMESTAMP '{LOAD_TIME}' AS loaded_at FROM (
        SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
            {REVENUE} AS revenue FROM sales
        UNION ALL SELECT 'fact_opportunities', count(*), count(DISTINCT customer_id), NULL FROM export_rows
        UNION ALL SELECT 'dim_customer', count(*), count(*), NULL FROM cadcli
        UNION ALL SELECT 'dim_seller', count(*), NULL, NULL FROM cadven
        UNION ALL SELECT 'dim_calendar', count(*), NULL, NULL FROM ({DIM_CALENDAR_SQL})
        UNION ALL SELECT 'dim_branch', count(*), NULL, NULL FROM ({DIM_BRANCH_SQL})
        UNION ALL SELECT 'refresh_stamp', 1, NULL, NULL)""")


_SLICERS = {
    "group": Slicer("dim_customer", "customer_group = 'FRANQUIA'"),
    "seller": Slicer("dim_seller", "seller_blocked = 0"),
    "branch": Slicer("dim_branch", "branch_id = 2"),
    "cycle": Slicer("dim_calendar", "cycle_label = '2025/26'"),
    "portal_state": Slicer("fact_opportunities", "portal_state = 'GO'"),
}


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both fact tables unfiltered, under each of the five slicers, and with all five combined."""
    slices = {"none": [], **{name: [slicer] for name, slicer in _SLICERS.items()}}
    slices["combined"] = list(_SLICERS.values())
    return compare_slices(
        build_star_schema(BusinessModel.read(spark, data_dir)), slices
    )


STAR_SLICE_SQL = with_ctes(
    f"""
    SELECT * FROM (
        SELECT slice, count(invoice_id) AS invoices, {REVENUE} AS revenue,
            {CHANNEL_REVENUE} AS channel_revenue
        FROM slice_names LEFT JOIN sliced_sales ON passes[slice] GROUP BY slice
    ) JOIN (
        SELECT slice, count(reached) AS users, count(*) FILTER (reached = 1) AS unregistered_users
        FROM slice_names LEFT JOIN sliced_users ON passes[slice] GROUP BY slice
    ) USING (slice)""",
    slice_names="""
        SELECT unnest(['none', 'group', 'seller', 'branch', 'cycle', 'portal_state', 'combined']) AS slice""",
    sliced_sales="""
        SELECT invoice_id, amount, is_channel, customer_group = 'FRANQUIA' AS g, seller_blocked = 0 AS s,
            branch_id = 2 AS b, issue_date BETWEEN '2025-07-01' AND '2026-06-30' AS c,
            MAP {'none': true, 'group': g, 'seller': s, 'branch': b, 'cycle': c, 'portal_state': true,
                 'combined': g AND s AND b AND c} AS passes
        FROM sales JOIN customer_details USING (customer_id) LEFT JOIN seller_details USING (seller_id)""",
    sliced_users="""
        SELECT reached, customer_group = 'FRANQUIA' AS g, seller_blocked = 0 AS s, uf = 'GO' AS b,
            MAP {'none': true, 'group': g, 'seller': s, 'branch': b, 'cycle': true, 'portal_state': b,
                 'combined': g AND s AND b} AS passes
        FROM portal_users""",
)


def report_page_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the report page tables for every slicer selection and return an index with their totals."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "report-pages")
    return build_page_index(
        write_report_pages(build_base_tables(model), target, model.rules)
    )
