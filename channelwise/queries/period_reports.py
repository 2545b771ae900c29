"""Time-series and period-over-period queries for sales and channel adoption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelwise.model.business import BusinessModel
from channelwise.queries.sql_terms import (
    BUYERS,
    CHANNEL_BUYERS,
    CHANNEL_INVOICES,
    CHANNEL_REVENUE,
    CHANNEL_SHARE,
    REVENUE,
    money_sql,
    with_ctes,
)
from channelwise.reports import adoption, periods, switching

CLOSING_DATE = date(2026, 7, 1)

_SELLER_MONTHS = f"""
    SELECT seller_id, month, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue
    FROM sales GROUP BY GROUPING SETS ((seller_id, month), (month))"""
_ALL_MONTHS = """
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM sales"""
_ADOPTERS = """
    SELECT customer_id, min(issue_date) AS adopted_on, min(month) AS cohort_month
    FROM sales_history WHERE is_channel = 1 GROUP BY customer_id"""


def _percent_change_sql(metric: str) -> str:
    return f"100 * (t.{metric} - p.{metric})::DOUBLE / nullif(p.{metric}, 0)::DOUBLE"


def yearly_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and channel share between the current and previous rolling years."""
    model = BusinessModel.read(spark, data_dir)
    return periods.yearly_channel_summary(model.sales, model.anchor)


YEARLY_CHANNEL_SUMMARY_SQL = with_ctes(f"""
    SELECT if(issue_date > (SELECT year_ago FROM anchor), 'Ano atual', 'Ano anterior') AS period,
        count(*) AS invoices, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue,
        try_cast((100 * {CHANNEL_SHARE})::DECIMAL(28,10) AS DECIMAL(5,2)) AS channel_pct,
        {CHANNEL_BUYERS} AS channel_buyers
    FROM sales GROUP BY period""")


def fixed_day_summary(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute revenue and channel share for two 365-day periods directly from the raw invoices."""
    return periods.fixed_day_summary(
        BusinessModel.read(spark, data_dir).valid_sales, as_of
    )


FIXED_DAY_SUMMARY_SQL = with_ctes(f"""
    SELECT if(issue_date >= DATE '{CLOSING_DATE}' - 365, 'Ano atual', 'Ano anterior') AS period,
        count(*) AS invoices, sum(vlr_totalnota) AS revenue,
        sum(is_channel * vlr_totalnota) AS channel_revenue,
        coalesce(channel_revenue / nullif(revenue, 0), 0) AS channel_share
    FROM valid_sales WHERE issue_date >= DATE '{CLOSING_DATE}' - 730 GROUP BY period""")


def monthly_channel_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly channel buyers and revenue, to distinguish higher spend from a larger buyer base."""
    return periods.monthly_buyers(BusinessModel.read(spark, data_dir).sales)


MONTHLY_CHANNEL_BUYERS_SQL = with_ctes(
    f"""
    SELECT month, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue, {BUYERS} AS buyers,
        {CHANNEL_BUYERS} AS channel_buyers, {CHANNEL_SHARE} AS channel_share,
        channel_revenue::DOUBLE / nullif(channel_buyers, 0) AS revenue_per_channel_buyer
    FROM all_months LEFT JOIN sales USING (month) GROUP BY month""",
    all_months=_ALL_MONTHS,
)


def cycle_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each July-to-June cycle with the previous one, per branch and overall."""
    model = BusinessModel.read(spark, data_dir)
    return periods.cycle_variation(model.sales, model.rules)


CYCLE_VARIATION_SQL = with_ctes(
    f"""
    SELECT t.*, {_percent_change_sql("revenue")} AS revenue_change_pct,
        {_percent_change_sql("channel_revenue")} AS channel_change_pct,
        {_percent_change_sql("channel_ticket")} AS ticket_change_pct,
        100 * (t.channel_share - p.channel_share) AS share_change_points,
        t.channel_buyers - p.channel_buyers AS buyers_change
    FROM cycles t
    LEFT JOIN cycles p ON p.branch = t.branch AND p.cycle_start_year = t.cycle_start_year - 1""",
    cycles=f"""
        SELECT coalesce(s.branch, 'Total') AS branch, cycle_start_year, {REVENUE} AS revenue,
            {CHANNEL_REVENUE} AS channel_revenue, {CHANNEL_SHARE} AS channel_share,
            {CHANNEL_BUYERS} AS channel_buyers,
            channel_revenue::DOUBLE / nullif({CHANNEL_INVOICES}, 0) AS channel_ticket
        FROM sales s GROUP BY GROUPING SETS ((s.branch, cycle_start_year), (cycle_start_year))""",
)


def same_month_prior_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the previous cycle, per seller and overall."""
    seller_months = periods.aggregate_seller_months(
        BusinessModel.read(spark, data_dir).sales
    )
    return periods.same_month_prior_cycle(seller_months, ["seller_id"])


SAME_MONTH_PRIOR_CYCLE_SQL = with_ctes(
    f"""
    SELECT t.*, p.revenue AS prior_revenue, p.channel_revenue AS prior_channel_revenue,
        {_percent_change_sql("revenue")} AS revenue_change_pct, {_percent_change_sql("channel_revenue")} AS channel_change_pct
    FROM seller_months t LEFT JOIN seller_months p
        ON p.seller_id IS NOT DISTINCT FROM t.seller_id AND p.month = t.month - INTERVAL 12 MONTH""",
    seller_months=_SELLER_MONTHS,
)


def cycle_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle-to-date and year-to-date revenue by month, per seller and overall."""
    model = BusinessModel.read(spark, data_dir)
    return periods.cycle_to_date(
        periods.aggregate_seller_months(model.sales), ["seller_id"], model.rules
    )


CYCLE_TO_DATE_SQL = with_ctes(
    """
    SELECT * EXCLUDE (channel_revenue), (sum(revenue) OVER in_cycle)::DECIMAL(18,2) AS cycle_revenue,
        (sum(channel_revenue) OVER in_cycle)::DECIMAL(18,2) AS cycle_channel_revenue,
        (sum(revenue) OVER in_year)::DECIMAL(18,2) AS year_revenue
    FROM filled WINDOW in_cycle AS (PARTITION BY seller_id, cycle_start_year ORDER BY month),
        in_year AS (PARTITION BY seller_id, year(month) ORDER BY month)""",
    seller_months=_SELLER_MONTHS,
    all_months=_ALL_MONTHS,
    grid="""
        SELECT seller_id, unnest((SELECT list(month) FROM all_months)) AS month
        FROM (SELECT DISTINCT seller_id FROM seller_months)""",
    filled="""
        SELECT g.*, (year(g.month) - (month(g.month) < 7)::INT)::INT AS cycle_start_year,
            ((month(g.month) + 5) % 12 + 1)::INT AS cycle_month_no,
            coalesce(revenue, 0) AS revenue, coalesce(channel_revenue, 0) AS channel_revenue
        FROM grid g LEFT JOIN seller_months m
            ON m.seller_id IS NOT DISTINCT FROM g.seller_id AND m.month = g.month""",
)


def channel_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of channel share from its linear trend, per seller and overall."""
    model = BusinessModel.read(spark, data_dir)
    seller_months = periods.aggregate_seller_months(model.sales)
    return periods.channel_share_forecast(
        seller_months, ["seller_id"], model.anchor, model.rules
    )


CHANNEL_SHARE_FORECAST_SQL = with_ctes(
    """
    SELECT seller_id, ((SELECT date_trunc('month', latest) FROM anchor) + to_months(x))::DATE AS month,
        points, least(greatest(intercept + slope * x, 0), 1) AS forecast_share
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS x FROM trends)""",
    seller_months=_SELLER_MONTHS,
    trends="""
        SELECT seller_id, count(*)::INT AS points,
            regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM (SELECT seller_id, datediff('month', (SELECT latest FROM anchor), month) AS x,
                  channel_revenue::DOUBLE / revenue::DOUBLE AS y
              FROM seller_months WHERE revenue > 0 AND month > (SELECT window_start FROM anchor))
        GROUP BY seller_id HAVING count(*) >= 6""",
)


def rolling_channel_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 12-month buyers, channel buyers and channel share for each day."""
    return periods.rolling_buyers(BusinessModel.read(spark, data_dir).sales_history)


ROLLING_CHANNEL_BUYERS_SQL = with_ctes(
    f"""
    SELECT day, {BUYERS} AS buyers, {CHANNEL_BUYERS} AS channel_buyers, {REVENUE} AS revenue,
        {CHANNEL_REVENUE} AS channel_revenue, {CHANNEL_SHARE} AS channel_share
    FROM all_days LEFT JOIN sales_history ON issue_date > day - INTERVAL 12 MONTH AND issue_date <= day
    GROUP BY day""",
    all_days="""
        SELECT unnest(generate_series(min(issue_date), max(issue_date), INTERVAL 1 DAY))::DATE AS day
        FROM sales_history""",
)


def channel_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down year-over-year channel growth by gained, lost, expanding and contracting customers."""
    model = BusinessModel.read(spark, data_dir)
    return adoption.channel_growth_sources(model.sales, model.anchor)


CHANNEL_GROWTH_SOURCES_SQL = with_ctes(
    f"""
    SELECT movement, count(*) AS customers, {money_sql("earlier")} AS previous_revenue,
        {money_sql("later")} AS current_revenue, {money_sql("later - earlier")} AS revenue_change
    FROM movers GROUP BY movement""",
    movers=f"""
        SELECT {money_sql("amount", "NOT is_current")} AS earlier,
            {money_sql("amount", "is_current")} AS later,
            CASE WHEN bool_and(is_current) THEN 'gained' WHEN NOT bool_or(is_current) THEN 'lost'
                 WHEN later > earlier THEN 'deepened' ELSE 'reduced' END AS movement
        FROM (SELECT *, issue_date > (SELECT year_ago FROM anchor) AS is_current FROM sales)
        WHERE is_channel = 1 GROUP BY customer_id""",
)


def adoption_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, by month of first channel purchase."""
    model = BusinessModel.read(spark, data_dir)
    return adoption.adoption_cohorts(model.sales_history, model.anchor)


ADOPTION_COHORTS_SQL = with_ctes(
    f"""
    SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, {BUYERS} AS cohort_size,
        {CHANNEL_BUYERS} AS channel_buyers, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue,
        channel_buyers / cohort_size AS retention
    FROM followed LEFT JOIN sales_history USING (customer_id, month) GROUP BY cohort_month, month""",
    adopters=_ADOPTERS,
    followed="""
        SELECT *, unnest(generate_series(cohort_month, (SELECT latest FROM anchor), INTERVAL 1 MONTH))::DATE
            AS month
        FROM adopters""",
)


def adoption_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each adopter's 180 days before its first channel sale with the 180 starting on that date."""
    model = BusinessModel.read(spark, data_dir)
    return adoption.adoption_before_after(model.sales_history, model.movements)


ADOPTION_BEFORE_AFTER_SQL = with_ctes(
    f"""
    SELECT customer_id, adopted_on,
        count(*) FILTER (is_before) AS invoices_before, {money_sql("amount", "is_before")} AS revenue_before,
        count(*) FILTER (is_after) AS invoices_after, {money_sql("amount", "is_after")} AS revenue_after,
        {money_sql("amount", "is_after AND is_channel = 1")} AS channel_revenue_after, is_complete,
        100 * (revenue_after - revenue_before)::DOUBLE / nullif(revenue_before * is_complete, 0)::DOUBLE
            AS change_pct
    FROM around GROUP BY customer_id, adopted_on, is_complete""",
    adopters=_ADOPTERS,
    around="""
        SELECT *, issue_date BETWEEN adopted_on - 180 AND adopted_on - 1 AS is_before,
            issue_date BETWEEN adopted_on AND adopted_on + 179 AS is_after,
            (adopted_on - 180 >= (SELECT earliest::DATE FROM anchor)
             AND adopted_on + 179 <= (SELECT latest::DATE FROM anchor))::INT AS is_complete
        FROM adopters JOIN sales_history USING (customer_id)""",
)


def order_layout_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order layout transitions between each customer's consecutive orders, per cycle."""
    model = BusinessModel.read(spark, data_dir)
    return switching.layout_switching(model.valid_sales, model.customers, model.rules)


ORDER_LAYOUT_SWITCHING_SQL = with_ctes(
    f"""
    SELECT cycle_start_year, from_layout, to_layout, count(*) AS pairs, {BUYERS} AS customers,
        {REVENUE} AS revenue, median(gap)::DOUBLE AS median_gap_days,
        count(*) / sum(count(*)) OVER (PARTITION BY cycle_start_year, from_layout) AS share_of_from
    FROM followed WHERE gap IS NOT NULL GROUP BY cycle_start_year, from_layout, to_layout""",
    followed="""
        SELECT *, coalesce(des_layoutpde, 'Sem layout cadastrado') AS to_layout,
            lag(to_layout) OVER earlier AS from_layout, issue_date - lag(issue_date) OVER earlier AS gap
        FROM sales_history WINDOW earlier AS (PARTITION BY customer_id ORDER BY dat_emissao, invoice_id)""",
)
