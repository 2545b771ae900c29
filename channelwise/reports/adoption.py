"""Channel adoption reports: growth breakdown, cohort retention, before/after comparison and time to activation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, datediff, expr, product, when

from channelwise.functions.columns import first_match, alias_columns
from channelwise.functions.dates import month_start, year_before
from channelwise.functions.money import cents_to_decimal
from channelwise.functions.ratios import change_pct
from channelwise.model.accounts import summarize_account_history
from channelwise.model.sales import Sales
from channelwise.reports.measures import aggregate_by_buyer, count_buyers


def channel_growth_sources(sales: Sales, anchor: Column) -> DataFrame:
    """Break down rolling year-over-year channel growth by gained, lost, expanding and contracting customers."""
    channel_sales = sales.where("by_channel").with_column(
        "is_current", col("issue_date") > year_before(anchor)
    )
    buyer_totals = channel_sales.per_customer(
        before="sum(cents) FILTER (WHERE NOT is_current)",
        now="sum(cents) FILTER (WHERE is_current)",
    )
    growth_category = first_match(
        {"gained": "before IS NULL", "lost": "now IS NULL", "deepened": "now > before"},
        "reduced",
    )
    return buyer_totals.groupBy(growth_category.alias("movement")).agg(
        *alias_columns(
            customers="count(*)",
            previous_revenue=cents_to_decimal("sum(coalesce(before, 0))"),
            current_revenue=cents_to_decimal("sum(coalesce(now, 0))"),
            revenue_change=cents_to_decimal(
                "sum(coalesce(now, 0) - coalesce(before, 0))"
            ),
        )
    )


def adoption_cohorts(sales_history: Sales, anchor: Column) -> DataFrame:
    """Return monthly retention and revenue per cohort, grouping customers by the month of their first channel sale."""
    monthly_totals = aggregate_by_buyer(
        sales_history, month_start("issue_date").alias("month")
    )
    adopters = _add_adoption_period(monthly_totals, "month", "cohort_month").where(
        "month >= cohort_month"
    )
    # Each cohort's map holds at most one entry per calendar month.
    month_map_expr = "map_from_entries(collect_list(struct(month, struct(channel_buyers, cents, channel_cents))))"
    cohort_months = count_buyers(adopters, ["cohort_month", "month"])
    cohorts = cohort_months.groupBy("cohort_month").agg(
        *alias_columns(figures=month_map_expr)
    )
    cohort_calendar = cohorts.withColumn("last_day", anchor.cast("date")).selectExpr(
        "*",
        "posexplode(sequence(cohort_month, last_day, INTERVAL 1 MONTH)) AS (months_since, month)",
    )
    return cohort_calendar.select(
        "cohort_month",
        "months_since",
        *alias_columns(
            cohort_size="figures[cohort_month].channel_buyers",
            channel_buyers="coalesce(figures[month].channel_buyers, 0)",
            revenue=cents_to_decimal("coalesce(figures[month].cents, 0)"),
            channel_revenue=cents_to_decimal(
                "coalesce(figures[month].channel_cents, 0)"
            ),
        ),
    ).withColumn("retention", expr("channel_buyers / cohort_size"))


def adoption_before_after(
    sales_history: Sales, movements: DataFrame, window_days: int = 180
) -> DataFrame:
    """Compare each adopter's purchases in the ``window_days`` before and after their first channel sale.

    The adoption date belongs to the "after" window. ``change_pct`` is null unless the date range of
    ``movements`` fully covers both windows.
    """
    daily_totals = aggregate_by_buyer(sales_history, "issue_date")
    adopters = _add_adoption_period(daily_totals, "issue_date", "adopted_on").where(
        "adopted_on IS NOT NULL"
    )
    is_before = f"datediff(issue_date, adopted_on) BETWEEN {-window_days:d} AND -1"
    is_after = f"datediff(issue_date, adopted_on) BETWEEN 0 AND {window_days - 1:d}"
    totals = adopters.groupBy("customer_id", "adopted_on").agg(
        *alias_columns(
            invoices_before=f"sum(if({is_before}, invoices, 0))",
            cents_before=f"sum(if({is_before}, cents, 0))",
            invoices_after=f"sum(if({is_after}, invoices, 0))",
            cents_after=f"sum(if({is_after}, cents, 0))",
            channel_cents_after=f"sum(if({is_after}, channel_cents, 0))",
        )
    )
    date_range = movements.selectExpr(
        "struct(date(min(issued_at)) AS start, date(max(issued_at)) AS stop)"
    )
    is_complete = expr(
        f"adopted_on BETWEEN covered.start + {window_days:d} AND covered.stop - {window_days - 1:d}"
    )
    return totals.withColumn("covered", date_range.scalar()).select(
        "customer_id",
        "adopted_on",
        "invoices_before",
        *alias_columns(revenue_before=cents_to_decimal("cents_before")),
        "invoices_after",
        *alias_columns(
            revenue_after=cents_to_decimal("cents_after"),
            channel_revenue_after=cents_to_decimal("channel_cents_after"),
            is_complete=is_complete.cast("int"),
            change_pct=when(is_complete, change_pct("cents_after", "cents_before")),
        ),
    )


def activation_wait_curve(
    history: DataFrame, customers: DataFrame, adoption: DataFrame, anchor: Column
) -> DataFrame:
    """Estimate the share of customers with a channel purchase by days since integration (Kaplan-Meier).

    Customers without a channel purchase are right-censored at ``anchor``. Those already integrated in the
    first export are excluded because their integration date is unknown. The unpartitioned windows only
    process one row per ``wait_days`` value.
    """
    first_export = history.selectExpr("min(exported_on)").scalar()
    end_date = anchor.cast("date")
    start_dates = summarize_account_history(history).selectExpr(
        "tax_id", "first_integrated AS start"
    )
    customer_ids = customers.groupBy("tax_id").agg(
        *alias_columns(customer_id="min(customer_id)")
    )
    integrated = start_dates.where(
        (col("start") > first_export) & (col("start") <= end_date)
    ).join(customer_ids, "tax_id")
    cohort = integrated.join(adoption, "customer_id", "left").where(
        "(adopted_on <= start) IS NOT TRUE"
    )
    event_counts = cohort.groupBy(
        datediff(coalesce("adopted_on", end_date), "start").alias("wait_days")
    ).agg(
        *alias_columns(
            activated="count(adopted_on)", still_waiting="count_if(adopted_on IS NULL)"
        )
    )
    at_risk = "sum(activated + still_waiting) OVER (ORDER BY wait_days DESC)"
    risk_table = event_counts.select(
        "wait_days", *alias_columns(at_risk=at_risk), "activated", "still_waiting"
    )
    survival_prob = product(expr("1 - activated / at_risk")).over(
        Window.orderBy("wait_days")
    )
    return risk_table.withColumn("activated_share", 1 - survival_prob)


def _add_adoption_period(
    totals: DataFrame, period_col: str, output_col: str
) -> DataFrame:
    """Add each customer's first period with a channel sale. Expects one row per customer and period."""
    first_period_expr = f"min(if(channel_invoices > 0, {period_col}, NULL)) OVER (PARTITION BY customer_id)"
    return totals.withColumn(output_col, expr(first_period_expr))
