"""Period-over-period reports: rolling years, commercial cycles, months and trailing windows.

Every window function here runs over per-period aggregates, so a window partition holds at most one row
per calendar day regardless of sales volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    first,
    lead,
    struct,
    trunc,
    year,
)

from channelwise import labels
from channelwise.functions.columns import first_match, alias_columns, coalesce_label
from channelwise.functions.dates import (
    cycle_month_no,
    cycle_start_year,
    timestamp_ntz_literal,
    month_index,
    month_start,
    months_before,
    year_before,
)
from channelwise.functions.money import cents_to_decimal
from channelwise.functions.ratios import change_pct, safe_ratio
from channelwise.model.sales import Sales, branch_name, filter_trailing_window
from channelwise.operators.subtotals import explode_records
from channelwise.reports.measures import (
    aggregate_by_buyer,
    count_buyers,
    measure_columns,
    roll_up,
)
from channelwise.rules import DEFAULT_RULES, Rules

_CYCLE_MEASURES = [
    "revenue",
    "channel_revenue",
    "channel_share",
    "channel_buyers",
    "channel_ticket",
]


def rolling_year_period(anchor: Column) -> Column:
    """Return a sale's ``period`` label: the rolling year ending at the anchor, or the previous one."""
    is_current = col("issue_date") > year_before(anchor)
    return first_match({labels.CURRENT_YEAR: is_current}, labels.PREVIOUS_YEAR)


def yearly_channel_summary(sales: Sales, anchor: Column) -> DataFrame:
    """Summarize revenue, channel share and channel buyers for the current and previous rolling years."""
    return summarize_years(
        aggregate_by_buyer(sales, rolling_year_period(anchor).alias("period"))
    )


def summarize_years(totals: DataFrame) -> DataFrame:
    """Build ``yearly_channel_summary`` from totals per customer and ``period``."""
    measures = measure_columns(
        "invoices", "revenue", "channel_revenue", "channel_pct", "channel_buyers"
    )
    return count_buyers(totals, ["period"]).select("period", *measures)


def fixed_year_starts(as_of: date) -> tuple[Column, Column]:
    """Return the starts of the current and previous 365-day periods, counting back from the first of the month."""
    first_day = as_of.replace(day=1)
    return timestamp_ntz_literal(
        first_day - timedelta(days=365)
    ), timestamp_ntz_literal(first_day - timedelta(days=2 * 365))


def fixed_day_summary(valid_sales: DataFrame, as_of: date) -> DataFrame:
    """Compute unrounded revenue and channel share for two 365-day periods, bypassing the model as a cross-check."""
    current_start, previous_start = fixed_year_starts(as_of)
    period = first_match(
        {labels.CURRENT_YEAR: col("issued_at") >= current_start}, labels.PREVIOUS_YEAR
    )
    agg_exprs = alias_columns(
        invoices="count(*)",
        revenue="sum(raw_amount)",
        channel_revenue="sum(if(by_channel, raw_amount, 0))",
    )
    totals = (
        filter_trailing_window(valid_sales, previous_start)
        .groupBy(period.alias("period"))
        .agg(*agg_exprs)
    )
    return totals.withColumn("channel_share", safe_ratio("channel_revenue", "revenue"))


def monthly_buyers(sales: Sales) -> DataFrame:
    """Return revenue and buyer counts for every month from the first sale to the last, including empty months."""
    totals = count_buyers(aggregate_by_buyer(sales, _sale_month()), ["month"])
    return _fill_missing_periods(totals, "month", "1 MONTH").select(
        "month",
        *measure_columns("revenue", "channel_revenue", "buyers", "channel_buyers"),
        *measure_columns("channel_share", "revenue_per_channel_buyer"),
    )


def cycle_variation(sales: Sales, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute cycle-over-cycle changes per branch and overall. Changes are null for the first cycle."""
    keys = alias_columns(
        branch=branch_name("branch_id", rules),
        cycle_start_year=cycle_start_year("issue_date", rules.cycle_start_month),
    )
    levels = {"branch": ["branch"], "total": []}
    totals = count_buyers(
        aggregate_by_buyer(sales, *keys), ["cycle_start_year"], levels
    )
    return compare_cycles(totals, ["branch"]).withColumn(
        "branch", coalesce_label("branch", labels.TOTAL)
    )


def compare_cycles(cycle_totals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compare totals and buyers per ``cycle_start_year`` with the prior cycle in the same group."""
    metrics = cycle_totals.select(
        *group_cols,
        "cycle_start_year",
        "cents",
        "channel_cents",
        *measure_columns(*_CYCLE_MEASURES),
    )
    return _join_prior_period(metrics, group_cols, col("cycle_start_year"), 1).select(
        *group_cols,
        "cycle_start_year",
        *_CYCLE_MEASURES,
        *alias_columns(
            revenue_change_pct=change_pct("cents", "prior.cents"),
            channel_change_pct=change_pct("channel_cents", "prior.channel_cents"),
            ticket_change_pct=change_pct("channel_ticket", "prior.channel_ticket"),
            share_change_points="100 * (channel_share - prior.channel_share)",
            buyers_change="channel_buyers - prior.channel_buyers",
        ),
    )


def aggregate_seller_months(sales: Sales) -> DataFrame:
    """Aggregate each month with sales by ``seller_id``, adding an all-seller total with a null ``seller_id``."""
    totals = aggregate_by_buyer(sales, "seller_id", _sale_month())
    return roll_up(totals, ["month"], {"seller": ["seller_id"], "total": []}).drop(
        "level"
    )


def same_month_prior_cycle(
    monthly_totals: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compare monthly totals with those from exactly twelve months earlier in the same group."""
    return _join_prior_period(
        monthly_totals, group_cols, month_index("month"), 12
    ).select(
        *group_cols,
        "month",
        *measure_columns("revenue", "channel_revenue"),
        *alias_columns(
            prior_revenue=cents_to_decimal("prior.cents"),
            prior_channel_revenue=cents_to_decimal("prior.channel_cents"),
            revenue_change_pct=change_pct("cents", "prior.cents"),
            channel_change_pct=change_pct("channel_cents", "prior.channel_cents"),
        ),
    )


def cycle_to_date(
    monthly_totals: DataFrame, group_cols: list[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute cycle-to-date and year-to-date running totals, with a row for every group and month."""
    # Each group's map has at most one entry per month in the window; the month range is a one-row aggregate of them.
    series = monthly_totals.groupBy(*group_cols).agg(
        *alias_columns(
            totals="map_from_entries(collect_list(struct(month, struct(cents, channel_cents))))"
        )
    )
    month_range = "sequence(min(array_min(map_keys(totals))), max(array_max(map_keys(totals))), INTERVAL 1 MONTH)"
    with_range = series.withColumn("span", series.selectExpr(month_range).scalar())
    filled = with_range.withColumn("month", explode("span")).select(
        *group_cols,
        "month",
        *alias_columns(
            cycle_start_year=cycle_start_year("month", rules.cycle_start_month),
            cents="coalesce(totals[month].cents, 0)",
            channel_cents="coalesce(totals[month].channel_cents, 0)",
        ),
    )
    cycle_window = Window.partitionBy(*group_cols, "cycle_start_year").orderBy("month")
    year_window = Window.partitionBy(*group_cols, year("month")).orderBy("month")
    running_totals = {
        "cycle_cents": F.sum("cents").over(cycle_window),
        "cycle_channel_cents": F.sum("channel_cents").over(cycle_window),
        "year_cents": F.sum("cents").over(year_window),
    }
    return filled.withColumns(running_totals).select(
        *group_cols,
        "month",
        "cycle_start_year",
        *alias_columns(
            cycle_month_no=cycle_month_no("month", rules.cycle_start_month),
            revenue=cents_to_decimal("cents"),
            cycle_revenue=cents_to_decimal("cycle_cents"),
            cycle_channel_revenue=cents_to_decimal("cycle_channel_cents"),
            year_revenue=cents_to_decimal("year_cents"),
        ),
    )


def channel_share_forecast(
    monthly_totals: DataFrame,
    group_cols: list[str],
    anchor: Column,
    rules: Rules = DEFAULT_RULES,
    horizon: int = 6,
    min_points: int = 6,
) -> DataFrame:
    """Forecast each group's monthly channel share after the anchor using least-squares linear regression.

    The first month of the window is excluded, as it may contain only a few hours of sales.
    """
    partial_month = trunc(
        months_before(anchor, rules.window_months).cast("date"), "month"
    )
    points = monthly_totals.where(
        (col("cents") > 0) & (col("month") > partial_month)
    ).select(
        *group_cols, *alias_columns(x=month_index("month"), y="channel_cents / cents")
    )
    regression_aggs = alias_columns(
        points="int(count(*))",
        slope="regr_slope(y, x)",
        mean_x="avg(x)",
        mean_y="avg(y)",
    )
    trends = (
        points.groupBy(*group_cols)
        .agg(*regression_aggs)
        .where(col("points") >= min_points)
    )
    with_offsets = trends.selectExpr(
        "*", f"explode(sequence(1, {horizon:d})) AS months_ahead"
    )
    future_months = with_offsets.withColumn(
        "month", add_months(trunc(anchor.cast("date"), "month"), "months_ahead")
    )
    return future_months.withColumn("x", month_index("month")).select(
        *group_cols,
        "month",
        "points",
        *alias_columns(
            forecast_share="least(greatest(mean_y + slope * (x - mean_x), 0), 1)"
        ),
    )


def rolling_buyers(sales: Sales) -> DataFrame:
    """Compute exact distinct buyers and revenue over the trailing twelve months for every day.

    Instead of exploding each sale into 365 windows, each customer purchase day emits a positive delta when it
    enters the window and a negative one when it expires. Its buyer count ends at expiry or at the customer's
    next purchase day, whichever is first, so one running sum over the days gives every distinct count.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("issue_date")
    purchase_days = aggregate_by_buyer(sales, "issue_date").select(
        "*",
        *alias_columns(
            # 29 February is still inside the window ending on the next 28 February.
            leaves_on="add_months(issue_date, 12) + int(month(issue_date) = 2 AND day(issue_date) = 29)",
            next_sale=lead("issue_date").over(customer_window),
            next_channel_sale=expr(
                "lead(if(channel_invoices > 0, issue_date, NULL)) IGNORE NULLS"
                " OVER (PARTITION BY customer_id ORDER BY issue_date)"
            ),
        ),
    )

    def build_delta(
        day: str, sales: int = 0, buyers: int = 0, channel_buyers: int = 0
    ) -> dict[str, str]:
        return {
            "day": day,
            "sale_days": str(max(sales, 0)),
            "cents": f"{sales} * cents",
            "channel_cents": f"{sales} * channel_cents",
            "buyers": str(buyers),
            "channel_buyers": f"{channel_buyers} * int(channel_invoices > 0)",
        }

    deltas = purchase_days.select(
        explode_records(
            build_delta("issue_date", sales=1, buyers=1, channel_buyers=1),
            build_delta("leaves_on", sales=-1),
            build_delta("least(leaves_on, next_sale)", buyers=-1),
            build_delta("least(leaves_on, next_channel_sale)", channel_buyers=-1),
        )
    )
    measure_cols = deltas.columns[1:]
    daily_deltas = _fill_missing_periods(
        deltas.groupBy("day").agg(*(F.sum(c).alias(c) for c in measure_cols)),
        "day",
        "1 DAY",
    )
    cumulative_window = Window.orderBy("day")
    running_totals = daily_deltas.select(
        "day",
        *(
            F.sum(measure).over(cumulative_window).alias(measure)
            for measure in measure_cols
        ),
        *alias_columns(last_sale="max(if(sale_days > 0, day, NULL)) OVER ()"),
    )
    return running_totals.where("day <= last_sale").select(
        "day",
        *measure_columns(
            "buyers", "channel_buyers", "revenue", "channel_revenue", "channel_share"
        ),
    )


def _sale_month() -> Column:
    return month_start("issue_date").alias("month")


def _join_prior_period(
    totals: DataFrame, group_cols: list[str], period_index: Column, offset: int
) -> DataFrame:
    """Add ``prior``, the group's row exactly ``offset`` periods earlier; ``lag`` would be wrong across gaps."""
    prior_window = (
        Window.partitionBy(*group_cols)
        .orderBy(period_index)
        .rangeBetween(-offset, -offset)
    )
    return totals.withColumn("prior", first(struct(*totals.columns)).over(prior_window))


def _fill_missing_periods(
    totals: DataFrame, period_col: str, interval: str
) -> DataFrame:
    """Zero-fill the periods missing between the first and last rows of a single time series."""
    next_period = f"lead({period_col}) OVER (ORDER BY {period_col})"
    ranges = totals.withColumn(
        "_until", expr(f"coalesce({next_period} - INTERVAL {interval}, {period_col})")
    )
    periods = ranges.withColumn(
        "_period", expr(f"explode(sequence({period_col}, _until, INTERVAL {interval}))")
    )
    measure_exprs = {
        name: f"if(_period = {period_col}, {name}, 0)"
        for name in totals.columns
        if name != period_col
    }
    return periods.select(
        *alias_columns(**measure_exprs), *alias_columns(**{period_col: "_period"})
    )
