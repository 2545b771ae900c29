"""Revenue uplift from channel adoption, estimated by matched difference-in-differences.

An adopter's change in revenue around the month of its first channel sale is compared with that of its controls
(*peers*): customers who also bought in that month, had similar prior revenue and purchase frequency, had the
same portal status, and did not use the channel at any point up to the end of the window. The adoption month
itself is excluded, because both groups bought in it by construction.

Controls are selected by coarsened exact matching (Iacus, King and Porro, "Causal inference without balance
checking", 2012), so adopters are compared with stratum means and no pairs are formed. The estimate is causal
only under the parallel trends assumption: without the channel, adopters would have changed like their controls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelwise import labels
from channelwise.functions.columns import alias_columns, coalesce_label
from channelwise.functions.dates import (
    cycle_label,
    cycle_start_year,
    month_index,
    month_start,
)
from channelwise.model.accounts import summarize_account_history
from channelwise.model.business import BusinessModel
from channelwise.operators.joins import lookup_join
from channelwise.operators.subtotals import aggregate_levels
from channelwise.reports.measures import aggregate_by_buyer
from channelwise.sources.scratch import checkpoint

_CONTROL_MATCH_COLUMNS = ["month", "revenue_band", "frequency_band", "portal_standing"]

# Standard normal critical value for a 95% confidence interval.
_Z_SCORE_95 = 1.96


def channel_revenue_uplift(model: BusinessModel, months: int = 6) -> DataFrame:
    """Estimate the revenue uplift per adopter in the ``months`` after adoption, by adoption cycle and overall.

    ``adopters`` counts those with that many months of data before and after adoption. Amounts are averaged over
    ``matched_adopters``, the subset with at least one control. A customer can be a control in many months, so
    the standard error is clustered by customer.
    """
    panel = checkpoint(_build_customer_month_panel(model, months))
    strata = panel.groupBy(_CONTROL_MATCH_COLUMNS).agg(
        *alias_columns(
            group_adopters="count_if(adopts)",
            peers="count_if(NOT adopts)",
            peer_change="try_divide(sum(if(adopts, 0, after - before)), count_if(NOT adopts))",
        )
    )
    with_strata = lookup_join(
        panel,
        strata.where("group_adopters > 0"),
        _CONTROL_MATCH_COLUMNS,
        "inner",
        "customer_id",
    )
    # ``surprise`` is the residual: a row's change minus its controls' mean change. Uplift is its mean over adopters.
    residuals = with_strata.withColumn(
        "cycle", cycle_start_year("month", model.rules.cycle_start_month)
    ).select(
        "*",
        *alias_columns(
            adoption_cycle=cycle_label("cycle"),
            matched="int(adopts AND peers > 0)",
            surprise="coalesce(after - before - peer_change, 0) / 100",
        ),
    )
    # ``influence`` is a customer's total contribution to the estimate, both as an adopter and as a control.
    per_customer = aggregate_levels(
        residuals,
        ["customer_id"],
        {"cycle": ["adoption_cycle"], "total": []},
        alias_columns(
            adopters="count_if(adopts)",
            matched="sum(matched)",
            is_peer="max(NOT adopts)",
            before="sum(matched * before) / 100",
            after="sum(matched * after) / 100",
            channel_after="sum(matched * channel_after) / 100",
            gain="sum(matched * surprise)",
            influence="sum(if(adopts, surprise, -surprise * group_adopters / peers))",
        ),
    )
    return _aggregate_uplift_estimates(per_customer)


def _build_customer_month_panel(model: BusinessModel, months: int) -> DataFrame:
    """Return one row per adoption or eligible control customer-month, with its covariates and outcomes."""

    def window_sum(column: str, frame: str) -> str:
        window = f"PARTITION BY customer_id ORDER BY month_no RANGE BETWEEN {frame}"
        return f"coalesce(sum({column}) OVER ({window}), 0)"

    pre_frame = f"{months:d} PRECEDING AND 1 PRECEDING"
    post_frame = f"1 FOLLOWING AND {months:d} FOLLOWING"
    account_history = summarize_account_history(model.tables["portal_history"])
    portal_customers = lookup_join(
        model.customers, account_history, ["tax_id"], "inner", spread_by="customer_id"
    )
    monthly_totals = aggregate_by_buyer(
        model.sales_history, month_start("issue_date").alias("month")
    )
    panel = monthly_totals.join(portal_customers, "customer_id", "left").withColumn(
        "month_no", month_index("month")
    )
    panel = panel.select(
        "*",
        *alias_columns(
            before=window_sum("cents", pre_frame),
            after=window_sum("cents", post_frame),
            channel_after=window_sum("channel_cents", post_frame),
            invoices_so_far=window_sum(
                "invoices", f"{months:d} PRECEDING AND CURRENT ROW"
            ),
            adoption_no="min(if(channel_invoices > 0, month_no, NULL)) OVER (PARTITION BY customer_id)",
        ),
    )
    date_range = model.movements.selectExpr(
        "struct(min(issue_date) AS start, max(issue_date) AS stop)"
    ).scalar()
    has_full_window = f"add_months(month, {-months:d}) >= trunc(span.start, 'month')"
    has_full_window += f" AND add_months(month, {months:d}) <= span.stop"
    is_eligible = f"adoption_no IS NULL OR adoption_no = month_no OR adoption_no > month_no + {months:d}"
    return (
        panel.withColumn("span", date_range)
        .where(F.expr(has_full_window) & F.expr(is_eligible))
        .select(
            "customer_id",
            "month",
            "before",
            "after",
            "channel_after",
            *alias_columns(
                adopts="adoption_no <=> month_no",
                revenue_band="floor(log2(1 + greatest(before, 0)))",
                frequency_band="floor(log2(invoices_so_far))",
                portal_standing="if(first_integrated < month, 2, if(first_seen < month, 1, 0))",
            ),
        )
    )


def _aggregate_uplift_estimates(per_customer: DataFrame) -> DataFrame:
    def mean_per_adopter(expr: str) -> str:
        return f"try_divide(sum({expr}), sum(matched))"

    uplift = mean_per_adopter("gain")
    # The sum of (influence - uplift * matched) squared, expanded algebraically to avoid a second pass.
    sum_of_squares = f"sum(pow(influence, 2)) - {uplift} * (2 * sum(influence * matched) - sum(gain))"
    standard_error = f"if(sum(matched) > 1, sqrt(greatest({sum_of_squares}, 0)) / sum(matched), NULL)"
    metrics = {
        "revenue_before": mean_per_adopter("before"),
        "revenue_after": mean_per_adopter("after"),
        "channel_revenue_after": mean_per_adopter("channel_after"),
        "expected_without_channel": mean_per_adopter("after - gain"),
        "uplift": uplift,
        "standard_error": standard_error,
        "uplift_low": f"{uplift} - {_Z_SCORE_95} * {standard_error}",
        "uplift_high": f"{uplift} + {_Z_SCORE_95} * {standard_error}",
        "uplift_pct": "100 * try_divide(sum(gain), sum(after - gain))",
    }
    estimates = per_customer.groupBy("adoption_cycle").agg(
        *alias_columns(
            adopters="sum(adopters)",
            matched_adopters="sum(matched)",
            peer_customers="count_if(is_peer)",
        ),
        *alias_columns(**{name: f"round({expr}, 2)" for name, expr in metrics.items()}),
    )
    return estimates.withColumn(
        "adoption_cycle", coalesce_label("adoption_cycle", labels.TOTAL)
    )
