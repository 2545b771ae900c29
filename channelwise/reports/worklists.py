"""Ranked customer worklists for each seller.

Rows without a seller form one heavily skewed group, often the largest by far, so all lists are numbered
with ``add_row_numbers`` rather than with a window partitioned by seller.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, desc, expr, lit

from channelwise import labels
from channelwise.functions.columns import alias_columns
from channelwise.functions.dates import months_before, year_before
from channelwise.functions.money import cents_to_decimal
from channelwise.model.opportunities import IS_BLOCKED, IS_OPEN, filter_eligible_users
from channelwise.operators.ranking import add_row_numbers
from channelwise.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class PlanFilter:
    """Allowed values for each action plan column; an empty sequence leaves that column unfiltered."""

    branch_id: Sequence[int] = ()
    supervisor_id: Sequence[int] = ()
    seller_id: Sequence[int] = ()
    portal_state: Sequence[str] = ()
    funnel_state: Sequence[str] = ()
    priority: Sequence[str] = ()

    def apply(self, opportunities: DataFrame) -> DataFrame:
        """Return the opportunities that match every filter."""
        for column in fields(self):
            if allowed_values := getattr(self, column.name):
                opportunities = opportunities.where(
                    col(column.name).isin(*allowed_values)
                )
        return opportunities


NO_PLAN_FILTER = PlanFilter()


def action_plan(
    opportunities: DataFrame, plan_filter: PlanFilter = NO_PLAN_FILTER
) -> DataFrame:
    """Filter the opportunities fact and number each seller's rows, highest priority first."""
    filtered = plan_filter.apply(opportunities).withColumn(
        "portal_name", expr("nullif(portal_name, '')")
    )
    priority_rank = array_position(lit(list(labels.PRIORITIES)), col("priority"))
    order_by = [
        priority_rank,
        asc_nulls_last("tax_id"),
        "action",
        asc_nulls_last("portal_name"),
    ]
    # A seller has one supervisor, so the extra key doesn't affect numbering; it only keeps each team's rows together.
    return add_row_numbers(filtered, order_by, within=["supervisor_id", "seller_id"])


def plan_workload(plan: DataFrame) -> DataFrame:
    """Count a plan's users, distinct customers and distinct sellers per supervisor, action and priority."""
    return plan.groupBy("supervisor_id", "action", "priority").agg(
        *alias_columns(
            users="count(*)",
            customers="count(DISTINCT customer_id)",
            sellers="count(DISTINCT seller_id)",
        )
    )


def high_priority_targets(users: DataFrame) -> DataFrame:
    """Return each distinct customer, branch and seller with an eligible user who is still an open opportunity."""
    return (
        filter_eligible_users(users)
        .where(IS_OPEN)
        .select("customer_id", "branch_id", "seller_id")
        .distinct()
    )


def opportunity_sizing(
    users: DataFrame, valid_sales: DataFrame, anchor: Column
) -> DataFrame:
    """Rank each seller's high-priority customers by off-channel revenue over the trailing year."""
    join_keys = ["customer_id", "branch_id"]
    targets = high_priority_targets(users)
    off_channel_sales = valid_sales.where(
        ~col("by_channel") & (col("issue_date") > year_before(anchor))
    )
    target_revenue = targets.join(
        off_channel_sales.groupBy(join_keys).agg(*alias_columns(cents="sum(cents)")),
        join_keys,
        "left",
    ).select(
        *join_keys,
        "seller_id",
        *alias_columns(off_channel_revenue=cents_to_decimal("coalesce(cents, 0)")),
    )
    order_by = [desc("off_channel_revenue"), "customer_id", asc_nulls_last("branch_id")]
    return add_row_numbers(target_revenue, order_by, within=["seller_id"])


def reactivation_queue(
    valid_sales: DataFrame,
    customers: DataFrame,
    assignments: DataFrame,
    anchor: Column,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank each seller's unblocked customers whose last purchase predates the window, by lifetime revenue."""
    lifetime_totals = valid_sales.groupBy("customer_id").agg(
        *alias_columns(
            last_at="max(issued_at)",
            invoices="count(*)",
            cents="sum(cents)",
            adopted="max(by_channel)",
        )
    )
    lapsed = lifetime_totals.where(
        col("last_at") < months_before(anchor, rules.window_months)
    )
    unblocked = lapsed.join(
        customers.where(f"NOT {IS_BLOCKED}"), "customer_id", "left_semi"
    )
    queue = unblocked.join(assignments, "customer_id", "left").select(
        "customer_id",
        "branch_id",
        "seller_id",
        *alias_columns(last_date="date(last_at)"),
        "invoices",
        *alias_columns(
            lifetime_revenue=cents_to_decimal("cents"),
            has_bought_channel="int(adopted)",
        ),
    )
    return add_row_numbers(
        queue,
        [desc("lifetime_revenue"), "customer_id", "branch_id"],
        within=["seller_id"],
    )
