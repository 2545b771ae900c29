"""Latest purchases and activity per customer, over the full history.

The sales fact covers only a trailing window, so it cannot distinguish lapsed customers from those who never
bought; these tables can. Movements are aggregated to one row per customer before any join, so that a
customer with a third of the invoices does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr

from channelwise import labels
from channelwise.functions.columns import decode, first_match, flag, alias_columns
from channelwise.functions.dates import months_before
from channelwise.rules import DEFAULT_RULES, Rules

ACTIVE = "active"
LAPSED = "lapsed"
NEVER = "never"

# Aggregate expressions for a customer's latest movement, sale and channel sale timestamps.
ACTIVITY_AGGREGATES = {
    "last_movement_at": "max(issued_at)",
    "last_sale_at": "max(if(is_sale, issued_at, NULL))",
    "last_channel_sale_at": "max(if(is_sale AND by_channel, issued_at, NULL))",
}


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return each customer's ``last_sale`` and ``last_channel_sale`` by issue time, breaking ties by invoice id."""
    sale_struct = "struct(issued_at, invoice_id, branch_id)"
    return sales.groupBy("customer_id").agg(
        *alias_columns(
            last_sale=f"max({sale_struct})",
            last_channel_sale=f"max(if(by_channel, {sale_struct}, NULL))",
        )
    )


def last_purchase(
    customers: DataFrame,
    latest_sales: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join all customers to the output of ``get_latest_sales``. Dates stay null to mean "never purchased"."""

    def get_branch_label(sale_col: str, no_sale_label: str) -> Column:
        branch_name = decode(
            f"{sale_col}.branch_id", rules.branch_names, labels.UNKNOWN_BRANCH
        )
        return first_match({no_sale_label: f"{sale_col} IS NULL"}, branch_name)

    return customers.join(latest_sales, "customer_id", "left").select(
        "customer_id",
        "tax_id",
        *alias_columns(
            last_date="date(last_sale.issued_at)",
            last_channel_date="date(last_channel_sale.issued_at)",
            last_invoice_id="last_sale.invoice_id",
            last_channel_invoice_id="last_channel_sale.invoice_id",
            last_branch_id="last_sale.branch_id",
            last_branch=get_branch_label("last_sale", labels.NO_PURCHASE),
            last_channel_branch_id="last_channel_sale.branch_id",
            last_channel_branch=get_branch_label(
                "last_channel_sale", labels.NO_CHANNEL_PURCHASE
            ),
            has_bought=flag("last_sale IS NOT NULL"),
            has_bought_channel=flag("last_channel_sale IS NOT NULL"),
        ),
        *keep,
    )


def aggregate_customer_activity(
    movements: DataFrame, **extra_aggs: str | Column
) -> DataFrame:
    """Return the latest movement, sale and channel sale timestamps per customer id, ignoring undated movements.

    Args:
        extra_aggs: additional named aggregates over the dated movements, computed in the same pass.
    """
    return (
        movements.where("issued_at IS NOT NULL")
        .groupBy("customer_id")
        .agg(*alias_columns(**ACTIVITY_AGGREGATES, **extra_aggs))
    )


def get_adoption_dates(sales: DataFrame) -> DataFrame:
    """Return ``adopted_on``, the date of the first channel sale, for each customer that has one."""
    return (
        sales.where("by_channel")
        .groupBy("customer_id")
        .agg(*alias_columns(adopted_on="min(issue_date)"))
    )


def classify_purchase_status(
    customers: DataFrame,
    activity: DataFrame,
    as_of: Column,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify each customer as active (purchased within the window), lapsed (only before it) or never.

    ``unfiltered_situation`` is the status the customer would have if every movement counted as a purchase.
    """
    window_start = months_before(as_of, rules.window_months)

    def classify_recency(timestamp_col: str) -> Column:
        return first_match(
            {
                NEVER: f"{timestamp_col} IS NULL",
                ACTIVE: col(timestamp_col) >= window_start,
            },
            LAPSED,
        )

    return customers.join(activity, "customer_id", "left").select(
        "*",
        *alias_columns(
            situation=classify_recency("last_sale_at"),
            unfiltered_situation=classify_recency("last_movement_at"),
            last_date="date(last_sale_at)",
            days_since=datediff(as_of.cast("date"), expr("date(last_sale_at)")),
        ),
    )
