"""Audits of the raw movements that are not valid sales, and the impact of not filtering them out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from channelwise.functions.columns import alias_columns
from channelwise.functions.ratios import rounded_pct
from channelwise.model.purchases import ACTIVE, LAPSED, NEVER
from channelwise.model.sales import SALE_TYPE

# Predicates for the three discard reasons, which can overlap, and for valid sales.
MOVEMENT_CONDITIONS = {
    "undated": "issued_at IS NULL",
    "cancelled": "is_cancelled",
    "non_sale": f"movement_type <> '{SALE_TYPE}'",
    "valid": "is_sale",
}


def count_movements_by_type(movements_df: DataFrame) -> DataFrame:
    """Count the ``total`` rows and the rows matching each condition, per movement type."""
    aggs = {
        name: f"count_if({condition})"
        for name, condition in MOVEMENT_CONDITIONS.items()
    }
    return movements_df.groupBy("movement_type").agg(
        *alias_columns(total="count(*)", **aggs)
    )


def audit_discarded_movements(type_counts_df: DataFrame) -> DataFrame:
    """Sum the counts over all types. A movement counts under each discard reason, but once in the percentage."""
    totals_df = type_counts_df.agg(
        *alias_columns(
            **{k: f"coalesce(sum({k}), 0)" for k in ("total", *MOVEMENT_CONDITIONS)}
        )
    )
    return totals_df.withColumn("discarded_pct", rounded_pct("total - valid", "total"))


def measure_last_purchase_filter_impact(activity_df: DataFrame) -> DataFrame:
    """Count the customers whose last movement differs from their last sale, and measure the gap in days."""
    gap_days = "datediff(date(last_movement_at), date(last_sale_at))"
    return activity_df.agg(
        *alias_columns(
            customers="count(*)",
            differing=f"count_if(NOT {gap_days} <=> 0)",
            without_valid_sale="count_if(last_sale_at IS NULL)",
            mean_gap_days=f"sum({gap_days}) div nullif(count_if({gap_days} > 0), 0)",
            max_gap_days=f"bigint(nullif(max({gap_days}), 0))",
            differing_by_time="count_if(NOT last_movement_at <=> last_sale_at)",
        )
    )


def find_misrouted_customers(purchase_status_df: DataFrame) -> DataFrame:
    """Return the customers whose sales queue would change if every movement counted as a purchase."""
    return purchase_status_df.where("situation <> unfiltered_situation").select(
        "customer_id",
        "situation",
        "unfiltered_situation",
        *alias_columns(
            last_sale_date="last_date", last_movement_date="date(last_movement_at)"
        ),
    )


def count_purchase_statuses(purchase_status_df: DataFrame) -> DataFrame:
    """Return one row counting the customers in each purchase status and those who ever used the channel."""
    return purchase_status_df.agg(
        *alias_columns(
            customers="count(*)",
            never_bought=f"count_if(situation = '{NEVER}')",
            lapsed=f"count_if(situation = '{LAPSED}')",
            active=f"count_if(situation = '{ACTIVE}')",
            ever_channel="count(last_channel_sale_at)",
        )
    )


def audit_purchases_by_status(purchase_status_df: DataFrame) -> DataFrame:
    """Count all customers and those with at least one purchase, per customer status."""
    aggs = alias_columns(customers="count(*)", ever_bought="count(last_sale_at)")
    return purchase_status_df.groupBy("customer_status").agg(*aggs)
