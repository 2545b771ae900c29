"""Incrementally update daily revenue per branch from the invoice change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from channelwise.functions.columns import alias_columns
from channelwise.model.business import BusinessModel
from channelwise.model.changes import to_signed_deltas, compute_customer_fingerprint
from channelwise.model.sales import Sales, standardize_movements, valid_sales
from channelwise.operators.joins import semi_join
from channelwise.plans.stored_invoices import upsert_changes, standing_invoices
from channelwise.reports.measures import (
    ADDITIVE_METRICS,
    measure_columns,
    roll_up,
    aggregate_sales,
)
from channelwise.sources.store import Store
from channelwise.streaming.sink import stream_into_store

DAILY_TOTALS_TABLE = "daily_totals"

_GROUP_KEYS = ["issue_date", "branch_id"]


def start_daily_revenue(
    feed: DataFrame, model: BusinessModel, target: str, every: str | None = None
) -> StreamingQuery:
    """Initialize totals from the model's sales, then add each change's new version and retract the old one.

    A retraction must match what was originally added, so restarting with changed customer master data first
    recomputes the totals from the current invoices.
    """

    def apply_batch(store: Store, changes: DataFrame) -> None:
        invoice_deltas = to_signed_deltas(upsert_changes(store, changes))
        sales = valid_sales(
            standardize_movements(invoice_deltas, model.rules, keep=["sign"])
        )
        buyers = semi_join(model.customers, sales.select("customer_id").distinct())
        metric_deltas = Sales(sales, buyers).rows.select(
            *_GROUP_KEYS,
            *alias_columns(
                **{
                    metric: f"sign * {expr}"
                    for metric, expr in ADDITIVE_METRICS.items()
                }
            ),
        )
        # The totals have one row per day and branch, so rewriting them is cheap at any scale.
        totals = roll_up(
            store[DAILY_TOTALS_TABLE].unionByName(metric_deltas), _GROUP_KEYS
        )
        store.replace(DAILY_TOTALS_TABLE, totals.where(col("invoices") > 0))

    def initialize(store: Store) -> None:
        current_model = model.with_tables(
            movnfs=standing_invoices(store, model.tables["movnfs"])
        )
        store.replace(
            DAILY_TOTALS_TABLE,
            aggregate_sales(current_model.sales_history, *_GROUP_KEYS),
        )

    fingerprint = compute_customer_fingerprint(model.customers) + repr(model.rules)
    return stream_into_store(feed, target, initialize, apply_batch, every, fingerprint)


def read_daily_revenue(store: Store) -> DataFrame:
    """Return the current invoice counts and revenue per day and branch."""
    metrics = measure_columns(
        "invoices", "revenue", "channel_invoices", "channel_revenue"
    )
    return store[DAILY_TOTALS_TABLE].select(*_GROUP_KEYS, *metrics)
