"""Restate the revenue of previously reported months for late entries, cancellations and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from channelwise.functions.columns import first_match, alias_columns
from channelwise.functions.dates import month_start
from channelwise.functions.money import decimal_to_cents, cents_to_decimal
from channelwise.model.business import BusinessModel
from channelwise.model.changes import (
    INVOICE_KEY,
    to_signed_deltas,
    select_newer_versions,
    build_initial_versions,
)
from channelwise.model.sales import Sales, standardize_movements, valid_sales
from channelwise.operators.joins import union_by_name, semi_join, anti_join
from channelwise.reports.measures import aggregate_by_buyer, roll_up
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store

LEDGER_TABLE = "adjustment_ledger"
RESTATED_TABLE = "restated_revenue"

_TRACKED_COLUMNS = [
    "month",
    "customer_id",
    "branch_id",
    "seller_id",
    "by_channel",
    "cents",
]
_GROUP_KEYS = ["month", "seller_id"]


def restate_sales(model: BusinessModel, target: str) -> Store:
    """Overwrite the adjustment ledger and the reported and restated revenue per month and seller.

    The model's invoices, through its anchor month, are the reported baseline. Both revenues are aggregated
    from the invoices, and nothing is committed unless their difference reconciles with the ledger.
    """
    reported = model.tables["movnfs"]
    feed = model.tables["movnfs_feed"]
    existing_versions = semi_join(
        build_initial_versions(reported), feed.select(INVOICE_KEY)
    )
    changed = checkpoint(select_newer_versions(feed, existing_versions))
    unchanged = anti_join(reported, changed.select(INVOICE_KEY))
    restated = unchanged.union(changed.select(reported.columns))

    store = Store(reported.sparkSession, target)
    store.replace_all(
        {
            LEDGER_TABLE: _build_ledger(model, changed),
            RESTATED_TABLE: _compare_revenue(model, reported, restated),
        }
    )
    if unreconciled := _find_unreconciled(
        store[RESTATED_TABLE], store[LEDGER_TABLE]
    ).first():
        raise RuntimeError(f"the ledger does not explain {unreconciled}")
    store.commit()
    return store


def _get_reported_period_sales(
    model: BusinessModel, invoices: DataFrame, *extra_cols: str
) -> Sales:
    """Return the valid sales in ``invoices`` that fall within the reported months."""
    movements = standardize_movements(invoices, model.rules, extra_cols)
    sales = valid_sales(movements).withColumn("month", month_start("issue_date"))
    return Sales(
        sales.where(col("month") <= model.anchor.cast("date")), model.customers
    )


def _build_ledger(model: BusinessModel, changed: DataFrame) -> DataFrame:
    deltas = _get_reported_period_sales(model, to_signed_deltas(changed), "sign").rows
    net_deltas = (
        deltas.groupBy("invoice_id", *_TRACKED_COLUMNS)
        .agg(*alias_columns(sign="sum(sign)"))
        .where("sign <> 0")
    )
    insert_flags = changed.select(
        *alias_columns(invoice_id=INVOICE_KEY, is_new="replaced IS NULL")
    )
    net_sign = expr("sum(sign) OVER (PARTITION BY invoice_id)")
    entries = net_deltas.join(insert_flags, "invoice_id").withColumn("net", net_sign)
    causes = {"late_entry": "is_new", "admitted": "net > 0", "withdrawn": "net < 0"}
    return entries.select(
        "invoice_id",
        *alias_columns(
            entry="if(sign > 0, 'posting', 'reversal')",
            cause=first_match(causes, "corrected"),
        ),
        "month",
        "customer_id",
        "branch_id",
        "seller_id",
        *alias_columns(
            is_channel="int(by_channel)", amount=cents_to_decimal("sign * cents")
        ),
    )


def _compare_revenue(
    model: BusinessModel, reported: DataFrame, restated: DataFrame
) -> DataFrame:
    def aggregate_revenue(prefix: str, invoices: DataFrame) -> DataFrame:
        aliases = {
            f"{prefix}_revenue": "cents",
            f"{prefix}_channel_revenue": "channel_cents",
        }
        return aggregate_by_buyer(
            _get_reported_period_sales(model, invoices), *_GROUP_KEYS
        ).select(*_GROUP_KEYS, *alias_columns(**aliases))

    combined = union_by_name(
        [
            aggregate_revenue("reported", reported),
            aggregate_revenue("restated", restated),
        ]
    )
    revenue_cols = combined.columns[len(_GROUP_KEYS) :]
    return roll_up(combined, _GROUP_KEYS, figures=revenue_cols).withColumns(
        {name: cents_to_decimal(name) for name in revenue_cols}
    )


def _find_unreconciled(revenues: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the month and seller pairs whose change in revenue or channel revenue does not match the ledger."""
    revenue_deltas = alias_columns(
        rest=decimal_to_cents("(restated_revenue - reported_revenue)"),
        channel_rest=decimal_to_cents(
            "(restated_channel_revenue - reported_channel_revenue)"
        ),
    )
    adjustments = ledger.select(
        *_GROUP_KEYS,
        -decimal_to_cents("amount"),
        -decimal_to_cents("amount") * col("is_channel"),
    )
    combined = revenues.select(*_GROUP_KEYS, *revenue_deltas).union(adjustments)
    residuals = roll_up(combined, _GROUP_KEYS, figures=["rest", "channel_rest"])
    return residuals.where("rest <> 0 OR channel_rest <> 0")
