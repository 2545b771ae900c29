"""Incrementally update each customer's last purchase from the invoice change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.streaming import StreamingQuery

from channelwise.functions.columns import alias_columns
from channelwise.model.business import BusinessModel
from channelwise.model.changes import to_signed_deltas, compute_customer_fingerprint
from channelwise.model.purchases import last_purchase, get_latest_sales
from channelwise.model.sales import standardize_movements, valid_sales
from channelwise.plans.stored_invoices import upsert_changes, standing_invoices
from channelwise.session import run_concurrently
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store
from channelwise.streaming.sink import stream_into_store

LAST_PURCHASE = "last_purchase"

# Records each sale with ``sign`` 1 when it becomes valid and -1 when it is retracted. Bucketed by customer.
SALES_LEDGER = "sales_ledger"
INVOICES_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1024

_SALE = ["customer_id", "invoice_id", "issued_at", "branch_id", "by_channel"]
_LATEST = ["last_sale", "last_channel_sale"]


def start_last_purchases(
    feed: DataFrame, model: BusinessModel, target: str, every: str | None = None
) -> StreamingQuery:
    """Initialize from the model's ``last_purchase``, then upsert customers with added or retracted sales."""
    return stream_into_store(
        feed,
        target,
        lambda store: rebuild_last_purchases(store, model),
        lambda store, changes: update_last_purchases(store, model, changes),
        every,
        basis=compute_customer_fingerprint(model.customers) + repr(model.rules),
    )


def rebuild_last_purchases(store: Store, model: BusinessModel) -> None:
    """Rebuild the sales ledger and every customer's last purchase from the current invoices."""
    invoices = standing_invoices(store, model.tables["movnfs"])
    n_buckets = min(invoices.count() // INVOICES_PER_BUCKET + 1, MAX_BUCKETS)
    partition_expr = f"pmod(xxhash64(customer_id), {n_buckets})"
    sales = store.replace(
        SALES_LEDGER,
        _to_ledger_entries(model, invoices.withColumn("sign", lit(1))),
        partition_expr,
    )
    rows = last_purchase(
        model.customers, get_latest_sales(sales), model.rules, keep=_LATEST
    )
    store.replace(LAST_PURCHASE, rows, partition_expr)


def update_last_purchases(
    store: Store, model: BusinessModel, changes: DataFrame
) -> DataFrame:
    """Apply a batch of invoice changes and return the updated rows of the customers whose sales changed.

    A new sale only needs comparing with the stored last sale. A maximum cannot be retracted incrementally,
    so if the last sale is cancelled, redated or reassigned, it is recomputed from the customer's ledger bucket.
    """
    entries = checkpoint(
        _net_ledger_entries(
            _to_ledger_entries(model, to_signed_deltas(upsert_changes(store, changes)))
        )
    )
    existing, _ = run_concurrently(
        store.spark,
        lambda: checkpoint(
            store.lookup(LAST_PURCHASE, entries.select("customer_id").distinct())
        ),
        lambda: store.append(SALES_LEDGER, entries),
    )
    candidates = existing.select("customer_id", *_LATEST).union(
        get_latest_sales(entries.where("sign > 0"))
    )
    latest = candidates.groupBy("customer_id").agg(
        *(F.max(name).alias(name) for name in _LATEST)
    )

    last_invoice_ids = array(*(f"{name}.invoice_id" for name in _LATEST))
    last_sales = existing.select(
        "customer_id", explode(last_invoice_ids).alias("invoice_id")
    )
    retracted = last_sales.join(
        entries.where("sign < 0"), last_sales.columns, "left_semi"
    )
    customers_to_recompute = checkpoint(retracted.select("customer_id"))
    if not customers_to_recompute.isEmpty():
        recomputed = get_latest_sales(
            _net_ledger_entries(store.lookup(SALES_LEDGER, customers_to_recompute))
        )
        latest = latest.join(customers_to_recompute, "customer_id", "left_anti").union(
            recomputed
        )
    rows = last_purchase(
        existing.select("customer_id", "tax_id"), latest, model.rules, keep=_LATEST
    )
    return store.upsert(LAST_PURCHASE, rows, "customer_id")


def _to_ledger_entries(model: BusinessModel, invoices: DataFrame) -> DataFrame:
    return valid_sales(
        standardize_movements(invoices, model.rules, keep=["sign"])
    ).select(*_SALE, "sign")


def _net_ledger_entries(entries: DataFrame) -> DataFrame:
    """Sum the signs for each sale and drop the entries that net to zero."""
    return (
        entries.groupBy(_SALE)
        .agg(*alias_columns(sign="int(sum(sign))"))
        .where("sign <> 0")
    )
