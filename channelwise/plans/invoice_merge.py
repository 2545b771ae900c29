"""Incremental updates of the stored invoices and the sales fact table from the change feed."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr, greatest, least

from channelwise.functions.dates import timestamp_ntz_literal, months_before
from channelwise.model.accounts import date_array
from channelwise.model.business import BusinessModel
from channelwise.model.changes import (
    INVOICE_COLUMNS,
    INVOICE_KEY,
    compute_customer_fingerprint,
)
from channelwise.model.dimensions import conform_customers
from channelwise.operators.joins import upsert_rows, semi_join
from channelwise.plans.star_refresh import REFRESH_STAMP_TABLE, build_refresh_stamp
from channelwise.plans.stored_invoices import (
    INVOICES,
    upsert_changes,
    standing_invoices,
)
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store
from channelwise.sources.tables import Tables

log = logging.getLogger(__name__)

FACT_TABLE = "fact_sales"

# Snapshot of the customer codes and tax IDs used to build the stored fact table.
_KNOWN_CUSTOMERS_TABLE = "known_customers"


def merge_invoice_feed(
    initial_snapshot: DataFrame, changes: DataFrame, target: str
) -> Store:
    """Upsert changes into the stored invoices, initializing them from ``initial_snapshot`` if needed.

    An older version never overwrites a newer one, so batches may overlap, repeat or arrive out of order.
    """
    store = Store(changes.sparkSession, target)
    standing_invoices(store, initial_snapshot)
    upsert_changes(store, changes)
    store.commit()
    return store


def refresh_sales(
    tables: Tables, target: str, run_date: date, rules: Rules = DEFAULT_RULES
) -> Store:
    """Update the stored invoices, sales fact and refresh stamp with changes delivered through ``run_date``.

    The result always matches a full rebuild. After the first run, an invoice is reprocessed only if it
    changed, if the window start moved across it, or if its customer's master record changed. Changing the
    rules rebuilds the fact table. Late-arriving feed rows are picked up by the next run. An earlier run date
    is a no-op, as is repeating the last run date when no late rows have arrived.
    """
    store = Store(tables["movnfs_feed"].sparkSession, target)
    last_run = store.progress.get("run_date") and date.fromisoformat(
        store.progress["run_date"]
    )
    if last_run and run_date < last_run:
        return store
    delivered = tables["movnfs_feed"].where(
        col("delivered_at") < timestamp_ntz_literal(run_date + timedelta(days=1))
    )
    delivery_fingerprints = _compute_delivery_fingerprints(delivered)
    pending_days = [
        day
        for day, _ in delivery_fingerprints.items()
        - store.progress.get("deliveries", {}).items()
    ]
    if run_date == last_run and not pending_days:
        return store

    if not last_run:
        standing_invoices(store, tables[INVOICES])
    # Checkpoint the batch: the upsert reads it several times, and each read would scan the whole feed.
    batch = checkpoint(
        _filter_by_delivery_dates(delivered, pending_days).select(
            "change_id", *INVOICE_COLUMNS
        )
    )
    changed = upsert_changes(store, batch, with_replaced=False)
    invoices = store[INVOICES].select(INVOICE_COLUMNS)
    customers = tables["cadcli"]
    old_anchor = store.progress.get("anchor") and datetime.fromisoformat(
        store.progress["anchor"]
    )
    anchor = old_anchor and _compute_new_anchor(invoices, changed, old_anchor)
    customer_fingerprint = compute_customer_fingerprint(conform_customers(customers))
    customers_changed = customer_fingerprint != store.progress.get("register")

    def build_model(df: DataFrame) -> BusinessModel:
        return BusinessModel({"movnfs": df, "cadcli": customers}, rules, anchor)

    if old_anchor and anchor and store.progress["rules"] == repr(rules):
        window_starts = [
            months_before(timestamp_ntz_literal(ts), rules.window_months)
            for ts in (old_anchor, anchor)
        ]
        to_reprocess = invoices.where(
            col("dat_emissao").between(least(*window_starts), greatest(*window_starts))
        )
        if customers_changed:
            changed_customer_invoices = semi_join(
                invoices,
                _find_changed_customers(store[_KNOWN_CUSTOMERS_TABLE], customers),
            )
            to_reprocess = upsert_rows(
                to_reprocess, changed_customer_invoices, INVOICE_KEY
            )
        affected = checkpoint(upsert_rows(to_reprocess, changed, INVOICE_KEY))
        affected_ids = affected.selectExpr(f"{INVOICE_KEY} AS invoice_id")
        fact_updates = affected_ids.join(
            build_model(affected).fact_sales, "invoice_id", "left"
        )
        store.upsert(
            FACT_TABLE, fact_updates, "invoice_id", removed="issue_date IS NULL"
        )
    else:
        # Without an anchor, the model computes one in the same pass that detects skewed customer keys.
        model = build_model(invoices)
        store.replace(
            FACT_TABLE,
            model.fact_sales,
            store.split_of(INVOICES).replace(INVOICE_KEY, "invoice_id"),
        )
        anchor = model.as_of

    if customers_changed:
        store.replace(_KNOWN_CUSTOMERS_TABLE, customers.select("cod_cli", "cgc_cpf"))
    store.replace(REFRESH_STAMP_TABLE, build_refresh_stamp(store.spark, run_date))
    store.commit(
        run_date=run_date.isoformat(),
        anchor=anchor and anchor.isoformat(),
        deliveries=delivery_fingerprints,
        register=customer_fingerprint,
        rules=repr(rules),
    )
    log.info(
        "refreshed the sales fact in %s through %s; its anchor is %s",
        target,
        run_date,
        anchor,
    )
    return store


def _compute_delivery_fingerprints(feed: DataFrame) -> dict[str, str]:
    """Return a fingerprint per delivery date that changes when a row is added. Reads only two columns."""
    fingerprint = expr(
        "concat_ws(':', count(*), sum(CAST(xxhash64(change_id) AS decimal(28))))"
    )
    return dict(
        feed.groupBy(expr("string(date(delivered_at))")).agg(fingerprint).collect()
    )


def _filter_by_delivery_dates(feed: DataFrame, days: list[str]) -> DataFrame:
    """Return the rows delivered on the given days. The lower bound lets the scan skip older files."""
    dates = sorted(map(date.fromisoformat, days))
    recent = feed.where(
        col("delivered_at") >= timestamp_ntz_literal(min(dates, default=None))
    )
    return recent.where(
        array_contains(date_array(dates), col("delivered_at").cast("date"))
    )


def _find_changed_customers(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the codes of customers that were added, were removed or have a different tax ID."""
    counts = (
        previous.union(current.select(previous.columns))
        .groupBy(previous.columns)
        .count()
    )
    return checkpoint(counts.where("count = 1").selectExpr("cod_cli AS cod_cliente"))


def _compute_new_anchor(
    invoices: DataFrame, changed: DataFrame, old_anchor: datetime
) -> datetime | None:
    """Return the latest issue timestamp, avoiding a full scan if a changed invoice is at or after the old anchor.

    The shortcut is safe because no unchanged invoice is later than the old anchor.
    """
    latest_change = changed.selectExpr("max(dat_emissao)").first()[0]
    if latest_change and latest_change >= old_anchor:
        return latest_change
    return invoices.selectExpr("max(dat_emissao)").first()[0]
