"""Current invoice state: an initial snapshot plus all changes so far, range-partitioned by invoice number.

Invoice numbers are assigned on entry, so a batch of changes touches the latest range and few others. Only
those partitions are read or compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from channelwise.model.changes import (
    INVOICE_KEY,
    select_newer_versions,
    build_initial_versions,
)
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store

INVOICES = "movnfs"

# Target number of ranges for the initial snapshot, subject to the minimum range width.
OPENING_RANGES = 1000
LEAST_RANGE_WIDTH = 100_000

# Ranges beyond this limit wrap around and share partitions, capping the partition count for any numbering scheme.
_PARTITIONS = 4096


def build_invoice_range_split(invoices: DataFrame) -> str:
    """Return a partition expression (``split``) that buckets invoice numbers into ranges sized to the data."""
    width_expr = f"max({INVOICE_KEY}) div {OPENING_RANGES} - min({INVOICE_KEY}) div {OPENING_RANGES}"
    width = max(invoices.selectExpr(width_expr).first()[0] or 0, LEAST_RANGE_WIDTH)
    return f"pmod({INVOICE_KEY} div {width}, {_PARTITIONS})"


def standing_invoices(store: Store, initial_snapshot: DataFrame) -> DataFrame:
    """Return all stored invoices, initializing a missing table from ``initial_snapshot`` without committing."""
    if INVOICES not in store:
        store.replace(
            INVOICES,
            build_initial_versions(initial_snapshot),
            build_invoice_range_split(initial_snapshot),
        )
    return store[INVOICES]


def upsert_changes(
    store: Store, changes: DataFrame, with_replaced: bool = True
) -> DataFrame:
    """Upsert a batch of changes and return the versions that were applied.

    Args:
        with_replaced: include each invoice's previous version in a ``replaced`` column. If false, only three
            columns of the stored invoices are read.
    """
    newer_versions = select_newer_versions(
        changes, store.lookup(INVOICES, changes.select(INVOICE_KEY))
    )
    accepted = checkpoint(
        newer_versions if with_replaced else newer_versions.drop("replaced")
    )
    store.upsert(INVOICES, accepted.drop("replaced"), INVOICE_KEY)
    return accepted
