"""Maintain one current row per portal account as new export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelwise.functions.columns import alias_columns
from channelwise.model.accounts import summarize_account_history
from channelwise.model.changes import compute_customer_fingerprint
from channelwise.operators.joins import semi_join
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table
from channelwise.streaming.sink import stream_into_store

ACCOUNTS_TABLE = "portal_accounts"

_ACCOUNT_SCHEMA = """tax_id string, customer_id bigint, first_seen date, last_seen date, is_integrated int,
    first_integrated date"""


def start_portal_accounts(
    exports: DataFrame,
    customers: DataFrame,
    target_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts exported accounts, each matched by tax id to the lowest customer id.

    If the customer master data has changed since the last start, all stored accounts are rematched first.
    """
    empty_accounts = create_small_table(exports.sparkSession, [], _ACCOUNT_SCHEMA)

    def match_customers(accounts: DataFrame) -> DataFrame:
        matching_customers = semi_join(customers, accounts.select("tax_id"))
        customer_lookup = matching_customers.groupBy("tax_id").agg(
            *alias_columns(customer_id="min(customer_id)")
        )
        return (
            accounts.drop("customer_id")
            .join(customer_lookup, "tax_id", "left")
            .select(empty_accounts.columns)
        )

    def initialize_tables(store: Store) -> None:
        store.replace(
            ACCOUNTS_TABLE,
            (
                match_customers(store[ACCOUNTS_TABLE])
                if ACCOUNTS_TABLE in store
                else empty_accounts
            ),
        )

    def apply_batch(store: Store, updates: DataFrame) -> None:
        store.upsert(ACCOUNTS_TABLE, match_customers(checkpoint(updates)), "tax_id")

    fingerprint = compute_customer_fingerprint(customers)
    return stream_into_store(
        summarize_account_history(exports),
        target_path,
        initialize_tables,
        apply_batch,
        trigger_interval,
        fingerprint,
    )
