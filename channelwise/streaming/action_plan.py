"""Incrementally update the sellers' action plan from invoice changes and portal exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from channelwise.functions.tax_ids import normalize_tax_id
from channelwise.model.business import BusinessModel
from channelwise.model.changes import compute_customer_fingerprint
from channelwise.model.dimensions import join_sellers
from channelwise.model.opportunities import (
    standardize_users,
    funnel_state,
    match_customers,
    resolve_owner,
    add_recommended_action,
    add_branch_owners,
)
from channelwise.operators.joins import union_by_name, lookup_join, semi_join
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table
from channelwise.streaming.last_purchases import (
    LAST_PURCHASE,
    rebuild_last_purchases,
    update_last_purchases,
)
from channelwise.streaming.sink import stream_into_store

ACTION_PLAN_TABLE = "action_plan"


def start_action_plan(
    feed: DataFrame,
    exports: DataFrame,
    model: BusinessModel,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one plan row per row of the latest export, with an action based on the current invoices.

    Both sources are unioned into one query, so a micro-batch may contain rows from either. Invoice changes
    update the affected customers' rows. Additional rows of the current export are appended, a newer export
    replaces the whole plan, and an older one is ignored.
    """
    user_columns = [*exports.columns, "user_no"]

    def add_state_and_action(users: DataFrame) -> DataFrame:
        state = funnel_state("last_channel_date IS NOT NULL")
        return add_recommended_action(users.withColumn("funnel_state", state))

    def build_plan(store: Store, users: DataFrame) -> DataFrame:
        customers = model.customers.select("customer_id", "tax_id", "customer_blocked")
        portal_customers = checkpoint(
            semi_join(customers, users.select(normalize_tax_id("cnpj").alias("tax_id")))
        )
        customer_ids = portal_customers.select("customer_id")
        last_purchases = store.lookup(LAST_PURCHASE, customer_ids).select(
            "customer_id", "last_channel_date"
        )
        assignments = semi_join(model.assignments, customer_ids)
        candidates = add_branch_owners(
            portal_customers.join(last_purchases, "customer_id"),
            assignments,
            model.rules,
        )
        with_owner = resolve_owner(
            match_customers(
                standardize_users(users.select(user_columns), model.rules), candidates
            )
        )
        return add_state_and_action(
            join_sellers(with_owner, model.sellers.select("seller_id", "supervisor_id"))
        )

    def initialize(store: Store) -> None:
        rebuild_last_purchases(store, model)
        empty_users = create_small_table(
            store.spark, [], f"{exports.schema.toDDL()}, user_no string"
        )
        store.replace(
            ACTION_PLAN_TABLE,
            build_plan(store, store.get(ACTION_PLAN_TABLE, empty_users)),
            store.split_of(LAST_PURCHASE),
        )

    def apply_batch(store: Store, batch: DataFrame) -> None:
        n_changes, batch_export_date = batch.selectExpr(
            "count(change_id)", "string(max(exported_on))"
        ).first()
        if n_changes:
            changes = batch.where("change_id IS NOT NULL").select(feed.columns)
            updated = update_last_purchases(store, model, changes)
            affected = store.lookup(
                ACTION_PLAN_TABLE, updated.select("customer_id")
            ).drop("last_channel_date")
            refreshed = lookup_join(
                affected,
                updated.select("customer_id", "last_channel_date"),
                ["customer_id"],
            )
            store.upsert(ACTION_PLAN_TABLE, add_state_and_action(refreshed), "user_no")

        stored_export_date = store.progress.get("exported_on", "")
        if batch_export_date and batch_export_date >= stored_export_date:
            user_no = concat_ws("-", lit(store.version), monotonically_increasing_id())
            users = checkpoint(
                batch.where(col("exported_on") == batch_export_date).withColumn(
                    "user_no", user_no
                )
            )
            if batch_export_date == stored_export_date:
                store.append(ACTION_PLAN_TABLE, build_plan(store, users))
            else:
                store.replace(
                    ACTION_PLAN_TABLE,
                    build_plan(store, users),
                    store.split_of(LAST_PURCHASE),
                )
            store.progress["exported_on"] = batch_export_date

    fingerprint = compute_customer_fingerprint(model.customers) + repr(model.rules)
    return stream_into_store(
        union_by_name([feed, exports]),
        target,
        initialize,
        apply_batch,
        every,
        fingerprint,
    )
