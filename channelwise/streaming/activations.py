"""Generate activation notices for sellers whose customers make their first channel purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelwise.functions.columns import alias_columns
from channelwise.functions.money import cents_to_decimal
from channelwise.model.business import BusinessModel
from channelwise.model.changes import compute_customer_fingerprint
from channelwise.model.sales import standardize_movements, valid_sales
from channelwise.operators.joins import semi_join
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table
from channelwise.streaming.sink import stream_into_store

NOTICES_TABLE = "activation_notices"
PRIOR_BUYERS_TABLE = "earlier_channel_buyers"
FIRST_SALES_TABLE = "first_channel_sales"

_NOTICE_SCHEMA = """customer_id bigint, change_id bigint, invoice_id bigint, issue_date date, branch_id int,
    amount decimal(18,2), seller_id bigint"""


def start_activations(
    feed: DataFrame, model: BusinessModel, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one notice per registered customer whose first channel sale is in the feed.

    The streaming state holds each customer's channel sale with the lowest ``change_id``, so a late-arriving
    earlier change replaces the notice, and a later cancellation does not retract it. Restarting with changed
    customer master data first rebuilds the notices, so that late-registered customers also get one.
    """
    channel_sales = valid_sales(
        standardize_movements(feed, model.rules, keep=["change_id"])
    ).where("by_channel")
    first_sales = channel_sales.groupBy("customer_id").agg(
        *alias_columns(
            sale="min(struct(change_id, invoice_id, issue_date, branch_id, cents))"
        )
    )

    empty_notices = create_small_table(feed.sparkSession, [], _NOTICE_SCHEMA)

    def build_notices(store: Store, sales: DataFrame) -> DataFrame:
        buyer_ids = sales.select("customer_id")
        return (
            sales.join(
                semi_join(model.customers, buyer_ids), "customer_id", "left_semi"
            )
            .join(
                semi_join(store[PRIOR_BUYERS_TABLE], buyer_ids),
                "customer_id",
                "left_anti",
            )
            .join(
                semi_join(model.assignments, buyer_ids),
                ["customer_id", "branch_id"],
                "left",
            )
            .withColumn("amount", cents_to_decimal("cents"))
            .select(empty_notices.columns)
        )

    def initialize(store: Store) -> None:
        store.replace(PRIOR_BUYERS_TABLE, model.adoption.select("customer_id"))
        store.replace(
            NOTICES_TABLE,
            (
                build_notices(store, store[FIRST_SALES_TABLE])
                if FIRST_SALES_TABLE in store
                else empty_notices
            ),
        )

    def apply_batch(store: Store, updates: DataFrame) -> None:
        sales = store.upsert(
            FIRST_SALES_TABLE, updates.select("customer_id", "sale.*"), "customer_id"
        )
        store.upsert(NOTICES_TABLE, build_notices(store, sales), "customer_id")

    fingerprint = compute_customer_fingerprint(model.customers)
    return stream_into_store(
        first_sales, target, initialize, apply_batch, every, fingerprint
    )
