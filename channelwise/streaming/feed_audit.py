"""Daily data quality metrics for the invoice feed: duplicates, late arrivals and non-sale movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from channelwise.audits.movements import MOVEMENT_CONDITIONS
from channelwise.functions.columns import flag, alias_columns
from channelwise.model.sales import standardize_movements
from channelwise.operators.joins import union_by_name
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table
from channelwise.streaming.sink import stream_into_store

DAILY_METRICS_TABLE = "daily_feed_figures"
SEEN_CHANGES_TABLE = "seen_changes"

LATE_AFTER_SECONDS = 24 * 60 * 60

# Conditions for the metrics that count each change once, regardless of duplicate deliveries.
_CHANGE_COUNT_CONDITIONS = {
    "changes": "true",
    "late": f"delay > {LATE_AFTER_SECONDS}",
    **MOVEMENT_CONDITIONS,
}


def start_feed_audit(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row of metrics per ERP change date.

    Duplicates can arrive at any time, so every change ID is retained. The IDs are stored in Parquet because
    ``dropDuplicates`` would hold them all in streaming state and shuffle every copy of a change to one task.
    """

    def initialize(store: Store) -> None:
        metrics_ddl = ", ".join(
            f"{name} bigint"
            for name in ("deliveries", *_CHANGE_COUNT_CONDITIONS, "max_delay_seconds")
        )
        store.replace(
            DAILY_METRICS_TABLE,
            create_small_table(
                feed.sparkSession, [], f"change_date date, {metrics_ddl}"
            ),
        )

    return stream_into_store(feed, target, initialize, _apply_batch, every)


def _apply_batch(store: Store, batch: DataFrame) -> None:
    with_delay = standardize_movements(
        batch, keep=["change_id", "changed_at", "delivered_at"]
    ).withColumn("delay", expr("CAST(delivered_at - changed_at AS decimal(20,6))"))
    change_columns = alias_columns(
        change_date="date(changed_at)",
        max_delay_seconds="bigint(floor(delay))",
        **{
            name: flag(condition)
            for name, condition in _CHANGE_COUNT_CONDITIONS.items()
        },
    )
    changes = checkpoint(
        with_delay.groupBy("change_id", *change_columns).agg(
            *alias_columns(deliveries="count(*)")
        )
    )

    new_changes = changes
    if SEEN_CHANGES_TABLE in store:
        # IDs increase over time, so this lower bound prunes the stored IDs of all but the recent batches.
        min_change_id = changes.selectExpr("min(change_id)").scalar()
        recent_ids = store[SEEN_CHANGES_TABLE].where(col("change_id") >= min_change_id)
        new_changes = checkpoint(changes.join(recent_ids, "change_id", "left_anti"))
    store.append(SEEN_CHANGES_TABLE, new_changes.select("change_id"))

    partial_metrics = [
        store[DAILY_METRICS_TABLE],
        changes.select("change_date", "deliveries"),
        new_changes.drop("deliveries"),
    ]
    sum_exprs = {
        name: f"sum({name})" for name in ("deliveries", *_CHANGE_COUNT_CONDITIONS)
    }
    by_date = union_by_name(partial_metrics).groupBy("change_date")
    store.replace(
        DAILY_METRICS_TABLE,
        by_date.agg(
            *alias_columns(**sum_exprs, max_delay_seconds="max(max_delay_seconds)")
        ),
    )
