"""Streaming sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelwise.sources import files
from channelwise.sources.store import Store


def stream_into_store(
    stream: DataFrame,
    target_path: str,
    initialize_tables: Callable[[Store], object],
    apply_batch: Callable[[Store, DataFrame], object],
    trigger_interval: str | None = None,
    basis: str = "",
) -> StreamingQuery:
    """Initialize the store at ``target_path`` if needed, then start a streaming query that updates it.

    The batch id is committed together with the tables. On restart, Spark replays its last batch: a committed
    batch is skipped, and an uncommitted one is reapplied to the last committed state of the tables.

    Args:
        basis: fingerprint of the static data the tables depend on. If it has changed since the last start,
            ``initialize_tables`` runs again.
    """
    spark = stream.sparkSession
    checkpoint_path = f"{target_path}/_stream"
    store = Store(spark, target_path)
    if "batch" in store.progress and not files.exists(spark, checkpoint_path):
        raise FileNotFoundError(
            f"{checkpoint_path} is gone, so the stream cannot tell what {target_path} already holds"
        )
    if store.progress.get("basis") != basis:
        initialize_tables(store)
        store.commit(basis=basis)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        current_store = Store(spark, target_path)
        if batch_id > current_store.progress.get("batch", -1):
            apply_batch(current_store, batch_df)
            current_store.commit(batch=batch_id)
        else:
            # Consume the skipped batch: an upstream aggregation only saves its state when its output is read.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(apply_batch_once).start()
