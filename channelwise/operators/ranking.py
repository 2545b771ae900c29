"""Distributed ranking and running totals that never process an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    lit,
    spark_partition_id,
    struct,
)

from channelwise.functions.columns import alias_columns
from channelwise.operators.joins import lookup_join
from channelwise.session import get_shuffle_partitions
from channelwise.sources.scratch import checkpoint

SortOrder = Sequence[str | Column]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"`{rank_col}` <= {n:d}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def add_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group. Null keys form their own group.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned so that a
    large group spans many partitions, and each partition is offset by the totals of the preceding ones. Rows
    that are close in sort order stay together in the output partitions.

    Args:
        within: the grouping columns; leave empty to number all rows globally.
        running: additional running totals, mapping each output column to the integer expression to sum.
    """
    # Break ties by input partition ID, or a large number of equal rows would land in one range partition.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *within, *order_by, "_origin"
    )
    indexed = sorted_df.drop("_origin").selectExpr(
        "*", "spark_partition_id() AS _piece", "monotonically_increasing_id() AS _step"
    )
    # Range bounds are resampled on each evaluation, so checkpoint the partitioning before reading it twice.
    chunks = checkpoint(indexed)
    if not within and not running:
        return add_row_numbers_from_chunks(chunks)
    return _accumulate_across_chunks(
        chunks, within, {"position": "1L", **(running or {})}
    )


def add_row_numbers_from_chunks(chunks: DataFrame) -> DataFrame:
    """Add a global row number, ``position``, to checkpointed chunks without shuffling their rows.

    ``_piece`` orders the chunks, each a partition or file split, and ``_step`` increments by one within a chunk.
    """
    sizes = chunks.groupBy("_piece").agg(
        *alias_columns(size="count(*)", first_step="min(_step)")
    )
    offsets = sizes.selectExpr(
        "_piece", "sum(size) OVER (ORDER BY _piece) - size - first_step AS _offset"
    )
    # The offsets are safe to broadcast: one row per chunk is no larger than Spark's own task list.
    numbered = chunks.join(broadcast(offsets), "_piece").withColumn(
        "position", F.expr("_offset + _step + 1")
    )
    return numbered.drop("_piece", "_step", "_offset")


def rank_by_count(
    df: DataFrame, count_col: str, within: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank rows by ``count_col`` in descending order; ties share a rank.

    Only the distinct counts are sorted, and counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    keyed = checkpoint(df.withColumn("_tier", struct(*within, count_col)))
    preceding_window = (
        Window.partitionBy(*(f"_tier.{column}" for column in within))
        .orderBy(desc(f"_tier.{count_col}"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).cast("int")
    ranks = keyed.groupBy("_tier").count().select("_tier", rank.alias(rank_col))
    return lookup_join(keyed, ranks, ["_tier"]).drop("_tier")


def _accumulate_across_chunks(
    chunks: DataFrame, within: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Compute running totals per group within each chunk, offset by the group's sums from preceding chunks."""
    keyed = chunks.withColumn("_stretch", struct("_piece", *within))
    subtotals = keyed.groupBy("_stretch").agg(
        *alias_columns(**{name: f"sum({v})" for name, v in totals.items()})
    )
    preceding_window = (
        Window.partitionBy(*(f"_stretch.{column}" for column in within))
        .orderBy("_stretch._piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        "_stretch",
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in totals)
        ).alias("_carried"),
    ).where("_carried.position IS NOT NULL")

    running_window = (
        Window.partitionBy("_piece", *within)
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(F.expr(expr)).over(running_window)
        + F.expr(f"coalesce(_carried.{name}, 0)")
        for name, expr in totals.items()
    }
    # Only a chunk's first group can continue from a preceding chunk, so at most one row per chunk is broadcast.
    joined = keyed.join(broadcast(offsets), "_stretch", "left").drop("_stretch")
    repartitioned = joined.repartitionById(
        get_shuffle_partitions(chunks.sparkSession), "_piece"
    )
    return repartitioned.withColumns(running_totals).drop("_piece", "_step", "_carried")
