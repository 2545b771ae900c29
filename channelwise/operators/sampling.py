"""Deterministic random sampling and assignment. Results depend on the keys and seed, never on partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod

from channelwise.functions.columns import first_match, alias_columns
from channelwise.functions.draws import random_int64, random_uniform
from channelwise.operators.joins import lookup_join
from channelwise.operators.ranking import add_row_numbers

# Up to this sample size, a single task merges each partition's top rows; larger samples are ranked in parallel.
SMALL_SAMPLE = 1_000


def sample_exact_size(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly, or return all rows if there are fewer. ``key`` must be unique."""
    order_by = [random_int64(key, seed, "sample"), key]
    if size <= SMALL_SAMPLE:
        return rows.orderBy(*order_by).limit(size)
    return (
        add_row_numbers(rows, order_by).where(col("position") <= size).drop("position")
    )


def split_by_quota(
    rows: DataFrame, key: str, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Randomly assign each row a ``cohort`` by weight. Quotas round down, and the last cohort gets the remainder."""
    *leading, (last, _) = _normalize_weights(weights).items()
    numbered = add_row_numbers(rows, [random_int64(key, seed, "quota"), key])
    row_count = rows.count()
    cutoffs = accumulate(int(row_count * fraction) for _, fraction in leading)
    conditions = {
        cohort: col("position") <= cutoff
        for (cohort, _), cutoff in zip(leading, cutoffs)
    }
    return numbered.withColumn("cohort", first_match(conditions, last)).drop("position")


def weighted_choice(key: str, weights: Mapping[object, float], seed: int) -> Column:
    """Sample a category independently for each key, with probability proportional to its weight."""
    *leading, (last, _) = _normalize_weights(weights).items()
    draw = random_uniform(key, seed, "weighted choice")
    cutoffs = accumulate(weight for _, weight in leading)
    return first_match(
        {
            category: draw < float(cutoff)
            for (category, _), cutoff in zip(leading, cutoffs)
        },
        last,
    )


def assign_from_pool(
    rows: DataFrame, key: str, pool: DataFrame, group: str, member: str, seed: int
) -> DataFrame:
    """Assign each row a random ``member`` of its group's pool, or null if the pool is empty, and add ``pool_size``.

    Members are numbered and each row joins on a random index, which avoids joining it to the entire pool.
    """
    numbered = add_row_numbers(
        pool.select(group, member).distinct(), [member], within=[group]
    )
    pool_sizes = numbered.groupBy(group).agg(*alias_columns(pool_size="count(*)"))
    with_size = lookup_join(rows, pool_sizes, [group], spread_by=key)
    indexed = with_size.withColumn(
        "position",
        pmod(random_int64(key, seed, f"pool of {member}"), col("pool_size")) + 1,
    )
    matched = lookup_join(
        indexed, numbered, [group, "position"], spread_by=key, costly=True
    )
    return matched.select(
        *rows.columns, *alias_columns(pool_size="coalesce(pool_size, 0)"), member
    )


def _normalize_weights(weights: Mapping[object, float]) -> dict[object, Fraction]:
    """Normalize weights to sum to 1, as exact fractions so that floating-point error cannot shrink a quota."""
    exact_weights = {
        category: Fraction(str(weight)) for category, weight in weights.items()
    }
    total = sum(exact_weights.values())
    if total <= 0 or min(exact_weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative and need a positive sum: {dict(weights)}"
        )
    return {category: weight / total for category, weight in exact_weights.items()}
