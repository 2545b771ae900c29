"""Aggregate over multiple grouping sets in one pass, and unpivot metrics from columns to rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, grouping_id, inline, struct

from channelwise.functions.columns import decode, alias_columns

# Maps each level name to its grouping columns.
GroupingLevels = Mapping[str, Sequence[str]]


def cube_levels(*columns: str) -> GroupingLevels:
    """Return the grouping levels of a cube over the columns."""
    subsets = chain.from_iterable(
        combinations(columns, size) for size in range(len(columns), -1, -1)
    )
    return {"+".join(subset) or "total": subset for subset in subsets}


def get_grouping_columns(levels: GroupingLevels) -> list[str]:
    """Return the distinct grouping columns across all levels."""
    return list(dict.fromkeys(chain.from_iterable(levels.values())))


def aggregate_levels(
    df: DataFrame,
    group_by: Sequence[str],
    levels: GroupingLevels,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate over one grouping set per level, made up of ``group_by`` and that level's columns.

    The ``level`` column distinguishes nulls in columns that a grouping set omits from nulls in the
    data.
    """
    columns = get_grouping_columns(levels)
    level_names = {
        sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in level_cols
        ): name
        for name, level_cols in levels.items()
    }
    grouped = df.groupingSets(
        [[*group_by, *level_cols] for level_cols in levels.values()],
        *group_by,
        *columns,
    )
    totals = grouped.agg(grouping_id().alias("level"), *aggregates)
    return totals.withColumn("level", decode("level", level_names))


def explode_records(*records: Mapping[str, str | Column]) -> Column:
    """Return a generator expression that emits one row per record. All records must have the same columns."""
    return inline(array(*(struct(*alias_columns(**record)) for record in records)))
