"""Skew-tolerant joins and unions."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from channelwise.functions.columns import unique_column_name
from channelwise.session import get_shuffle_partitions
from channelwise.sources.scratch import checkpoint, checkpoint_all

# Minimum fraction of rows a key must hold to be salted, which limits salting to 500 keys. Milder skew is
# left to adaptive query execution.
HOT_KEY_SHARE = 0.002

# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning; every row is joined.
HOT_KEY_SAMPLE = 0.05

# Maximum size of a key hash table that is broadcast to avoid shuffling a large table, and the overhead of
# each entry on top of the key's own bytes.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 48

# Inputs within this fraction of the broadcast threshold are too small for skew to matter.
_TRIVIAL_SHARE = 0.05

# A fixed-size sketch of the most frequent values, and the number of values it was built from.
_SKETCH = (
    f"approx_top_k(_value, {1 / HOT_KEY_SHARE:.0f}, {4 / HOT_KEY_SHARE:.0f})",
    "count(_value)",
)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
    costly: bool = False,
    hot: Collection[int] | None = None,
) -> DataFrame:
    """Join to a lookup table with skew handling. The result equals ``rows.join(lookup, keys, how)``.

    A lookup within the session's broadcast threshold uses a plain join. Otherwise, hot keys are salted
    across all partitions and only their lookup rows are replicated for each salt. Detecting hot keys
    takes an extra pass over the join keys of ``rows``.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: a column that varies within a key, used to derive the salt. By default, the salt hashes the
            row's values and input partition ID, which also separates exact duplicates and is stable on task retry.
        costly: checkpoint ``rows`` to avoid computing it in both passes. Use when it is more than a scan.
        hot: hot key hashes from ``profile_join_keys``, which skip the detection pass.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if is_broadcastable(lookup) or is_broadcastable(rows, _TRIVIAL_SHARE):
        return rows.join(lookup, list(keys), how)

    rows = checkpoint(rows) if costly else rows
    key_hash = _key_hash(rows, keys)
    hot = _find_hot_keys(rows, key_hash) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    num_salts = _salt_count(
        key_hash, dict.fromkeys(hot, get_shuffle_partitions(rows.sparkSession))
    )
    salt_col = unique_column_name(rows, "_salt")
    salted = _add_salt(rows, salt_col, num_salts, spread_by)
    return salted.join(
        _replicate_for_salts(lookup, salt_col, num_salts), [*keys, salt_col], how
    ).drop(salt_col)


def profile_join_keys(
    rows: DataFrame, keys: Sequence[str], agg_expr: str
) -> tuple[set[int], object]:
    """Return the hot key hashes for a later ``lookup_join`` and the value of ``agg_expr``, using a single pass."""
    sample_expr = (
        f"if(rand(0) < {HOT_KEY_SAMPLE}, {_key_hash(rows, keys)}, NULL) AS _value"
    )
    top_counts, total, result = (
        rows.selectExpr("*", sample_expr).selectExpr(*_SKETCH, agg_expr).first()
    )
    return (
        _select_hot_keys(top_counts, total, get_shuffle_partitions(rows.sparkSession)),
        result,
    )


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, salting each key on the side where it is hot.

    A key that is hot on both sides is salted over a square grid: left rows get a grid row and right rows a
    grid column. Replication then scales with the square root of the partition count instead of linearly.
    """
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, list(keys))

    left, right = checkpoint_all(left, right)
    key_hash = _key_hash(left, keys)
    hot_left = _find_hot_keys(left, key_hash)
    hot_right = _find_hot_keys(right, key_hash)
    partitions = get_shuffle_partitions(left.sparkSession)
    # Use about four grid cells per partition, because hash partitioning distributes the cells unevenly.
    grid_sizes = dict.fromkeys(hot_left & hot_right, math.isqrt(4 * partitions))
    num_left_salts = _salt_count(
        key_hash, dict.fromkeys(hot_left, partitions) | grid_sizes
    )
    num_right_salts = _salt_count(
        key_hash, dict.fromkeys(hot_right, partitions) | grid_sizes
    )
    salted_left = _replicate_for_salts(
        _add_salt(left, "_line", num_left_salts), "_column", num_right_salts
    )
    salted_right = _replicate_for_salts(
        _add_salt(right, "_column", num_right_salts), "_line", num_left_salts
    )
    return salted_left.join(salted_right, [*keys, "_line", "_column"]).drop(
        "_line", "_column"
    )


def semi_join(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a large table whose key is in ``keys_df``, a much smaller single-column DataFrame.

    The size of the keys is estimated first. Up to ``MAX_BROADCAST_BYTES`` they are broadcast, so the table is
    filtered during the scan. Above that, or if broadcast joins are disabled, both sides are shuffled.
    """
    return _filter_by_keys(table, keys_df, "left_semi")


def anti_join(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, using the same join strategy as ``semi_join``."""
    return _filter_by_keys(table, keys_df, "left_anti")


def upsert_rows(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``rows``, replacing rows with matching keys and inserting the rest."""
    return rows.join(updates.select(key), key, "left_anti").unionByName(
        updates.select(rows.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_broadcastable(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Whether Spark's size estimate is within a share of ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= fraction * _get_broadcast_threshold(rows)


def _filter_by_keys(table: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    if is_broadcastable(keys_df) or is_broadcastable(table):
        filtered = table.join(keys_df, keys_df.columns, how)
    elif (
        _get_broadcast_threshold(keys_df) > 0
        and _estimate_broadcast_bytes(keys_df) <= MAX_BROADCAST_BYTES
    ):
        filtered = table.join(broadcast(keys_df), keys_df.columns, how)
    else:
        filtered = lookup_join(table, keys_df.distinct(), keys_df.columns, how)
    return filtered.select(table.columns)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the join key identically on both sides, even if their types differ."""
    dtypes = dict(rows.dtypes)
    return "xxhash64({})".format(
        ", ".join(f"try_cast(`{key}` AS {dtypes[key]})" for key in keys)
    )


def _find_hot_keys(rows: DataFrame, value: str) -> set[int]:
    partitions = get_shuffle_partitions(rows.sparkSession)
    sample = (
        rows.selectExpr(f"{value} AS _value")
        .sample(HOT_KEY_SAMPLE, seed=0)
        .coalesce(partitions)
    )
    return _select_hot_keys(*sample.selectExpr(*_SKETCH).first(), partitions)


def _select_hot_keys(
    top_counts: Iterable[tuple[int | None, int]], total: int, partitions: int
) -> set[int]:
    """Return the values that would each fill more than half a shuffle partition."""
    threshold = total * max(HOT_KEY_SHARE, 0.5 / partitions)
    return {
        item
        for item, count in top_counts
        if item is not None and count > max(threshold, 1)
    }


def _salt_count(key_hash: str, salt_counts: Mapping[int, int]) -> Column:
    """Return the number of salts for a row's key, looked up by hash in ``salt_counts`` and defaulting to 1."""
    count_expr = lit(1)
    for num_salts in sorted(set(salt_counts.values())):
        hashes = ", ".join(
            str(value)
            for value in sorted(salt_counts)
            if salt_counts[value] == num_salts
        )
        count_expr = when(expr(f"{key_hash} IN ({hashes})"), num_salts).otherwise(
            count_expr
        )
    return count_expr


def _add_salt(
    rows: DataFrame, salt_col: str, num_salts: Column, by: str | None = None
) -> DataFrame:
    """Assign each row one of its key's salt values."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    quoted_cols = [
        "`{}`".format(name.replace("`", "``"))
        for name in ([by] if by else hashable_cols)
    ]
    row_hash = (
        xxhash64(*quoted_cols) if by else xxhash64(*quoted_cols, spark_partition_id())
    )
    return rows.withColumn(
        salt_col,
        when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0).cast("int"),
    )


def _replicate_for_salts(
    rows: DataFrame, salt_col: str, num_salts: Column
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return rows.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))


def _estimate_broadcast_bytes(keys_df: DataFrame) -> int:
    """Estimate an upper bound on the broadcast size of the keys in one pass."""
    key_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in keys_df.columns))
    )
    return keys_df.agg(F.sum(key_bytes + _BYTES_PER_ENTRY)).first()[0] or 0


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
