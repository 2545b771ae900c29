"""Exact similarity join for strings within edit distance 2, using blocking to avoid comparing all pairs.

Each string is split into six segments. Two edits affect at most two of them, so a match contains the other four
unchanged, shifted by at most two positions. Each choice of four segments defines a *block*, and only strings
that share a block are compared (the partition filter of Li, Deng, Wang and Feng, "Pass-Join", 2011).

A block becomes oversized when many strings differ only in its two excluded segments, such as the numbered shops
of a chain. It is then split by every variant of the excluded text with up to two characters deleted. Matches
always share such a variant (Bocek, Hunt and Stiller, "FastSS", 2007), so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein

from channelwise.functions.columns import alias_columns
from channelwise.operators.joins import lookup_join
from channelwise.session import get_shuffle_partitions
from channelwise.sources.scratch import checkpoint_to_parquet

MAX_EDITS = 2
SEGMENTS = 6

# Block size at which comparing against every string costs about as much as splitting the block.
CROWDED_BLOCK = 64


class _Probe(NamedTuple):
    """Two excluded ranges (gaps), given as segment boundaries, and the length change that edits cause in each."""

    first_start: int
    first_end: int
    second_start: int
    second_end: int
    first_growth: int
    second_growth: int


def find_fuzzy_matches(
    queries: DataFrame, known: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Find all pairs of ``text`` values from ``queries`` and ``known`` within edit distance 2.

    Returns one row per distinct pair with the ``within`` columns, which must match exactly, plus ``text``,
    ``known_text`` and ``distance``. Nulls and empty strings never match.
    """
    all_probes = list(_generate_probes())
    index_probes = [
        probe for probe in all_probes if probe.first_growth == probe.second_growth == 0
    ]
    queries = _filter_by_length(queries, known)
    left = _build_blocking_keys(queries, within, all_probes)
    right = _build_blocking_keys(known, within, index_probes)

    block_sizes = right.groupBy("block").agg(*alias_columns(block_size="count(*)"))
    oversized = checkpoint_to_parquet(
        block_sizes.where(col("block_size") > CROWDED_BLOCK)
    )
    if not oversized.isEmpty():
        left = _split_oversized_blocks(left, oversized)
        right = _split_oversized_blocks(right, oversized)

    join_keys = ["block", *within]
    # Force a sort-merge join: Spark's size estimate ignores the row explosion and could trigger a huge broadcast.
    index = right.select(*join_keys, *alias_columns(known_text="text")).hint("merge")
    candidates = left.select(*join_keys, "text").join(index, join_keys)
    distance = levenshtein("text", "known_text", MAX_EDITS).alias("distance")
    return (
        candidates.select(*within, "text", "known_text", distance)
        .where("distance >= 0")
        .distinct()
    )


def _filter_by_length(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Keep the queries whose length is within ``MAX_EDITS`` of the length of some known string.

    The collect is small: strings totalling n characters have fewer than sqrt(2n) + 1 distinct lengths.
    """
    lengths = known.selectExpr("length(text)").dropna().distinct().collect()
    allowed_lengths = {
        length + delta
        for (length,) in lengths
        for delta in range(-MAX_EDITS, MAX_EDITS + 1)
    }
    return queries.where(F.length("text").isin(sorted(allowed_lengths)))


def _generate_probes() -> Iterator[_Probe]:
    for first, second in combinations(range(SEGMENTS), 2):
        if second == first + 1:
            # Adjacent segments form one gap, which also covers two edits within a single segment.
            for length_delta in range(-MAX_EDITS, MAX_EDITS + 1):
                yield _Probe(first, second + 1, second + 1, second + 1, length_delta, 0)
        else:
            for length_deltas in product((-1, 0, 1), repeat=2):
                yield _Probe(first, first + 1, second, second + 1, *length_deltas)


def _build_blocking_keys(
    texts: DataFrame, within: Sequence[str], probes: Sequence[_Probe]
) -> DataFrame:
    """Return a row per distinct string and probe, with a hash of the text outside the gaps and the text inside."""
    non_empty = texts.select(*within, "text").dropna().where("text <> ''")
    # A fixed partition count keeps the small input from being coalesced into a few tasks before it is exploded.
    deduped = non_empty.repartition(
        get_shuffle_partitions(texts.sparkSession), *within, "text"
    ).distinct()

    probe_structs = ", ".join(f"struct{tuple(probe)}" for probe in probes)
    exploded = deduped.selectExpr(
        "*", f"inline(array({probe_structs})) AS ({', '.join(_Probe._fields)})"
    )
    with_length = exploded.withColumn(
        "known_length", expr("length(text) - first_growth - second_growth")
    )
    with_gaps = with_length.select(
        "*",
        *alias_columns(
            first_from=f"known_length * first_start div {SEGMENTS}",
            first_to=f"known_length * first_end div {SEGMENTS} + first_growth",
            second_from=f"known_length * second_start div {SEGMENTS} + first_growth",
            second_to=f"known_length * second_end div {SEGMENTS} + first_growth + second_growth",
        ),
    ).where("known_length > 0 AND first_from <= first_to AND second_from <= second_to")

    def substr(start: str, end: str) -> str:
        return f"substr(text, {start} + 1, {end} - {start})"

    outside_gaps = [
        substr("0", "first_from"),
        substr("first_to", "second_from"),
        substr("second_to", "length(text)"),
    ]
    key_parts = [
        *within,
        "known_length",
        "first_start",
        "second_start",
        "second_end",
        *outside_gaps,
    ]
    return with_gaps.select(
        *within,
        "text",
        *alias_columns(
            block=f"xxhash64({', '.join(key_parts)})",
            left_out=f"concat({substr('first_from', 'first_to')}, {substr('second_from', 'second_to')})",
        ),
    )


def _split_oversized_blocks(blocks: DataFrame, crowded: DataFrame) -> DataFrame:
    """Split each oversized block by every variant of its excluded text with up to two characters deleted."""

    def delete_char(position: str, text: str) -> str:
        return (
            f"concat(substr({text}, 1, {position} - 1), substr({text}, {position} + 1))"
        )

    with_size = lookup_join(blocks, crowded, ["block"])
    masked = with_size.withColumn(
        "left_out", expr("if(block_size IS NULL, '', left_out)")
    )
    # Position 0 means no deletion.
    one_deletion = masked.selectExpr(
        "*", "explode(sequence(0, length(left_out))) AS later"
    )
    two_deletions = one_deletion.selectExpr(
        "*", "explode(sequence(0, greatest(later - 1, 0))) AS earlier"
    )
    variant = delete_char("earlier", delete_char("later", "left_out"))
    return two_deletions.withColumn("block", expr(f"xxhash64(block, {variant})"))
