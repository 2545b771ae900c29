"""Exact substring deduplication, using run-length indexes over shards of the corpus.

A whole corpus is too large to index in one task, so it is sharded by content (see ``segments``):

1. Split all texts into segments. Drop segments whose anchor is unique, since they cannot contain a repeat.
2. Deduplicate identical segments and flag them as repeated, before fetching their bytes.
3. Assign segments to shards by anchor. Hot anchors, which have too many segments, are split recursively.
4. Build a run-length index per shard and use its matching statistics to find the long matches.
5. Map the matched ranges back to every occurrence of their segment, and merge them per document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    inline,
    length,
    pmod,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from channelwise.functions.columns import alias_columns
from channelwise.llm.columns import bind_once, null_to_empty
from channelwise.llm.findings import (
    document_key,
    map_range_gaps,
    merge_ranges,
    coalesce_ranges,
    join_findings,
    join_document_text,
)
from channelwise.llm.run_length_index import RunLengthIndex
from channelwise.llm.segments import (
    MAX_WINDOW,
    SEGMENT_SCHEMA,
    anchor_length,
    cut_segments,
)
from channelwise.operators.joins import lookup_join
from channelwise.session import get_shuffle_partitions
from channelwise.sources.scratch import checkpoint_to_parquet

MIN_LENGTH = 400

# An anchor with more distinct segments than this is split, each segment into at most _PARTS parts.
HOT_ANCHOR_THRESHOLD = 1024
_PARTS = 8

# Target shard size, small enough to sort within the CPU cache.
_SHARD_BYTES = 40_000

# This byte never occurs in valid UTF-8, so no window can match across it.
_SEPARATOR = b"\xff"

_SEGMENT_KEY = ["anchor", "content"]


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, crowded: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Add ``removed`` (the maximal repeated byte ranges ``[start, end)``) and ``kept_bytes`` (the remainder).

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs at another
    position, in the same text or another, including overlapping occurrences. Every occurrence is removed,
    so no copy of a duplicate row's text is retained. Null text is treated as empty. ``kept_bytes`` is binary
    because a range may end inside a multi-byte character.
    """

    def build_columns(findings: Column) -> dict[str, Column]:
        ranges = coalesce_ranges(findings["ranges"])

        def remove_ranges(data: Column) -> Column:
            gaps = map_range_gaps(ranges, length(data), partial(substring, data))
            return unhex(array_join(transform(gaps, lambda gap: F.hex(gap)), ""))

        text_bytes = null_to_empty("text").cast("binary")
        return {
            "removed": ranges,
            "kept_bytes": when(findings.isNull(), text_bytes).otherwise(
                bind_once(text_bytes, remove_ranges)
            ),
        }

    return join_findings(
        docs, merge_ranges(find_repeats(docs, min_length, crowded)), build_columns
    )


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, crowded: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return possibly overlapping ranges ``(doc, start, end)`` that cover exactly the repeated bytes."""
    if not 1 <= min_length <= MAX_WINDOW:
        raise ValueError(
            f"the least length of a repeat must be from 1 to {MAX_WINDOW} bytes"
        )
    texts = docs.select(*alias_columns(doc=document_key(), text=null_to_empty("text")))
    all_segments = checkpoint_to_parquet(
        texts.mapInArrow(partial(cut_segments, window=min_length), SEGMENT_SCHEMA)
    )
    shared_anchors = checkpoint_to_parquet(
        all_segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    occurrences = checkpoint_to_parquet(
        lookup_join(
            all_segments, shared_anchors, ["anchor"], "left_semi", spread_by="doc"
        )
    )

    num_offsets = min_length - anchor_length(min_length) + 1
    ranges = _find_repeated_ranges(
        _fetch_segment_bytes(occurrences, docs), min_length, num_offsets, crowded
    )
    return _map_ranges_to_source(checkpoint_to_parquet(ranges), occurrences, ["doc"])


def _fetch_segment_bytes(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each distinct segment with a ``repeated`` flag and its ``bytes``, read from one occurrence."""
    aggregations = alias_columns(
        place="min(struct(doc, start, size, offset))", repeated="count(*) > 1"
    )
    distinct_segments = (
        occurrences.groupBy(*_SEGMENT_KEY)
        .agg(*aggregations)
        .select(*_SEGMENT_KEY, "repeated", "place.*")
    )
    segment_list = collect_list(struct(*distinct_segments.drop("doc").columns)).alias(
        "segments"
    )
    with_text = join_document_text(
        checkpoint_to_parquet(distinct_segments.groupBy("doc").agg(segment_list)),
        "doc",
        docs,
        document_key(),
    )

    def extract_segments(data: Column) -> Column:
        def add_bytes(segment: Column) -> Column:
            return segment.withField(
                "bytes", substring(data, segment["start"] + 1, segment["size"])
            )

        return transform("segments", add_bytes)

    return with_text.select(
        inline(bind_once(col("text").cast("binary"), extract_segments))
    ).drop("start")


def _find_repeated_ranges(
    segments: DataFrame, window: int, num_offsets: int, crowded: int
) -> DataFrame:
    """Return the repeated ranges ``[first, last)`` of each distinct segment, splitting hot anchors recursively.

    Args:
        num_offsets: number of offsets the anchor can have within the windows that share it.
        crowded: number of distinct segments above which an anchor is considered hot.
    """
    segments = checkpoint_to_parquet(segments)
    anchor_stats = segments.groupBy("anchor").agg(
        *alias_columns(members="count(*)", size="sum(if(repeated, 2, 1) * size)")
    )
    max_segments, total_bytes = anchor_stats.selectExpr(
        "coalesce(max(members), 0)", "coalesce(sum(size), 0)"
    ).first()
    if max_segments <= crowded or num_offsets == 1:
        return _find_repeats_by_shard(segments, window, total_bytes)

    num_offsets = -(-num_offsets // _PARTS)
    hot_anchors = checkpoint_to_parquet(
        anchor_stats.where(col("members") > crowded).select("anchor")
    )
    parts = checkpoint_to_parquet(
        _split(
            lookup_join(segments, hot_anchors, ["anchor"], "left_semi", "content"),
            window,
            num_offsets,
        )
    )
    passthrough_columns = alias_columns(
        **{name: f"any_value({name})" for name in ("size", "offset", "bytes")}
    )
    distinct_parts = parts.groupBy(*_SEGMENT_KEY).agg(
        *alias_columns(repeated="bool_or(repeated) OR count(*) > 1"),
        *passthrough_columns,
    )
    hot_ranges = _map_ranges_to_source(
        checkpoint_to_parquet(
            _find_repeated_ranges(distinct_parts, window, num_offsets, crowded)
        ),
        parts,
        ["whole"],
    )
    cold_ranges = _find_repeats_by_shard(
        lookup_join(segments, hot_anchors, ["anchor"], "left_anti", "content"),
        window,
        total_bytes,
    )
    return cold_ranges.unionByName(
        hot_ranges.select("whole.*", *alias_columns(first="start", last="end"))
    )


def _split(segments: DataFrame, window: int, bin_width: int) -> DataFrame:
    """Split segments into parts by binning their windows on anchor offset, ``bin_width`` offsets per bin.

    All windows in a bin cover the same ``window - bin_width + 1`` bytes, which become the part's anchor.
    Identical windows still share an anchor, and with a bin width of 1 only identical windows do.
    """
    bins = f"explode(sequence((offset - size + {window}) div {bin_width}, offset div {bin_width}))"
    binned = segments.select("*", *alias_columns(bin=bins)).select(
        "*", *alias_columns(core=f"int(offset - bin * {bin_width})")
    )
    with_bounds = binned.select(
        "*",
        *alias_columns(
            start=f"greatest(core - {bin_width - 1}, 0)",
            end=f"least(core + {window}, size)",
        ),
    )
    part_bytes = "substring(bytes, start + 1, end - start)"
    columns = alias_columns(
        whole=struct(*_SEGMENT_KEY),
        anchor=f"xxhash64(anchor, bin, substring(bytes, core + 1, {window - bin_width + 1}))",
        content=f"xxhash64({part_bytes})",
        size="end - start",
        offset="offset - start",
        bytes=part_bytes,
    )
    return with_bounds.select("start", "repeated", *columns)


def _map_ranges_to_source(
    ranges: DataFrame, occurrences: DataFrame, source_columns: list[str]
) -> DataFrame:
    """Convert segment-relative ranges to ``start`` and ``end`` offsets in the source document or segment."""
    joined = lookup_join(
        occurrences.select(*_SEGMENT_KEY, *source_columns, "start"),
        ranges,
        _SEGMENT_KEY,
        "inner",
    )
    return joined.select(
        *source_columns, *alias_columns(start="start + first", end="start + last")
    )


def _find_repeats_by_shard(
    segments: DataFrame, window: int, total_bytes: int
) -> DataFrame:
    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        # Append a second copy of each repeated segment to represent all its other occurrences.
        segment_bytes = [
            *shard["bytes"].to_pylist(),
            *shard["bytes"].filter(shard["repeated"]).to_pylist(),
            b"",
        ]
        text = np.frombuffer(_SEPARATOR.join(segment_bytes), np.uint8)
        match_lengths = RunLengthIndex.of(text).matching_statistics(text)

        sizes = shard["size"].to_numpy() + 1
        segment_ends = np.cumsum(sizes)
        remaining_bytes = np.repeat(segment_ends - 1, sizes) - np.arange(
            segment_ends[-1]
        )
        is_long_match = (
            np.minimum(match_lengths[: len(remaining_bytes)], remaining_bytes) >= window
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(segment_ends, run_starts, "right")
        segment_starts = (segment_ends - sizes)[segment_indices]
        ranges = {
            "first": run_starts - segment_starts,
            "last": run_ends - 1 + window - segment_starts,
        }
        return pa.table(
            {name: shard[name].take(segment_indices) for name in _SEGMENT_KEY} | ranges
        )

    sharded = segments.withColumn(
        "shard", pmod(xxhash64("anchor"), total_bytes // _SHARD_BYTES + 1)
    )
    shards = sharded.repartition(
        get_shuffle_partitions(segments.sparkSession), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(
        find_shard_repeats, "anchor bigint, content bigint, first bigint, last bigint"
    )
