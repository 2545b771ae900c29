"""Split texts into overlapping segments, so that identical byte windows can be shuffled to the same task.

The *anchor* of a window is its minimizer: the fixed-length substring with the lowest hash, leftmost on ties.
A *segment* is a run of consecutive windows with the same anchor. Every window belongs to exactly one segment,
and identical windows belong to segments with identical anchors, regardless of where they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from channelwise.llm.batches import (
    iter_chunk_ranges,
    sliding_uint64,
    get_values_and_offsets,
    mix64,
)

# A segment's range in its document, the anchor's offset in the segment, and hashes of the anchor and content.
SEGMENT_SCHEMA = (
    "doc binary, start bigint, size int, offset int, anchor bigint, content bigint"
)

# Windows are processed in chunks, so that a position and the high bits of a hash fit in 32 bits.
_POSITION_BITS = 17
_CHUNK_BYTES = 1 << _POSITION_BITS - 1
MAX_WINDOW = _CHUNK_BYTES


def anchor_length(window: int) -> int:
    """Return about a third of the window, rounded down to a power of two.

    Longer anchors match by chance less often, but produce more segments.
    """
    return 1 << max(window // 3, 1).bit_length() - 1


def cut_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``SEGMENT_SCHEMA`` batches for rows with ``doc`` and ``text``, skipping texts shorter than the window."""
    for batch in batches:
        for start_row, end_row in iter_chunk_ranges(
            get_values_and_offsets(batch["text"])[1], _CHUNK_BYTES
        ):
            data, doc_offsets = get_values_and_offsets(batch["text"][start_row:end_row])
            for chunk_start in range(0, len(data) - window + 1, _CHUNK_BYTES):
                chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + window - 1]
                yield _segment_chunk(
                    chunk,
                    batch["doc"][start_row:end_row],
                    doc_offsets - chunk_start,
                    window,
                )


def _segment_chunk(
    chunk: np.ndarray, doc_keys: pa.Array, doc_offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    hashes = _substring_hashes(chunk, anchor_length(window))
    high_bits = (hashes >> np.uint64(32 + _POSITION_BITS)).astype(
        np.uint32
    ) << np.uint32(_POSITION_BITS)
    packed_keys = high_bits | np.arange(len(hashes), dtype=np.uint32)
    minimizers = _sliding_minimum(packed_keys, window - anchor_length(window) + 1)

    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[
        np.clip(
            np.concatenate([doc_offsets, doc_offsets - window + 1]), 0, len(minimizers)
        )
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(doc_offsets, boundaries[:-1], "right") - 1
    fits_in_doc = boundaries[:-1] + window <= doc_offsets[doc_indices + 1]
    starts = boundaries[:-1][fits_in_doc]
    ends = boundaries[1:][fits_in_doc] + window - 1
    doc_indices = doc_indices[fits_in_doc]

    anchor_positions = minimizers[starts] % (1 << _POSITION_BITS)
    raw_bytes = chunk.tobytes()
    content_hashes = [
        xxhash.xxh3_64_intdigest(raw_bytes[span])
        for span in map(slice, starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "doc": doc_keys.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "size": (ends - starts).astype(np.int32),
            "offset": (anchor_positions - starts).astype(np.int32),
            "anchor": hashes[anchor_positions].view(np.int64),
            "content": np.array(content_hashes, np.uint64).view(np.int64),
        }
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (a power of two) by combining the hashes of its halves."""
    hashed_length = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - hashed_length + 1]
        >> np.uint64(64 - 8 * hashed_length)
    )
    while hashed_length < length:
        hashes = (
            hashes[:-hashed_length]
            * np.uint64(pow(0x9E3779B97F4A7C15, hashed_length + 1, 1 << 64))
            + hashes[hashed_length:]
        )
        hashed_length *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
