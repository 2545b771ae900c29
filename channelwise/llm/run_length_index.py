"""A run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled at run boundaries.

A suffix shares its longest common prefix (LCP) with one of its two neighbours in sorted order. Inside a run,
that match is one byte shorter than the previous text position's. Comparing suffixes only across run
boundaries therefore gives the matching statistics of every position (Gagie, Navarro and Prezza, "Fully
functional suffix trees and optimal text searching in BWT-runs bounded space", 2020). The more repetitive a
text is, the fewer runs it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from channelwise.llm.batches import sliding_uint64

# The BWT symbol for the suffix at position 0, which has no preceding byte.
SENTINEL = -1

_BYTE_PLACE_VALUES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


@dataclass(frozen=True)
class RunLengthIndex:
    """The symbol and length of each BWT run, and the text positions of its first and last suffixes."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> RunLengthIndex:
        """Build the index from a byte array."""
        suffix_array = build_suffix_array(text)
        bwt = np.insert(text.astype(np.int16), 0, SENTINEL).take(suffix_array)
        run_bounds = np.flatnonzero(
            np.concatenate([[True], bwt[1:] != bwt[:-1], [True]])
        )
        return cls(
            bwt[run_bounds[:-1]],
            np.diff(run_bounds),
            suffix_array[run_bounds[:-1]],
            suffix_array[run_bounds[1:] - 1],
        )

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return, for each position of the indexed text, the length of its longest match at another position."""
        prev_suffixes = self.last_suffixes[:-1]
        next_suffixes = self.first_suffixes[1:]
        lcp = _common_prefix_lengths(text, prev_suffixes, next_suffixes)
        match_end = np.zeros(self.lengths.sum(), np.int64)
        match_end[prev_suffixes] = prev_suffixes + lcp
        match_end[next_suffixes] = np.maximum(
            match_end[next_suffixes], next_suffixes + lcp
        )
        return np.maximum.accumulate(match_end[:-1]) - np.arange(len(text))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, beginning with the empty suffix.

    Uses a variant of prefix doubling: each pass ranks longer prefixes by packing as many ranks from the
    previous pass as fit into 64 bits.
    """
    ranks = np.append(text.astype(np.uint64) + np.uint64(1), np.uint64(0))
    size, prefix_length = len(ranks), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 8)
        keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * (64 // rank_bits), prefix_length
        ):
            keys <<= np.uint64(rank_bits)
            keys[: max(size - offset, 0)] |= ranks[offset:]
        order = np.argsort(keys)
        keys = keys.take(order)
        is_distinct = keys[1:] != keys[:-1]
        if is_distinct.all():
            return order
        ranks[order[1:]] = np.cumsum(is_distinct, dtype=np.uint64)
        prefix_length *= 64 // rank_bits


def _common_prefix_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix pair, comparing 64-bit words in growing strides."""
    words = sliding_uint64(np.append(text, np.uint8(0)))
    max_lcp = len(text) - np.maximum(left_starts, right_starts)
    lcp = np.zeros(len(left_starts), np.int64)
    active_pairs, stride = (
        np.flatnonzero(words.take(left_starts) == words.take(right_starts)),
        2,
    )
    while len(active_pairs):
        offsets = lcp[active_pairs, None] + 8 * np.arange(stride)
        left_words, right_words = (
            words.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        num_equal_words = np.logical_and.accumulate(
            left_words == right_words, axis=1
        ).sum(axis=1)
        lcp[active_pairs] += 8 * num_equal_words
        active_pairs, stride = active_pairs[
            (num_equal_words == stride) & (lcp[active_pairs] < max_lcp[active_pairs])
        ], min(4 * stride, 128)
    diff_bits = words.take(left_starts + lcp, mode="clip") ^ words.take(
        right_starts + lcp, mode="clip"
    )
    return np.minimum(
        lcp + (diff_bits < _BYTE_PLACE_VALUES[:, None]).sum(axis=0, dtype=np.uint8),
        max_lcp,
    )
