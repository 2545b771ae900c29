"""Per-task computations for the Jaccard join: MinHash band hashes and exact pair verification within a tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from channelwise.llm.batches import get_values_and_offsets, to_list_array, mix64

# Shared n-grams are counted in chunks of this size to bound memory usage per tile.
_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria for two texts, and the recall target for LSH candidate generation.

    Args:
        ngram: number of words per n-gram. A shorter text is treated as a single n-gram.
        threshold: minimum Jaccard similarity of two texts' n-gram sets for them to match.
        recall: minimum probability that a pair exactly at the threshold shares a band.
        max_hashes: maximum signature length.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 320

    def __post_init__(self) -> None:
        if not (self.ngram >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "n-grams need a word, and the threshold and the recall must be shares"
            )
        if self._bands_for(1) > self.max_hashes:
            raise ValueError(
                f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)``, using the most rows that meet the recall to limit false positives."""
        rows = 1
        while (rows + 1) * self._bands_for(rows + 1) <= self.max_hashes:
            rows += 1
        return self._bands_for(rows), rows

    def band_hashes(self, words: pa.Array) -> pa.Array:
        """Hash each band of the MinHash signature, for each non-empty list of word hashes."""
        bands, rows = self.banding
        hashes, offsets = self._ngram_hashes(words)
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        starts = offsets[:-1]
        multipliers = mix64(
            np.arange(1, bands * rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, permuted), starts)
            for multiplier in multipliers.astype("u4")
        ]
        weighted = np.array(min_hashes, np.uint64) * multipliers[:, None]
        buckets = mix64(weighted.reshape(bands, rows, -1).sum(axis=1).T.ravel())
        return to_list_array(buckets.view(np.int64), np.arange(len(offsets)) * bands)

    def links(
        self, words: pa.Array, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and exact Jaccard similarities of matching pairs between two masks of texts."""
        hashes, offsets = self._ngram_hashes(words)
        num_texts = len(words)
        text_id_per_hash = np.repeat(np.arange(num_texts), np.diff(offsets))
        postings = np.sort(
            np.unique(hashes, return_inverse=True)[1] * num_texts + text_id_per_hash
        )
        ngram_ids, text_ids = np.divmod(
            postings[np.diff(postings, prepend=-1) > 0], num_texts
        )
        set_sizes = np.bincount(text_ids)

        on_both_sides = (np.bincount(ngram_ids, left_mask[text_ids]) > 0) & (
            np.bincount(ngram_ids, right_mask[text_ids]) > 0
        )
        is_shared = on_both_sides & (np.bincount(ngram_ids) > 1)
        column_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
        text_ids = text_ids[is_shared[ngram_ids]]
        intersection = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
        for start in range(0, is_shared.sum(), _CHUNK_SIZE):
            chunk = slice(*np.searchsorted(column_ids, [start, start + _CHUNK_SIZE]))
            incidence = np.zeros(
                (num_texts, column_ids[chunk][-1] - start + 1), np.float32
            )
            incidence[text_ids[chunk], column_ids[chunk] - start] = 1
            intersection += (incidence[left_mask] @ incidence[right_mask].T).astype(
                np.int64
            )

        union = set_sizes[left_mask, None] + set_sizes[right_mask] - intersection
        threshold = Fraction(self.threshold).limit_denominator()
        matches = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        src = np.flatnonzero(left_mask)[matches[0]]
        dst = np.flatnonzero(right_mask)[matches[1]]
        is_unique_pair = (src < dst) | ~left_mask[dst]
        return (
            src[is_unique_pair],
            dst[is_unique_pair],
            (intersection[matches] / union[matches])[is_unique_pair],
        )

    def _bands_for(self, rows: int) -> int:
        collision_prob = self.threshold**rows
        return (
            1
            if collision_prob >= self.recall
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )

    def _ngram_hashes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every n-gram, and each text's offsets into those hashes."""
        values, offsets = get_values_and_offsets(words)
        padding = np.maximum(self.ngram - np.diff(offsets), 0)
        values = np.insert(values.view(np.uint64), np.repeat(offsets[1:], padding), 0)
        hashes = np.zeros(len(values) - self.ngram + 1, np.uint64)
        for i in range(self.ngram):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15) + values[i : i + len(hashes)]
            )
        counts = np.diff(offsets) + padding - self.ngram + 1
        valid_indices = np.arange(counts.sum()) + np.repeat(
            np.arange(len(counts)) * (self.ngram - 1), counts
        )
        return mix64(hashes[valid_indices]), np.concatenate([[0], np.cumsum(counts)])


def find_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's component, so one edge per node preserves connectivity."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
