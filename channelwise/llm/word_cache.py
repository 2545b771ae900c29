"""Word-level tokenization cache for tokenizers whose tokens never span word boundaries."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from channelwise.llm.batches import (
    to_binary_array,
    get_values_and_offsets,
    to_list_array,
)

# Texts are tokenized in slices of this many bytes.
SLICE_BYTES = 2 << 20

# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_MAYBE_UNICODE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!,.:;?"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: an array, or binary of packed little-endian uint32 values."""
    return "binary" if packed else "array<int>"


def to_token_ids_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Split flat token ids at the given offsets into an Arrow array matching ``token_ids_type``."""
    ids = ids.astype("<i4", copy=False)
    return to_binary_array(ids, offsets) if packed else to_list_array(ids, offsets)


class WordCache:
    """Encodes texts word by word, calling the tokenizer only for cache misses.

    When the cache exceeds ``max_bytes`` it evicts the newer half, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = get_values_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._admit(words.dictionary).take(words.indices.to_numpy())
        packed_ids, packed_offsets = get_values_and_offsets(
            self._ids.take(cache_indices)
        )
        return (
            packed_ids.view(np.int32),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _admit(self, words: pa.Array) -> np.ndarray:
        """Add any missing words to the cache and return each word's cache index. Words must be distinct."""
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        encoded = self._encode_words(words.take(misses).cast(pa.string()).to_pylist())
        ids = pa.array(encoded, pa.list_(pa.int32()))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                to_binary_array(*get_values_and_offsets(ids)).cast(pa.large_binary()),
            ]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces known not to follow whitespace, and punctuation after a letter."""
    positions = np.flatnonzero(data[2:] < ord("A")) + 2
    current = data[positions]
    previous = data[positions - 1]
    is_separator = (
        (current == 0x20)
        & (previous > 0x20)
        & ~_MAYBE_UNICODE_SPACE.take(data[positions - 2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_separator | _IS_PUNCTUATION.take(
        current
    ) & _IS_LETTER.take(previous)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
