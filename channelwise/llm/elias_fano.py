"""Elias-Fano encoding: store n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

The low bits of each value are stored verbatim. The high bits are unary-coded: value i sets bit ``high + i``
of a bit vector, so they can be recovered from ``select(i)``, the position of the i-th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Block size of the select directory, which stores the number of set bits before each block.
BLOCK_BYTES = 32

# Header fields: value count, low-bit width and block count.
_HEADER = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded non-decreasing sequence of unsigned 64-bit integers."""

    size: int
    low_width: int
    lows: np.ndarray
    blocks: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode sorted values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must be in ascending order")
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(size, 1)).bit_length() - 1)
        value_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(size, 8), 1, bitorder="little"
        )

        block_bits = 8 * BLOCK_BYTES
        unary_bits = np.zeros(
            (((max_value >> low_width) + size) // block_bits + 1, block_bits), np.uint8
        )
        unary_bits.flat[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(size)
        ] = 1
        popcounts = unary_bits.sum(axis=1)
        lows = np.packbits(value_bits[:, :low_width], bitorder="little")
        blocks = np.packbits(unary_bits, 1, bitorder="little")
        return cls(
            size,
            low_width,
            lows,
            blocks,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise a sequence written by ``to_bytes``, leaving the stream positioned just after it."""
        size, low_width, n_blocks = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        lows = np.frombuffer(stream.read((size * low_width + 7) // 8), np.uint8)
        blocks = np.frombuffer(stream.read(n_blocks * BLOCK_BYTES), np.uint8).reshape(
            n_blocks, BLOCK_BYTES
        )
        return cls(
            size,
            low_width,
            lows,
            blocks,
            np.frombuffer(stream.read(4 * n_blocks), "<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, bit vector and select directory, in that order."""
        header = struct.pack(_HEADER, self.size, self.low_width, len(self.blocks))
        return (
            header
            + self.lows.tobytes()
            + self.blocks.tobytes()
            + self.directory.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"the sequence has {self.size} values")
        values = (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_width
        )
        for bit in range(self.low_width):
            bit_offsets = indices * self.low_width + bit
            values |= (self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        block_indices = np.searchsorted(self.directory, ranks, "right") - 1
        prefix_counts = np.unpackbits(
            self.blocks[block_indices], 1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        return block_indices * 8 * BLOCK_BYTES + (
            prefix_counts > (ranks - self.directory[block_indices])[:, None]
        ).argmax(axis=1)
