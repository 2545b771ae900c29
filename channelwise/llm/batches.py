"""Helpers for running NumPy and tokenizer code on Arrow batches in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Tool = TypeVar("Tool")

# Both the JVM and Python hold each batch off-heap, so use one eighth of Spark's default batch size.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that calls ``factory()`` once per Python worker and caches the result.

    Anything ``factory`` captures is broadcast, so it must have a fixed size, like a vocabulary or a filter.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = pickle.loads(cache["recipe"])()
        return cache["tool"]

    return get_resource


def get_values_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes or items of a string, binary or list array, and the zero-based offsets into them."""
    data_type = array.type
    is_large = (
        pa.types.is_large_string(data_type)
        or pa.types.is_large_binary(data_type)
        or pa.types.is_large_list(data_type)
    )
    raw_offsets = np.frombuffer(
        array.buffers()[1],
        np.int64 if is_large else np.int32,
        array.offset + len(array) + 1,
    )
    offsets = raw_offsets[array.offset :].astype(np.int64)
    if pa.types.is_nested(data_type):
        values = array.values.to_numpy()
    else:
        values = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of the values between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges ``[start, end)`` of at most ``max_size`` items; a larger row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def iter_slices(array: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_size`` bytes or items; a larger row gets its own slice."""
    return (
        array[start:end]
        for start, end in iter_chunk_ranges(get_values_and_offsets(array)[1], max_size)
    )


def map_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_size: int,
) -> Column:
    """Apply an array-to-array function to a non-null column, one slice at a time.

    Sets a small Arrow batch size on the session unless one is already configured.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_size))

    return arrow_udf(apply, return_type)(column)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
