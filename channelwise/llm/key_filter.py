"""A DataFrame-backed Bloom filter for pre-filtering a large table, so most rows skip a join's shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)

# The filter uses one 64-bit word per key, clamped to these bounds. It is at most 256 MB, so it is safe to
# broadcast. Beyond a few hundred million keys the false positive rate rises, which affects performance but
# not correctness.
MIN_WORDS = 1 << 16
MAX_WORDS = 1 << 25

BITS_PER_KEY = 4

# Each row of the filter table holds 2^4 = 16 words.
_ROW_BITS = 4


class KeyFilter:
    """Bloom filter over a key column of a materialized table, splitting rows into possible and non-matches."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._words = min(max(1 << rows.count().bit_length(), MIN_WORDS), MAX_WORDS)
        positions = rows.select(*self._place(col(key))).toDF("row", "word", "bits")
        word_exprs = ", ".join(
            f"bit_or(if(word = {word}, bits, 0))" for word in range(1 << _ROW_BITS)
        )
        self._table = positions.groupBy("row").agg(
            expr(f"array({word_exprs})").alias("words")
        )

    def possible(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._probe(rows, key, "left_semi")

    def impossible(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter: the complement of ``possible``."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        row_index, word_index, mask = self._place(key)
        table = broadcast(self._table)
        return rows.join(
            table,
            (table["row"] == row_index)
            & (table["words"][word_index].bitwiseAND(mask) == mask),
            how,
        )

    def _place(self, key: Column) -> tuple[Column, Column, Column]:
        """Return a key's row index, its word index within that row, and its bitmask within that word."""
        key_hash = xxhash64(key)

        def extract_bits(shift: int, num_values: int) -> Column:
            return shiftright(key_hash, shift).bitwiseAND(num_values - 1).cast("int")

        one = lit(1).cast("long")
        masks = (
            call_function("shiftleft", one, extract_bits(6 * i, 64))
            for i in range(BITS_PER_KEY)
        )
        row_index = extract_bits(6 * BITS_PER_KEY + _ROW_BITS, self._words >> _ROW_BITS)
        return (
            row_index,
            extract_bits(6 * BITS_PER_KEY, 1 << _ROW_BITS),
            reduce(lambda a, b: a.bitwiseOR(b), masks),
        )
