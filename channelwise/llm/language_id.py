"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic byte n-grams. The filters are stored transposed, with
one bit per language in every slot, so a single lookup returns all languages that contain an n-gram.
The predicted language is the one with the most hits after correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    concat,
    desc,
    explode,
    lit,
    shiftright,
    when,
)

from channelwise.llm.batches import (
    sliding_uint64,
    get_values_and_offsets,
    map_slices,
    mix64,
    cache_per_worker,
    iter_slices,
)
from channelwise.llm.columns import with_struct_fields
from channelwise.sources.scratch import checkpoint_to_parquet
from channelwise.sources.tables import create_small_table

UNDETERMINED = "und"

# N-gram lengths in bytes, at most 7. The shorter n-grams are needed to classify short texts.
ORDERS = (3, 5)

# Each n-gram sets two filter slots, whose indices are read from its hash at these bit offsets.
_PROBE_SHIFTS = (0, 32)

# With 2^22 slots, this many languages take 128 MB.
MAX_LANGUAGES = 256

_SLICE_BYTES = 64 << 10
_MAX_BUFFERED_COUNTS = 1 << 20

# Maps every non-letter ASCII byte to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageFilters:
    """The trained model. Bit ``l % 8`` of ``planes[l // 8, slot]`` is that slot of language l's filter."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((len(texts), 1))
        for hashes, offsets in _ngram_hashes(texts):
            slot_mask = self.planes.shape[1] - 1
            probes = (
                self.planes.take(hashes >> shift & slot_mask, axis=1)
                for shift in _PROBE_SHIFTS
            )
            masks = reduce(np.bitwise_and, probes)
            totals[:, 0] += np.diff(offsets)
            nonempty = np.flatnonzero(np.diff(offsets))
            for lang_index in range(len(self.languages)):
                bits = masks[lang_index // 8] >> lang_index % 8 & 1
                hits[nonempty, lang_index] += np.add.reduceat(
                    bits, offsets[nonempty], dtype=np.int32
                )
        fp_rates = self.false_positive_rates
        return np.clip(
            (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(1 - fp_rates, 1e-9),
            0,
            1,
        )


def train_language_filters(
    labelled_docs: DataFrame, slot_bits: int = 22, min_relative_frequency: float = 0.25
) -> LanguageFilters:
    """Train on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Args:
        slot_bits: each language's filter has ``2 ** slot_bits`` bits, regardless of corpus size.
        min_relative_frequency: an n-gram is added to a language's filter if its frequency there is at least
            this fraction of its highest frequency in any language. Using presence alone would let a few
            quoted lines put every n-gram into every filter.
    """
    texts = labelled_docs.select("lang", _pad_text("text").alias("text")).where(
        "lang IS NOT NULL"
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, gram bigint, uses bigint"
    )
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("uses").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    lang_rows = totals.take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    indexed_rows = [
        (lang, total, lang_index) for lang_index, (lang, total) in enumerate(lang_rows)
    ]
    languages = create_small_table(
        labelled_docs.sparkSession,
        indexed_rows,
        "lang string, total bigint, number int",
    )
    frequencies = counts.join(broadcast(languages), "lang").withColumn(
        "rate", col("uses") / col("total")
    )
    with_max_frequency = frequencies.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    )
    selected_ngrams = with_max_frequency.where(
        col("rate") >= min_relative_frequency * col("highest")
    )
    slots = array(
        *(
            shiftright("gram", shift).bitwiseAND((1 << slot_bits) - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    # Spark's bitmaps are 1-based and 4 KB each, so the collected data is no larger than the filters.
    bitmaps = (
        selected_ngrams.select("number", explode(slots).alias("slot"))
        .groupBy("number", bitmap_bucket_number(col("slot") + 1) - 1)
        .agg(bitmap_construct_agg(bitmap_bit_position(col("slot") + 1)))
    )

    planes = np.zeros(((len(lang_rows) + 7) // 8, 1 << slot_bits), np.uint8)
    set_bits = np.zeros(len(lang_rows))
    for lang_index, bucket, bitmap in bitmaps.collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        planes[lang_index // 8, bucket * len(bits) + np.flatnonzero(bits)] |= (
            1 << lang_index % 8
        )
        set_bits[lang_index] += bits.sum()
    fp_rates = (set_bits / planes.shape[1]) ** len(_PROBE_SHIFTS)
    return LanguageFilters(tuple(lang for lang, _ in lang_rows), planes, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams that belong to that language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the language with the most training text.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: filters)

    def predict(texts: pa.Array) -> pa.Array:
        # Append a column of zeros for "undetermined". It comes last, so it loses every argmax tie.
        scores = np.column_stack([get_model().shares(texts), np.zeros(len(texts))])
        best_indices = np.where(
            np.diff(get_values_and_offsets(texts)[1]) > 0,
            scores.argmax(axis=1),
            scores.shape[1] - 1,
        )
        labels = pa.array([*get_model().languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )

    schema = "lang_pred string, score double"
    return with_struct_fields(
        docs,
        map_slices(docs.sparkSession, predict, _pad_text("text"), schema, _SLICE_BYTES),
    )


def _pad_text(column: str) -> Column:
    """Pad the text with spaces to mark its outer word boundaries; return an empty string if it has no letters."""
    text = col(column)
    return when(text.rlike(r"\p{L}"), concat(lit(" "), text, lit(" "))).otherwise("")


def _ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes in chunks, along with each text's offsets into the chunk."""
    data, offsets = get_values_and_offsets(pc.utf8_lower(texts))
    normalized = _BYTE_NORMALIZATION_TABLE.take(data)
    is_extra_space = np.zeros(len(normalized) + 1, bool)
    is_extra_space[1:-1] = (normalized[1:] == 32) & (normalized[:-1] == 32)
    is_extra_space[offsets] = False
    normalized = normalized[~is_extra_space[:-1]]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)

    for start in range(0, len(normalized), _SLICE_BYTES):
        windows = sliding_uint64(normalized[start : start + _SLICE_BYTES + 7])[
            :_SLICE_BYTES
        ]
        chunk_offsets = np.clip(offsets - start, 0, len(windows))
        for order in ORDERS:
            cross_boundary = (offsets[1:, None] - start - np.arange(1, order)).ravel()
            cross_boundary = np.unique(
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(windows))]
            )
            ngrams = np.delete(windows, cross_boundary) >> np.uint64(64 - 8 * order)
            yield mix64(ngrams).view(np.int64), chunk_offsets - np.searchsorted(
                cross_boundary, chunk_offsets
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, pre-aggregated in a bounded buffer."""
    buffer, buffered_rows = [], 0
    for counts in _count_ngrams_per_slice(batches):
        buffer.append(counts)
        buffered_rows += len(counts)
        if buffered_rows > _MAX_BUFFERED_COUNTS:
            buffer = [_sum_ngram_counts(buffer)]
            buffered_rows = len(buffer[0])
            if buffered_rows > _MAX_BUFFERED_COUNTS // 2:
                yield from buffer.pop().to_batches()
                buffered_rows = 0
    if buffer:
        yield from _sum_ngram_counts(buffer).to_batches()


def _count_ngrams_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            hash_chunks = (
                hashes
                for text_slice in iter_slices(texts, _SLICE_BYTES)
                for hashes, _ in _ngram_hashes(text_slice)
            )
            for chunk_group in batched(hash_chunks, 16):
                ngrams, counts = np.unique(
                    np.concatenate(chunk_group), return_counts=True
                )
                yield pa.table(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )


def _sum_ngram_counts(tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
    return groups.aggregate([("uses", "sum")]).rename_columns({"uses_sum": "uses"})
