"""Read and write a corpus as binary files of token ids, with Elias-Fano encoded document boundaries.

A token file directory contains:

- ``shards/NAME.bin``: only the token ids of consecutive documents, as little-endian unsigned 16-bit integers
  (32-bit for larger vocabularies). A trainer can memory-map this file.
- ``shards/NAME.idx``: a header, the document offsets into that array, and the document ids relative to the
  first one. Both sequences are Elias-Fano encoded, at under two bytes per document in a typical corpus.
- ``manifest/``: a Parquet table of the shards, each with its ``start`` offset in the corpus-wide token array.

Every task attempt writes to unique file names, and the manifest, written last, lists only the shards from
attempts that Spark accepted. A lost executor can therefore leave orphaned files, but cannot corrupt the corpus.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from channelwise.llm.batches import (
    iter_chunk_ranges,
    get_values_and_offsets,
    cache_per_worker,
)
from channelwise.llm.columns import null_to_empty
from channelwise.llm.elias_fano import EliasFano
from channelwise.llm.word_cache import (
    SLICE_BYTES,
    WordCache,
    to_token_ids_array,
    token_ids_type,
)
from channelwise.session import get_shuffle_partitions
from channelwise.sources.files import resolve_arrow_path, exists, qualify_path
from channelwise.sources.scratch import checkpoint_to_parquet

# A shard is closed once it reaches this many tokens or documents.
SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 18

# Token and document limits for each read batch.
_READ_TOKENS = 1 << 20
_READ_DOCUMENTS = 1 << 13

# Index header: magic bytes, bytes per token id, and the first document id.
_HEADER = "<8sBq"
_MAGIC = b"EFTOKEN1"

_CACHE_BYTES = 56 << 20


class _EncodedBatch(NamedTuple):
    """A batch of consecutive documents: document ids, concatenated token ids, and per-document token counts."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text without truncation, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    Null text is treated as empty and produces only ``eos_id``. Rows with duplicate ids are all written,
    ordered by text hash, and rows with a null id come last. Empty input produces an empty manifest.

    Args:
        output_dir: a shared directory with no existing token files, accessible to both Spark and Arrow.
        tokenizer_path: a local JSON file for the ``tokenizers`` library. Tokens must not cross word
            boundaries, since each distinct word is encoded only once.
    """
    spark = docs.sparkSession
    if exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    definition = Path(tokenizer_path).read_text("utf-8")
    id_dtype = _resolve_id_dtype(Tokenizer.from_str(definition), eos_id)
    get_encoder = cache_per_worker(spark, partial(_build_word_encoder, definition))
    fs = open_shard_filesystem(spark, output_dir)
    fs.base_fs.create_dir(fs.base_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        for batch in batches:
            for start, end in iter_chunk_ranges(
                get_values_and_offsets(batch["text"])[1], min(SLICE_BYTES, shard_tokens)
            ):
                ids, offsets = get_encoder().encode(batch["text"][start:end])
                ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
                yield _EncodedBatch(
                    batch["doc_id"][start:end], ids_with_eos, np.diff(offsets) + 1
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}"
            yield _write_shard(
                fs,
                name,
                chain([first_batch], encoded_batches),
                id_dtype.itemsize,
                shard_tokens,
            )

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    # Use the input partition id as the final tie-breaker, so that many identical rows do not skew one partition.
    with_sort_keys = texts.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_docs = (
        with_sort_keys.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = checkpoint_to_parquet(
        sorted_docs.mapInArrow(
            write_partition, "shard string, n_documents bigint, n_tokens bigint"
        )
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    manifest = shards.withColumn(
        "start", expr("sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Args:
        packed: return the token ids packed as little-endian unsigned 32-bit integers instead of an array.
    """
    fs = open_shard_filesystem(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(fs, manifest_row["shard"])
            for start, end in shard.runs():
                ids, offsets = shard.token_ids(start, end)
                columns = {
                    "doc_id": shard.doc_ids(start, end),
                    "start": manifest_row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_token_ids_array(ids, offsets - offsets[0], packed),
                }
                yield pa.record_batch(columns)

    manifest = spark.read.parquet(f"{input_dir}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_type(packed)}"
    return manifest.mapInArrow(read_shards, schema)


def open_shard_filesystem(spark: SparkSession, base_dir: str) -> SubTreeFileSystem:
    """Return a file system rooted at the ``shards`` subdirectory that can be used in executor tasks."""
    fs, root = resolve_arrow_path(qualify_path(spark, base_dir))
    return SubTreeFileSystem(f"{root}/shards", fs)


class Shard:
    """Random-access reader for the documents of one shard, indexed from 0."""

    def __init__(self, fs: FileSystem, name: str) -> None:
        self._files, self._name = fs, name
        with self._files.open_input_stream(f"{self._name}.idx") as file:
            index = io.BytesIO(file.read())
        magic, self._id_bytes, self._first_id = struct.unpack(
            _HEADER, index.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._name}.idx is not an index of token ids")
        self._bounds = EliasFano.read(index)
        self._id_offsets = EliasFano.read(index)

    def __len__(self) -> int:
        return self._bounds.size - 1

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ids of documents ``[start, end)``."""
        id_offsets = self._id_offsets.take(
            np.arange(start, min(end, self._id_offsets.size))
        )
        non_null_ids = pa.array(id_offsets.view(np.int64) + np.int64(self._first_id))
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(end - start - len(non_null_ids), pa.int64())]
        )

    def token_ids(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of documents ``[start, end)`` and the documents' token offsets in the shard."""
        offsets = self._bounds_of(start, end)
        start_byte = int(offsets[0]) * self._id_bytes
        end_byte = int(offsets[-1]) * self._id_bytes
        with self._files.open_input_file(f"{self._name}.bin") as file:
            data = file.read_at(end_byte - start_byte, start_byte)
        if len(data) < end_byte - start_byte:
            raise EOFError(f"{self._name}.bin is shorter than its index says")
        return np.frombuffer(data, f"<u{self._id_bytes}"), offsets

    def runs(self) -> Iterator[tuple[int, int]]:
        """Yield document ranges ``[start, end)`` that cover the shard, each small enough to read as one batch."""
        for chunk_start in range(0, len(self), _READ_DOCUMENTS):
            offsets = self._bounds_of(
                chunk_start, min(chunk_start + _READ_DOCUMENTS, len(self))
            )
            yield from (
                (chunk_start + start, chunk_start + end)
                for start, end in iter_chunk_ranges(offsets, _READ_TOKENS)
            )

    def _bounds_of(self, start: int, end: int) -> np.ndarray:
        return self._bounds.take(np.arange(start, end + 1)).astype(np.int64)


def _write_shard(
    fs: FileSystem,
    name: str,
    batches: Iterable[_EncodedBatch],
    bytes_per_id: int,
    shard_tokens: int,
) -> pa.RecordBatch:
    """Write batches until the shard is full, and return its manifest row."""
    doc_ids = []
    lengths = [[0]]
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(f"{name}.bin") as file:
        for batch in batches:
            file.write(batch.ids.tobytes())
            doc_ids.append(batch.doc_ids.drop_null().to_numpy().copy())
            lengths.append(batch.lengths)
            n_documents, n_tokens = n_documents + len(batch.lengths), n_tokens + len(
                batch.ids
            )
            if n_tokens >= shard_tokens or n_documents >= SHARD_DOCUMENTS:
                break

    non_null_ids = np.concatenate(doc_ids)
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    with fs.open_output_stream(f"{name}.idx") as file:
        file.write(struct.pack(_HEADER, _MAGIC, bytes_per_id, first_id))
        file.write(EliasFano.of(np.cumsum(np.concatenate(lengths))).to_bytes())
        file.write(EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes())
    return pa.record_batch(
        {"shard": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
    )


def _resolve_id_dtype(tokenizer: Tokenizer, eos_id: int) -> np.dtype:
    """Validate that the tokenizer can encode word by word, and return the narrowest dtype for its ids."""
    words = ["One", " word,", "  then", " 2\nmore"]
    per_word_ids = [
        token
        for word in words
        for token in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    full_text_ids = tokenizer.encode("".join(words), add_special_tokens=False).ids
    if tokenizer.pre_tokenizer is None or per_word_ids != full_text_ids:
        raise ValueError(
            "the tokenizer must end a token where a word ends, and pad nothing"
        )
    return np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


def _build_word_encoder(definition: str) -> WordCache:
    # Spark allocates one core per task, but by default the library starts a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for batch in batched(words, 256):
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    return WordCache(encode_words, _CACHE_BYTES)
