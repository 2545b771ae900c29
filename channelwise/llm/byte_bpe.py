"""Byte-level BPE from a table of ranks, run by a SentencePiece model that is written straight from it.

SentencePiece merges the neighbours whose joined piece has the highest score, leftmost first; byte-level BPE
merges those with the lowest rank. So a model with a piece per token, a character per byte, the negative rank
as score and no normalisation gives the same ids. Nothing is trained.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from channelwise.llm.batches import (
    to_binary_array,
    get_values_and_offsets,
    map_slices,
    cache_per_worker,
)
from channelwise.llm.columns import null_to_empty, with_struct_fields
from channelwise.llm.word_cache import (
    SLICE_BYTES,
    WordCache,
    to_token_ids_array,
    token_ids_type,
)

# The pre-tokens of the public 50k byte-level vocabularies; no token spans two of them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b is the letter U+0100 + b in the model, so that no piece holds white space or a control character.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_CHAR.items()}

# Values of the enums ``SentencePiece.Type`` and ``TrainerSpec.ModelType`` in sentencepiece_model.proto.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2

_CACHE_BYTES = 20 << 20


def encode_documents(
    docs: DataFrame, ranks_file: str, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Add the ``token_ids`` of each whole text and their number, ``n_tokens``, with no shuffle.

    A null text counts as empty and has no ids. No text is read as a special token.

    Args:
        ranks_file: a local file with a base64 token and its rank on each line.
        packed: return the ids as little-endian unsigned 32-bit integers instead of a list.
        decode: also add ``decoded``, the bytes that the ids decode to, in the same pass.
    """
    codec = cache_per_worker(
        docs.sparkSession, partial(ByteBpeCodec, read_ranks(ranks_file))
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, bounds = codec().encode(texts)
        fields = {
            "token_ids": to_token_ids_array(ids, bounds, packed),
            "n_tokens": pa.array(np.diff(bounds)),
        }
        if decode:
            fields["decoded"] = codec().decode(ids, bounds)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result = f"token_ids {token_ids_type(packed)}, n_tokens bigint" + (
        ", decoded binary" if decode else ""
    )
    return with_struct_fields(
        docs,
        map_slices(
            docs.sparkSession, encode, null_to_empty("text"), result, SLICE_BYTES
        ),
    )


def decode_documents(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of the list ``token_ids``. Nulls decode to nothing; an unknown id fails."""
    codec = cache_per_worker(
        rows.sparkSession, partial(ByteBpeCodec, read_ranks(ranks_file))
    )
    ids = coalesce(array_compact("token_ids"), array().cast("array<int>"))

    def decode(lists: pa.Array) -> pa.Array:
        return codec().decode(*get_values_and_offsets(lists))

    return rows.withColumn(
        "decoded",
        map_slices(rows.sparkSession, decode, ids, "binary", SLICE_BYTES // 4),
    )


def read_ranks(ranks_file: str) -> list[bytes]:
    """The token of each rank; a rank that the file leaves out is empty."""
    lines = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """A SentencePiece ``ModelProto`` in which each token's id is its rank."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _encode_proto_field(
            1,
            _encode_proto_field(1, text.encode())
            + _encode_proto_field(2, score)
            + _encode_proto_field(3, kind),
        )

    pieces = [
        (
            piece(_bytes_to_chars(token), -float(rank), _NORMAL)
            if token
            else piece(f"<{rank}>", 0.0, _CONTROL)
        )
        for rank, token in enumerate(tokens)
    ]
    trainer = _encode_proto_field(3, _BPE_MODEL_TYPE)
    # Fields 3 to 5: add no dummy prefix, keep repeated white space, and do not escape it.
    normaliser = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            piece("<unk>", 0.0, _UNKNOWN),
            _encode_proto_field(2, trainer),
            _encode_proto_field(3, normaliser),
        ]
    )


class ByteBpeCodec:
    """The model of one vocabulary, as a task uses it."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=serialise_model(tokens)
        )
        pieces = [
            self._model.id_to_piece(rank) if token else ""
            for rank, token in enumerate(tokens)
        ]
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._bytes = pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.binary(),
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.encode = WordCache(self._encode_words, _CACHE_BYTES).encode

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of the ids between each two bounds."""
        data, token_bounds = get_values_and_offsets(self._bytes.take(ids))
        return to_binary_array(data, token_bounds[bounds])

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        split = list(map(self._split, words))
        distinct = list(set(chain.from_iterable(split)))
        spelled = [_bytes_to_chars(pre_token.encode()) for pre_token in distinct]
        merged = self._model.encode(spelled, num_threads=1) if spelled else []
        # A pre-token that is in the vocabulary is that token, even where no order of merges leads to it.
        ids = {
            pre_token: [self._ranks[piece]] if piece in self._ranks else found
            for pre_token, piece, found in zip(distinct, spelled, merged)
        }
        return (
            [token for pre_token in parts for token in ids[pre_token]]
            for parts in split
        )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_proto_field(number: int, value: int | float | bytes) -> bytes:
    """One field in the wire format of Protocol Buffers."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
