"""Test the serialised SentencePiece model against tiktoken and verify round-trip decoding."""

import base64
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from channelwise.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeCodec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from channelwise.llm.queries import BYTE_RANKS
from channelwise.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0    　▁﻿�'.,!?:;1٣éßя日😀",
    *["'s", "'ll", "  ", "the", "A", "aaaa", "<unk>", "<|endoftext|>"],
]


def build_reference_encoding(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    tokens = read_ranks(resolve_tokenizer_path(request.param))
    return ByteBpeCodec(tokens), build_reference_encoding(tokens)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, texts):
    codec, reference = vocabulary
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(reference.encode_ordinary, texts))
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_handles_token_unreachable_by_merges_and_rank_gaps(tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"xyz": 256, b"ab": 300}
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    ids, _ = ByteBpeCodec(read_ranks(str(tmp_path / "ranks"))).encode(
        pa.array(["xyz", "xyzab"])
    )
    assert ids.tolist() == [256, *b"xyz", 300]
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        ByteBpeCodec([b"a", b"b"])


def test_cache_overflow_does_not_change_token_ids():
    cache = WordCache(
        lambda words: (list(word.encode()) for word in words), max_bytes=200
    )
    for seed in (0, 1, 0, 2):
        assert (
            bytes(cache.encode(pa.array([generate_text(seed, 40)]))[0].tolist())
            == generate_text(seed, 40).encode()
        )


def test_document_encode_decode_round_trip(spark):
    ranks_file = resolve_tokenizer_path(BYTE_RANKS)
    rows = [*EDGE_CASE_ROWS, (1, "".join(Random(0).choices("abc", k=20_000)))]
    actual = decode_documents(
        encode_documents(create_documents_df(spark, rows), ranks_file), ranks_file
    ).collect()
    reference = build_reference_encoding(read_ranks(ranks_file))
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded == (row.text or "").encode()
