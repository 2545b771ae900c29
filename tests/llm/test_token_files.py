"""Test Elias-Fano encoding, and check token files against the reference tokenizer."""

import io
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from channelwise.llm import queries
from channelwise.llm.elias_fano import EliasFano
from channelwise.llm.token_files import (
    Shard,
    read_token_files,
    open_shard_filesystem,
    write_token_files,
)
from channelwise.llm.word_cache import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.llm.test_byte_bpe import EDGE_CASE_FRAGMENTS
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text, eos_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=300).map(sorted)
)
def test_elias_fano_round_trips_sorted_sequences(values):
    deserialized = EliasFano.read(io.BytesIO(EliasFano.of(values).to_bytes()))
    assert deserialized.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 20_000))
    encoded = EliasFano.of(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.5
    )
    assert (encoded.take(np.arange(len(offsets))) == offsets).all()
    with pytest.raises(IndexError):
        encoded.take([len(offsets)])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of([2, 1])


def test_files_contain_all_token_ids_in_document_order(
    spark, tmp_path, vocabulary, ids_of
):
    rng = Random(0)
    output_dir = tmp_path / "token files"
    rows = [
        (7 * n - 300, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n)))
        for n in range(100)
    ]
    rows += [*EDGE_CASE_ROWS, (-(2**63), "lowest"), (2**63 - 1, "highest")]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"tie": lit("mine"), "origin": lit("mine")}
    )
    write_token_files(docs_df, str(output_dir), vocabulary, 2, shard_tokens=2000)
    shard_paths = sorted(output_dir.glob("shards/*.bin"))
    (output_dir / "shards" / "00000000-000000-of-a-lost-attempt.bin").write_bytes(
        b"\x01\x00"
    )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in actual],
        [(n, ids_of(text)) for n, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    stored_ids = np.concatenate([np.fromfile(path, "<u2") for path in shard_paths])
    assert len(shard_paths) > 2 and stored_ids.tolist() == [
        token for row in actual for token in row.token_ids
    ]
    first_shard = Shard(
        open_shard_filesystem(spark, str(output_dir)), shard_paths[0].stem
    )
    assert first_shard.token_ids(3, 4)[0].tolist() == actual[3].token_ids
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), vocabulary, 2)


@pytest.mark.parametrize("rows", [[], [(1, "wide ids")]], ids=["empty", "wide"])
def test_handles_empty_input_and_token_ids_over_16_bits(
    spark, tmp_path, vocabulary, ids_of, rows
):
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), vocabulary, 70_000
    )
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert [row.token_ids for row in actual] == [
        ids_of(text, 70_000) for _, text in rows
    ]


def test_query_returns_document_offsets_and_checksums(spark, tmp_path, ids_of):
    create_documents_df(spark, [(5, generate_text(5, 30)), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids = np.array(ids_of(generate_text(5, 30)), "<u4")
    expected = [
        (3, 0, 1, zlib.crc32(b"\x02\0\0\0")),
        (5, 1, len(token_ids), zlib.crc32(token_ids.tobytes())),
    ]
    assert_same_rows(
        queries.token_file_contents(spark, str(tmp_path)).collect(), expected
    )
