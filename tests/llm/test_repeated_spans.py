"""Test the run-length index and repeated-span removal against brute-force references."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelwise.llm import queries
from channelwise.llm.repeated_spans import remove_repeats
from channelwise.llm.run_length_index import SENTINEL, RunLengthIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows


def remove_repeated_spans_reference(rows, window):
    """Yield each document's ID, removed byte ranges and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 20]), max_size=10
    ).map(b"".join)
)
def test_index_bwt_and_matching_statistics_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    index = RunLengthIndex.of(data)
    starts = range(len(text) + 1)
    expected_bwt = [
        text[i - 1] if i else SENTINEL for i in sorted(starts, key=lambda i: text[i:])
    ]
    assert np.repeat(index.symbols, index.lengths).tolist() == expected_bwt
    match_lengths = [
        max(len(commonprefix([text[a:], text[b:]])) for b in starts if a != b)
        for a in starts[:-1]
    ]
    assert index.matching_statistics(data).tolist() == match_lengths


def test_duplicate_text_adds_few_bwt_runs():
    single_index, repeated_index = (
        RunLengthIndex.of(np.frombuffer(generate_text(0, 200).encode() * n, np.uint8))
        for n in (1, 100)
    )
    assert len(repeated_index.lengths) < len(single_index.lengths) + 10


def test_removes_only_repeated_spans_of_at_least_400_bytes(spark, tmp_path):
    passage = generate_text("passage", 100).encode("ascii", "ignore").decode()
    long_text = EDGE_CASE_ROWS[5][1]
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"({passage[100:499]})",
        f"|{passage[100:499]}|",
    ]
    texts += ["a" * 400, "b" * 401, "éx" * 300]
    texts += [
        replace_words(long_text[50_000:80_000], *range(0, 4000, 70)),
        long_text[-500:],
    ]
    texts += [
        f"{generate_text(1, 90)} {generate_text(2, 30)} {generate_text(1, 90)}",
        generate_text(3, 100)[:300],
        generate_text(3, 100)[300:],
    ]
    rows = [*enumerate([*texts, generate_text(3, 100)]), *EDGE_CASE_ROWS]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(ranges),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, ranges, kept_bytes in remove_repeated_spans_reference(rows, 400)
        for n_removed in [sum(end - start for start, end in ranges)]
    ]
    assert [row[2] for row in expected[:6]] == [400, 400, 0, 0, 0, 401]
    assert_same_rows(queries.repeated_bytes(spark, str(tmp_path)).collect(), expected)


def test_splitting_skewed_anchors_finds_all_repeats(spark):
    rng = Random(0)
    passage = generate_text("passage", 5)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = [
        (n, generate_noise() + passage[rng.randint(0, 20) :] + generate_noise())
        for n in range(200)
    ]
    result_rows = remove_repeats(
        create_documents_df(spark, rows), min_length=30, crowded=3
    ).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], row.kept_bytes)
        for row in result_rows
    ]
    assert_same_rows(actual, remove_repeated_spans_reference(rows, 30))


def test_rejects_min_length_too_large_for_chunks(spark):
    with pytest.raises(ValueError, match="least length"):
        remove_repeats(create_documents_df(spark, []), min_length=1 << 20)
