"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from channelwise.llm import jaccard_join
from channelwise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from channelwise.llm.key_filter import KeyFilter
from channelwise.llm.minhash import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, in_background, find_connected_components


def generate_corpus():
    rng = Random(0)
    base_text = generate_text("base", 150)
    chain_words = generate_text("chain", 400).split()
    texts = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(0, 4)))
        for _ in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 100, 10)]
    # Sharing 4 of 5 n-grams exactly meets the similarity threshold; 3 of 4 falls below it.
    texts += [
        generate_text("edge", 9),
        generate_text("edge", 8),
        generate_text("short", 8),
        generate_text("short", 7),
    ]
    texts += [
        "Two words",
        "two\nWORDS",
        "two words more",
        *[generate_text("copy", 40)] * 30,
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, base_text),
    ]


def ngrams(text):
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


ROWS = generate_corpus()
NGRAM_SETS = [ngrams(text) for _, text in ROWS]
PAIR_SIMILARITIES = {
    (i, j): common / union
    for i, j in combinations(range(len(ROWS)), 2)
    if (common := len(NGRAM_SETS[i] & NGRAM_SETS[j]))
    and 5 * common >= 4 * (union := len(NGRAM_SETS[i] | NGRAM_SETS[j]))
}
COMPONENTS = find_connected_components(
    [*PAIR_SIMILARITIES, *((i, i) for i in range(len(ROWS)))]
)


def min_doc_id(row_indices):
    return min(
        (ROWS[i][0] for i in row_indices if ROWS[i][0] is not None), default=None
    )


def get_component_members(row_index):
    return [i for i in COMPONENTS if COMPONENTS[i] == COMPONENTS[row_index]]


@pytest.fixture(scope="module")
def results(spark, shuffling_spark):
    """Run the jobs in the background. A small block size makes the large group span many tiles."""
    jobs = {
        "classes": lambda: similarity_classes(
            create_documents_df(shuffling_spark, ROWS), block_texts=8
        ).collect(),
        "pairs": lambda: find_similar_pairs(
            create_documents_df(spark, ROWS), block_texts=8
        ).collect(),
        "kept": lambda: drop_near_duplicates(
            create_documents_df(spark, ROWS)
        ).collect(),
    }
    with in_background(jobs) as futures:
        yield futures


def test_similarity_classes_and_edge_counts_match_brute_force(results):
    expected = [
        (
            *ROWS[i],
            min_doc_id(get_component_members(i)),
            len(get_component_members(i)),
            sum(i in pair for pair in PAIR_SIMILARITIES),
        )
        for i in range(len(ROWS))
    ]
    assert_same_rows(results["classes"].result(), expected)


def test_returns_each_similar_pair_of_distinct_texts_once(results):
    def get_canonical_id(row_index):
        return min_doc_id(
            i for i in range(len(ROWS)) if ROWS[i][1] == ROWS[row_index][1]
        )

    expected = {
        (*sorted(map(get_canonical_id, pair)), PAIR_SIMILARITIES[pair])
        for pair in PAIR_SIMILARITIES
        if get_canonical_id(pair[0]) != get_canonical_id(pair[1])
    }
    assert_same_rows(results["pairs"].result(), expected)


def test_deduplication_keeps_one_row_per_similarity_class(results):
    deduplicated_rows = results["kept"].result()
    expected = [
        (min_doc_id(get_component_members(i)),) for i in set(COMPONENTS.values())
    ]
    assert_same_rows([row[:1] for row in deduplicated_rows], expected)
    assert set(deduplicated_rows) <= set(ROWS)


def test_large_near_duplicate_cluster_needs_linear_comparisons(spark):
    page = generate_text("page", 200)
    rows = [
        *((n, f"{page} visit{n}") for n in range(600)),
        (600, replace_words(page, 30, 90, 150)),
    ]
    with mock.patch.object(
        jaccard_join, "_verify", wraps=jaccard_join._verify
    ) as verify_spy:
        classes = similarity_classes(create_documents_df(spark, rows), block_texts=20)
    assert classes.drop("doc_id", "text").distinct().collect() == [(0, 601, 600)]
    assert sum(call.args[0].count() for call in verify_spy.mock_calls) < 3 * len(rows)


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.999), (0.8, 0.9), (0.5, 0.99)]
)
def test_lsh_banding_meets_target_recall_at_threshold(threshold, recall):
    config = SimilarityConfig(1, threshold, recall)
    num_pairs = 3000
    word_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (num_pairs, 50))
    subsets = word_hashes[:, : int(50 * threshold)]
    full_bands, subset_bands = (
        config.band_hashes(pa.array(list(hashes))) for hashes in (word_hashes, subsets)
    )
    actual_recall = (
        (np.array(full_bands.to_pylist()) == np.array(subset_bands.to_pylist()))
        .any(axis=1)
        .mean()
    )
    assert actual_recall >= recall - 3 * (recall * (1 - recall) / num_pairs) ** 0.5
    assert np.prod(config.banding) <= config.max_hashes


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01, max_hashes=16)


def test_key_filter_false_positives_do_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr(KeyFilter, "possible", lambda self, df, key: df)
    monkeypatch.setattr(KeyFilter, "impossible", lambda self, df, key: df.limit(0))
    text = " ".join(f"word{number}" for number in range(100))
    expected_rows = [
        (1, text),
        (4, "alone"),
        (None, "unnamed"),
        *[(5, None), (6, " ")] * 2,
    ]
    duplicate_rows = [
        (1, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (None, "unnamed"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            create_documents_df(spark, duplicate_rows + expected_rows)
        ).collect(),
        expected_rows,
    )
