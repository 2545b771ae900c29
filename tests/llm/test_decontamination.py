"""Test spaced-seed matching against a brute-force comparison of all window pairs."""

import re
from itertools import combinations
from random import Random

import pytest

from channelwise.llm.decontamination import (
    SpacedSeedConfig,
    drop_contaminated,
    flag_contamination,
)
from channelwise.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows


def create_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id bigint, text string")


def find_overlap_positions(text, item_text):
    """Return the word positions in ``text`` from the first to the last match of each window with enough matches."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item_text)
    )
    overlap_positions = set()
    for shift in {
        pos - item_pos
        for pos, word in enumerate(doc_words)
        for item_pos, w in enumerate(item_words)
        if w == word
    }:
        match_positions = [
            pos + shift
            for pos, word in enumerate(item_words)
            if doc_words[max(pos + shift, 0) :][:1] == [word]
        ]
        match_positions = [pos for pos in match_positions if pos >= 0]
        for start in match_positions if len(item_words) >= 7 else []:
            window = [pos for pos in match_positions if start <= pos < start + 13]
            if len(window) >= min(11, len(item_words)):
                overlap_positions |= set(range(start, window[-1] + 1))
    return overlap_positions


def test_detected_overlaps_match_brute_force(shuffling_spark):
    rng = Random(0)
    items = [
        (0, generate_text("a", 13)),
        (1, generate_text("b", 40)),
        (2, generate_text("c", 7)),
        (3, generate_text("d", 6)),
        (4, None),
    ]
    items += [items[0], (None, generate_text("e", 12))]
    texts = [
        f"before {replace_words(items[0][1], *pair)} after"
        for pair in combinations(range(13), 2)
    ]
    for _, item_text in [*items[:4], items[-1]] * 12:
        edited_words = replace_words(
            item_text, *rng.sample(range(40), rng.randint(0, 14))
        ).split()
        texts.append(
            ", ".join(
                [
                    generate_text(len(texts), rng.randint(0, 3)),
                    *edited_words[rng.randint(0, 2) :],
                ]
            )
        )
    texts += [
        items[2][1].upper(),
        items[3][1],
        f"{items[1][1]}.\n{items[0][1]}",
        None,
        "",
    ]

    expected = []
    for doc_id, text in enumerate(texts):
        overlaps = {
            item_id: positions
            for item_id, item_text in items
            if (positions := find_overlap_positions(text, item_text))
        }
        expected.append(
            (
                doc_id,
                bool(overlaps),
                sorted(set(overlaps) - {None}),
                len(set().union(*overlaps.values())),
            )
        )
    docs = create_documents_df(shuffling_spark, enumerate(texts))
    flagged = flag_contamination(docs, create_benchmark_df(shuffling_spark, items))
    assert_same_rows(flagged.drop("text", "overlaps").collect(), expected)
    assert (
        all(row[1] for row in expected[:78])
        and sum(not row[1] for row in expected) > 15
    )


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    item_text = generate_text("item", 20)
    contaminated_rows = [
        (9008, item_text),
        (None, item_text),
        *[(1, f"{generate_text(1, 30_000)} {item_text}")] * 2,
    ]
    docs = create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    assert_same_rows(
        drop_contaminated(docs, create_benchmark_df(spark, [(0, item_text)])).collect(),
        EDGE_CASE_ROWS,
    )
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS + contaminated_rows
    )


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeedConfig(masks=("111111",))
