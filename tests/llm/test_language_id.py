"""Test language identification: held-out accuracy, false-positive correction and low-information texts."""

import zlib

import pyarrow as pa
import pytest

from channelwise.llm import queries
from channelwise.llm.language_id import identify_languages, train_language_filters
from channelwise.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text


def generate_synthetic_language_text(language_index, seed, num_words):
    """Generate text in a synthetic language with its own character range."""
    return "".join(
        c if c == " " else chr(0x4E00 + 256 * language_index + ord(c))
        for c in generate_text(seed, num_words)
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir)
    rows = predictions.join(
        queries.read_table(spark, sample_dir, "documents").drop("text"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_handles_more_than_eight_languages_and_low_information_texts(spark):
    training_rows = [
        (f"l{n}", generate_synthetic_language_text(n, 0, 200 + 10 * n))
        for n in range(11)
    ] + [(None, "q"), ("l0", None)]
    filters = train_language_filters(
        create_small_table(spark, training_rows, "lang string, text string")
    )
    # The language changes partway through this long text; the larger second part should determine the prediction.
    mixed_text = generate_synthetic_language_text(
        1, 2, 10_000
    ) + generate_synthetic_language_text(4, 3, 15_000)
    rows = [
        *((n, generate_synthetic_language_text(n, 1, 12)) for n in range(11)),
        (11, "12 + 3 = ?"),
        (12, mixed_text),
        *EDGE_CASE_ROWS,
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(
            create_documents_df(spark, rows), filters
        ).collect()
    }

    assert [predictions[n].lang_pred for n in (*range(11), 12)] == [
        *(f"l{n}" for n in range(11)),
        "l4",
    ]
    assert {predictions[n][2:] for n in (11, 9001, 9002, 9003)} == {("und", 0)}
    assert predictions[9004][2:] == ("l10", 0)


def test_scores_are_corrected_for_filter_false_positives(spark):
    training_rows = [("large", generate_text(0, 3000)), ("small", "xq jq xq jq")]
    filters = train_language_filters(
        create_small_table(spark, training_rows, "lang string, text string"),
        slot_bits=14,
    )
    assert filters.false_positive_rates[0] > 0.2
    unknown_lang_text = " ".join(
        generate_synthetic_language_text(n, n, 40) for n in range(20)
    )
    small_lang_text = " xq jq" * 150
    (large_score, small_score), training_text_scores = filters.shares(
        pa.array([unknown_lang_text + small_lang_text, generate_text(0, 3000)])
    )
    assert (
        large_score
        < small_score
        == pytest.approx(
            len(small_lang_text) / len((unknown_lang_text + small_lang_text).encode()),
            abs=0.005,
        )
    )
    assert training_text_scores[0] == pytest.approx(1)


def test_language_is_undetermined_without_training_labels(spark):
    filters = train_language_filters(
        create_small_table(spark, [(None, "words")], "lang string, text string")
    )
    assert identify_languages(
        create_documents_df(spark, [(1, "words")]), filters
    ).collect() == [(1, "words", "und", 0)]
