"""Helpers and small synthetic corpora for testing the text operators."""

from random import Random

from channelwise.sources.tables import create_small_table

SYLLABLES = "ba do fi gu ka le mo né pu ra si tö vu wy ze".split()


def generate_text(seed, num_words):
    """Generate synthetic text in which every fourth word is a stop word."""
    rng = Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 0
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for i in range(num_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given zero-based positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


# Nulls, empty and very long texts, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "x"),
    (9005, "日本語 😀 é  \x00 İ\r\n"),
    (9006, generate_text("long", 30_000)),
    *[(9007, generate_text("twice", 90))] * 2,
    (9008, generate_text("one", 70)),
    (9008, generate_text("other", 70)),
    (None, generate_text("unnamed", 70)),
    (None, None),
]


def create_documents_df(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, text string").repartition(3)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
