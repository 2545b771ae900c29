"""Test quality counts against a Python reference, and each threshold on synthetic text that violates it."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import avg, col

from channelwise.llm import queries
from channelwise.llm.quality_rules import Threshold, judge_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "😀#\t", " ", "b\r\n", "\v"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    quality_df = judge_quality(create_documents_df(spark, rows))
    counts_df = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        counts_df.collect(),
        [(doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows],
    )


def test_each_rule_rejects_only_text_that_violates_it(spark):
    def generate_lines(template):
        return "\n".join(template.format(generate_text(seed, 20)) for seed in range(5))

    texts_by_rule = {
        "": generate_text(0, 50),
        "too_short": generate_text(0, 49),
        "repeated_words": generate_text(0, 49) + " spam" * 51,
        "word_length": generate_text(0, 60) + "x" * 900,
        "symbols": generate_text(0, 60) + "#" * 7,
        "capitals": generate_text(0, 60).upper() + " of the",
        "stop_words": " ".join(f"w{n}x" for n in range(60)),
        "repeated_lines": "\n".join(
            [generate_text(0, 30), "", generate_text(1, 30), *["menu"] * 6]
        ),
        "bullet_lines": generate_lines("- {}"),
        "ellipsis_lines": generate_lines("{}... "),
    }
    docs_df = create_documents_df(
        spark, [*enumerate(texts_by_rule.values()), (99, None)]
    )
    failed_rules = {
        row.text: ",".join(row.failed_rules) for row in judge_quality(docs_df).collect()
    }
    assert failed_rules == {text: rule for rule, text in texts_by_rule.items()} | {
        None: "too_short"
    }
    assert filter_by_quality(docs_df).collect() == [(0, texts_by_rule[""])]


def test_threshold_bounds_are_inclusive(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n_symbols, "a " * 99 + "b" + "#" * n_symbols)
            for n_symbols in (6, 7, 29, 30)
        ],
    )
    filtered_df = filter_by_quality(
        docs_df, [Threshold("symbols", "n_symbols", "n_words", least=0.07, most=0.29)]
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [7, 29]


def test_sample_verdicts_match_labels_without_shuffle_or_python_udfs(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(verdicts_df))
    assert_matches_sql(verdicts_df, sample_dir, queries.QUALITY_COUNTS_SQL)
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).where("n_words >= 50")
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.05
