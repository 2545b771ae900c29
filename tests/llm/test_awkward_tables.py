"""Test every operator and stage on empty input and on extra columns that collide with internal column names."""

from functools import partial

import pytest
from pyspark.sql.functions import create_map, lit

from channelwise.llm import queries
from channelwise.llm.byte_bpe import encode_documents
from channelwise.llm.decontamination import flag_contamination
from channelwise.llm.html_text import extract_main_text
from channelwise.llm.jaccard_join import similarity_classes
from channelwise.llm.language_id import identify_languages, train_language_filters
from channelwise.llm.quality_rules import judge_quality
from channelwise.llm.repeated_spans import remove_repeats
from channelwise.llm.secret_scan import scan_secrets
from channelwise.llm.url_filter import extract_declared_aliases, apply_url_rules
from channelwise.llm.word_cache import resolve_tokenizer_path
from channelwise.sources.tables import create_small_table
from corpus_pipeline import STAGES
from tests.llm.support import generate_text
from tests.support import in_background

CONFLICTING_COLUMNS = (
    "doc found fields key First words at seed start end part size node _salt "
    "kept score n_tokens class_id removed verdict contaminated secret_spans"
).split()
SCHEMA = "doc_id bigint, text string, lang string, url string, html string"
ROWS = [
    # The password is a dummy test value.
    *[
        (
            1,
            generate_text(1, 80) + " password=made-up-1",
            "en",
            "http://a.net/x",
            "<p>one</p>",
        )
    ]
    * 2,
    (2, generate_text(2, 80), "fr", "nonsense", ""),
    (None, None, None, None, None),
]


def judge_pages(pages):
    rules = create_small_table(
        pages.sparkSession,
        queries.URL_RULES,
        "host string, path string, verdict string",
    )
    return apply_url_rules(pages, rules, extract_declared_aliases(pages))


# Each operator is keyed by a column that it overwrites.
OPERATORS = {
    "verdict": judge_pages,
    "contaminated": lambda docs: flag_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "score": lambda docs: identify_languages(docs, train_language_filters(docs)),
    "n_tokens": lambda docs: encode_documents(
        docs, resolve_tokenizer_path(queries.BYTE_RANKS)
    ),
    "kept": judge_quality,
    "removed": remove_repeats,
    "secret_spans": scan_secrets,
    "text": extract_main_text,
    "class_id": similarity_classes,
}


@pytest.fixture(scope="module")
def crowded(spark):
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS} | {
        "a.map": create_map(lit(1), lit(2))
    }
    return create_small_table(spark, ROWS, SCHEMA).withColumns(extra_columns)


@pytest.fixture(scope="module")
def results(spark, crowded, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("data"))
    benchmark = create_small_table(
        spark, [(7, ROWS[2][1])], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    transforms = OPERATORS | {
        name: partial(stage, spark, sf_dir=data_dir) for name, stage in STAGES
    }

    def run_transform(transform, docs):
        result = transform(docs)
        return result.columns, result.collect()

    tables = {"crowded": crowded, "empty": create_small_table(spark, [], SCHEMA)}
    jobs = {
        (name, kind): partial(run_transform, transforms[name], tables[kind])
        for kind in tables
        for name in transforms
    }
    with in_background(jobs) as futures:
        yield futures


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_overwrites_only_its_output_columns(results, added):
    columns, rows = results[added, "crowded"].result()
    assert len(rows) == len(ROWS) and len(set(columns)) == len(columns)
    assert all(
        (row[name] == "mine") == (name != added)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
    assert all(row["a.map"] == {1: 2} for row in rows)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [1, 1, 2]),
        ("near_duplicates", [1, 2, None]),
        ("decontamination", [1, 1, None]),
        ("secret_scan", [1, 1, 2, None]),
        ("byte_bpe", [1, 1, 2, None]),
    ],
)
def test_stage_preserves_extra_columns(results, crowded, stage, kept):
    columns, rows = results[stage, "crowded"].result()
    assert sorted((row.doc_id for row in rows), key=str) == kept
    if stage != STAGES[-1][0]:
        assert columns == crowded.columns
        assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_empty_input_produces_empty_output(results, name):
    assert results[name, "empty"].result()[1] == []
