"""Test the pipeline end to end on a corpus with one test case per stage."""

from pyspark.sql.functions import lit

import corpus_pipeline
from channelwise.llm.byte_bpe import decode_documents
from channelwise.llm.queries import BYTE_RANKS
from channelwise.llm.word_cache import resolve_tokenizer_path
from channelwise.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows

# The password is a dummy test value.
TEXT_WITH_SECRET = f"{generate_text(6, 80)} password=made-up-1 end"
REDACTED_TEXT = TEXT_WITH_SECRET.replace("made-up-1", "[REDACTED]")


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    clean_text = generate_text(2, 200)
    texts_by_id = {
        1: clean_text.upper(),
        2: clean_text,
        3: clean_text,
        4: replace_words(clean_text, 100),
        5: f"{generate_text(5, 80)} {replace_words(benchmark_text, 9)}",
        6: TEXT_WITH_SECRET,
    }
    create_documents_df(spark, [*texts_by_id.items(), *EDGE_CASE_ROWS]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark = create_small_table(
        spark, [(0, benchmark_text)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)), resolve_tokenizer_path(BYTE_RANKS)
    ).collect()
    expected = {
        (2, clean_text),
        (6, REDACTED_TEXT),
        *(row for row in EDGE_CASE_ROWS if len(row[1] or "") > 100),
    }
    assert_same_rows([(row.doc_id, row.decoded.decode()) for row in rows], expected)
    assert all(row.decodes_back and row.n_tokens == len(row.token_ids) for row in rows)


def test_redaction_updates_length_of_redacted_rows(spark):
    docs = create_documents_df(
        spark, [(1, TEXT_WITH_SECRET), (2, "untouched")]
    ).withColumn("n_chars", lit(-1).cast("long"))
    redacted = corpus_pipeline.redact(spark, docs, "")
    assert redacted.dtypes == docs.dtypes
    assert_same_rows(
        redacted.collect(),
        [(1, REDACTED_TEXT, len(REDACTED_TEXT)), (2, "untouched", -1)],
    )
