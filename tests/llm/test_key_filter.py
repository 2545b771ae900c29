"""Test that the key filter has no false negatives, even when saturated."""

import pytest
from pyspark.sql.functions import col, lit

from channelwise.llm import key_filter


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(key_filter.MAX_WORDS, 1005), (16, 20_000)]
)
def test_splits_rows_into_disjoint_sets_without_false_negatives(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    id_filter = key_filter.KeyFilter(spark.range(0, 20_000, 20), "id")
    df = spark.range(20_000).withColumns({"row": lit(-1), "words": lit("mine")})
    candidate_ids = [row.id for row in id_filter.possible(df, col("id")).collect()]
    rejected_ids = [row.id for row in id_filter.impossible(df, col("id")).collect()]
    assert (
        set(range(0, 20_000, 20)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(20_000))
