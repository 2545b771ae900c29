"""Helpers for aggregating per-document operator results (findings) and joining them back to documents.

The join key is ``doc``, a hash of the document id and text. Rows with a null or duplicate id therefore
receive only the findings for their own text, and exact duplicates all receive the same findings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from channelwise.functions.columns import unique_column_name
from channelwise.llm.columns import digest
from channelwise.llm.key_filter import KeyFilter
from channelwise.operators.joins import lookup_join
from channelwise.sources.scratch import checkpoint_to_parquet

RANGES_TYPE = "array<struct<start: bigint, end: bigint>>"


def document_key() -> Column:
    """Return the ``doc`` join key, a hash of ``doc_id`` and ``text``."""
    return digest("doc_id", "text")


def join_findings(
    docs_df: DataFrame,
    findings_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join findings to documents and add the columns returned by ``build_columns``.

    ``build_columns`` receives the document's single findings row as a struct, or null if it has none.
    Only documents that may have findings are shuffled; the rest bypass the join.
    """
    findings_df = checkpoint_to_parquet(findings_df)
    key_col = unique_column_name(docs_df, "doc")
    findings_col = unique_column_name(docs_df, "found")
    lookup_df = findings_df.select(
        col("doc").alias(key_col),
        struct(*findings_df.drop("doc").columns).alias(findings_col),
    )
    key_filter = KeyFilter(findings_df, "doc")
    joined_df = lookup_join(
        key_filter.possible(docs_df, document_key()).withColumn(
            key_col, document_key()
        ),
        lookup_df,
        [key_col],
    )
    combined_df = key_filter.impossible(docs_df, document_key()).unionByName(
        joined_df.drop(key_col), allowMissingColumns=True
    )
    return combined_df.withColumns(dict(build_columns(col(findings_col)))).drop(
        findings_col
    )


def join_document_text(
    df: DataFrame, key_col: str, docs_df: DataFrame, doc_key: Column
) -> DataFrame:
    """Add each document's ``text`` to ``df`` by joining ``key_col`` to ``doc_key``.

    Documents are pre-filtered by key so that few unmatched texts are shuffled.
    """
    texts_df = (
        KeyFilter(df, key_col)
        .possible(docs_df, doc_key)
        .select(doc_key.alias(key_col), "text")
    )
    return df.join(texts_df.dropDuplicates([key_col]), key_col)


def merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into a sorted ``ranges`` array per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = (
        ranges_df.select("doc", "start", "end")
        .distinct()
        .withColumn("opens", col("start") > prev_max_end)
    )
    grouped_runs = flagged_df.withColumn(
        "run", count_if("opens").over(doc_window)
    ).groupBy("doc", "run")
    merged_df = grouped_runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_ranges = sort_array(collect_list(struct("start", "end")))
    return merged_df.groupBy("doc").agg(sorted_ranges.cast(RANGES_TYPE).alias("ranges"))


def coalesce_ranges(ranges: Column) -> Column:
    """Replace a null ranges array with an empty array."""
    return coalesce(ranges, array().cast(RANGES_TYPE))


def total_length(ranges: Column) -> Column:
    """Return the total number of positions covered by an array of merged ranges."""
    return aggregate(
        ranges, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def map_range_gaps(
    ranges: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each gap before, between and after merged ranges; ``start`` is 1-based."""

    def map_gap(index: Column) -> Column:
        start = coalesce(get(ranges, index - 1)["end"], lit(0))
        end = coalesce(get(ranges, index)["start"], size)
        return func((start + 1).cast("int"), (end - start).cast("int"))

    return transform(sequence(lit(0), F.size(ranges)), map_gap)
