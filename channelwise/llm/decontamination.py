"""Benchmark decontamination with spaced seeds, using only built-in Spark functions.

By default, a document overlaps a benchmark item if they share a 13-word window with at most two substitutions.
A spaced seed hashes only the words selected by a mask, so it still matches when the other words differ.
Documents and items are joined on their seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from channelwise.functions.columns import unique_column_name
from channelwise.llm.columns import null_to_empty
from channelwise.llm.findings import (
    document_key,
    merge_ranges,
    coalesce_ranges,
    total_length,
    join_findings,
)
from channelwise.llm.key_filter import KeyFilter
from channelwise.operators.joins import lookup_join
from channelwise.sources.scratch import checkpoint_to_parquet

# Words are lowercased before comparison; punctuation and other separators are ignored.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Overlap thresholds and seed masks. The masks are validated to detect every qualifying overlap.

    Items with fewer than ``window - substitutions`` words must match in full. Items with fewer than
    ``shortest_item`` words never match, since such short phrases are too common to indicate contamination.
    """

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 7

    def __post_init__(self) -> None:
        if (
            not all(mask[0] == mask[-1] == "1" for mask in self.masks)
            or self.lead + self.window > 62
        ):
            raise ValueError(
                "masks must begin and end with 1, and the words around a hit must fit in a long"
            )
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("no mask fits in the shortest item")
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(
                all(shift + offset not in replaced for offset in _mask_offsets(mask))
                for mask in self.masks
                for shift in range(self.window - len(mask) + 1)
            ):
                raise ValueError(
                    f"the masks would miss a window with the words {replaced} replaced"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before a seed hit it contains."""
        return self.window - min(map(len, self.masks))


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` (sorted), ``overlaps`` (word ranges) and ``n_overlap_words`` columns.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Text that is null or has no words never
    matches on either side, and an empty benchmark flags no documents. An item with a null id still flags
    matching documents, but is omitted from ``item_ids``.
    """
    overlaps_df = checkpoint_to_parquet(find_overlaps(docs_df, benchmark_df, config))
    item_ids_df = overlaps_df.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    def build_columns(findings: Column) -> dict[str, Column]:
        ranges = coalesce_ranges(findings["ranges"])
        return {
            "contaminated": findings.isNotNull(),
            "item_ids": coalesce(findings["item_ids"], array()),
            "overlaps": ranges,
            "n_overlap_words": total_length(ranges),
        }

    return join_findings(
        docs_df, merge_ranges(overlaps_df).join(item_ids_df, "doc"), build_columns
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    is_clean_col = unique_column_name(docs_df, "clean")
    contaminated_df = (
        find_overlaps(docs_df, benchmark_df, config).groupBy("doc").count()
    )
    return (
        join_findings(
            docs_df, contaminated_df, lambda findings: {is_clean_col: findings.isNull()}
        )
        .where(is_clean_col)
        .drop(is_clean_col)
    )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Return one row per verified hit with ``doc``, ``item_id`` and the document word range ``[start, end)``.

    Corpus seeds are checked against a size-bounded filter of the benchmark seeds as they are generated, so
    only candidate hits are checkpointed and shuffled.
    """

    def with_context(df: DataFrame, id_col: str, context_col: str) -> DataFrame:
        context_words = (
            get("words", col("at") + offset)
            for offset in range(-config.lead, config.window)
        )
        word_count = size("words").alias("size")
        return df.select(
            id_col, "seed", "at", word_count, array(*context_words).alias(context_col)
        )

    item_seeds_df = with_context(
        _extract_seeds(benchmark_df, col("item_id"), config), "item_id", "item_context"
    )
    min_matches = least("size", lit(config.window - config.substitutions)).alias(
        "needed"
    )
    eligible_seeds_df = item_seeds_df.where(col("size") >= config.shortest_item)
    seed_lookup_df = checkpoint_to_parquet(
        eligible_seeds_df.select(
            "seed", "item_id", "item_context", min_matches
        ).distinct()
    )

    doc_seeds_df = _extract_seeds(docs_df, document_key().alias("doc"), config)
    candidates_df = KeyFilter(seed_lookup_df, "seed").possible(
        doc_seeds_df, col("seed")
    )
    candidates_df = checkpoint_to_parquet(with_context(candidates_df, "doc", "context"))
    hits_df = lookup_join(
        candidates_df, seed_lookup_df, ["seed"], "inner", spread_by="doc"
    )
    return _verify_hits(hits_df, config)


def _extract_seeds(
    df: DataFrame, id_col: Column, config: SpacedSeedConfig
) -> DataFrame:
    """Return one row per mask and word position ``at`` where it fits, with ``seed`` and the text's ``words``."""

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_words = (
            get("words", col("at") + offset) for offset in _mask_offsets(mask)
        )
        return when(
            col("at") + len(mask) <= size("words"),
            xxhash64(lit(mask_index), *selected_words),
        )

    words = regexp_extract_all(lower(null_to_empty("text")), lit(WORD_PATTERN), 0)
    words_df = df.select(id_col, words.alias("words"))
    positions_df = words_df.withColumn("at", explode(sequence(lit(0), size("words"))))
    seeds = array(
        *(hash_seed(mask_index, mask) for mask_index, mask in enumerate(config.masks))
    )
    return positions_df.withColumn("seed", explode(seeds)).where("seed IS NOT NULL")


def _verify_hits(hits_df: DataFrame, config: SpacedSeedConfig) -> DataFrame:
    """Keep hits with enough matching words in at least one window, and return their word ranges.

    Bit i of ``agreeing`` is set if word i is equal in both contexts. ``covered`` keeps only the bits that
    fall within a window meeting the match threshold.
    """

    def match_bit(position: int) -> Column:
        is_match = col("context")[position] == col("item_context")[position]
        return when(is_match, lit(1 << position).cast("long")).otherwise(0)

    def passing_window_bits(shift: int) -> Column:
        bits = col("agreeing").bitwiseAND((1 << config.window) - 1 << shift)
        return when(bit_count(bits) >= col("needed"), bits).otherwise(0)

    def highest_bit(bits: Column) -> Column:
        return length(F.bin(bits)) - 1

    match_bits = reduce(
        operator.add, map(match_bit, range(config.lead + config.window))
    )
    covered_bits = reduce(
        lambda acc, bits: acc.bitwiseOR(bits),
        map(passing_window_bits, range(config.lead + 1)),
    )
    # Explode a single-element array so Spark evaluates the comparison once instead of inlining it per window.
    compared_df = hits_df.withColumn("agreeing", explode(array(match_bits))).withColumn(
        "covered", covered_bits
    )
    covered = col("covered")
    context_start = col("at") - config.lead
    return compared_df.where(covered != 0).select(
        "doc",
        "item_id",
        (context_start + highest_bit(covered.bitwiseAND(-covered))).alias("start"),
        (context_start + highest_bit(covered) + 1).alias("end"),
    )
