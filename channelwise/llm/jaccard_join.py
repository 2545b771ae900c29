"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed into one text, which gets an LSH bucket for each band of its signature.
2. Each text that shares a bucket is assigned to one bounded-size *block*, together with similar texts.
3. A *tile* is a pair of blocks that share a bucket, or a block paired with itself. Each tile is verified
   within one task against the full n-gram sets, using matrix multiplication.

Each candidate pair is therefore verified once however many bands it shares, and no candidates are dropped by
a cap. A large group of near-duplicates is distributed over many tiles that return one row per text instead
of one per pair. In very large groups, texts close to a pivot text match each other by the triangle
inequality, so they need no pairwise verification.

Words are split on whitespace and lowercased. Null texts and texts without words never match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    transform,
    xxhash64,
)

from channelwise.functions.columns import alias_columns, unique_column_name
from channelwise.llm.batches import map_slices
from channelwise.llm.columns import WORD_PATTERN, digest, null_to_empty, split_words
from channelwise.llm.findings import document_key, join_findings, join_document_text
from channelwise.llm.key_filter import KeyFilter
from channelwise.llm.minhash import SimilarityConfig, find_connected_components
from channelwise.operators.components import connected_components
from channelwise.operators.joins import union_by_name, lookup_join
from channelwise.session import get_shuffle_partitions
from channelwise.sources.scratch import checkpoint_to_parquet

# Upper bounds on the average block size, in number of texts and in bytes.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 2 << 20

# For groups with more blocks than this, clique detection costs less than the tiles it can skip.
_CROWDED_BLOCKS = 4

_STEPS_TO_HOME = 2
_SLICE_WORDS = 1 << 16


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_links``, ``class_id`` and ``class_size`` to each row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicate texts and
    duplicate rows. A cluster is a connected component of the similarity graph, and its ``class_id`` is its
    lowest non-null ``doc_id``.
    """

    def build_columns(membership: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce(membership["first_id"], col("doc_id")),
            "class_size": coalesce(membership["class_size"], lit(1)),
            "n_links": coalesce(membership["n_links"], lit(0)),
        }

    return join_findings(
        docs, _find_cluster_members(docs, similarity, block_texts), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one unchanged row per ``similarity_classes`` cluster, choosing the lowest ``doc_id``.

    Rows without words are always kept. Of the rest, only potential duplicates are shuffled, once, and
    duplicate rows are collapsed before that shuffle.
    """
    members = _find_cluster_members(docs, similarity, block_texts).withColumn(
        "goes", expr("doc <> first_doc")
    )
    duplicates = checkpoint_to_parquet(
        members.where("goes OR n_rows > 1").select("doc", "goes")
    )
    bloom_filter = KeyFilter(duplicates, "doc")
    key_col = unique_column_name(docs, "doc")
    nonempty_docs = docs.where(_has_word())
    candidates = (
        bloom_filter.possible(nonempty_docs, document_key())
        .withColumn(key_col, document_key())
        .dropDuplicates([key_col])
    )
    retained = candidates.join(
        duplicates.where("goes").select(col("doc").alias(key_col)), key_col, "left_anti"
    )
    return union_by_name(
        [
            bloom_filter.impossible(nonempty_docs, document_key()),
            retained.drop(key_col),
            docs.where(~_has_word()),
        ]
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``left_id``, ``right_id`` and ``jaccard``.

    Each text is identified by the lowest ``doc_id`` among its exact duplicates. Unlike
    ``similarity_classes``, the output grows quadratically with the size of a near-duplicate group.
    """

    def build_pairs(
        tile: pa.Table, src: np.ndarray, dst: np.ndarray, jaccard: np.ndarray
    ) -> dict:
        return {
            "one": tile["doc_id"].take(src),
            "other": tile["doc_id"].take(dst),
            "jaccard": jaccard,
        }

    texts = _deduplicate_texts(_add_lsh_buckets(docs, similarity))
    candidates = _find_shared_buckets(texts)
    tiles = _replicate_to_tiles(
        docs,
        candidates,
        _assign_blocks(_assign_primary_buckets(candidates, texts), block_texts),
    )
    pairs = _verify(
        tiles, similarity, build_pairs, "one bigint, other bigint, jaccard double"
    )
    id_columns = alias_columns(
        left_id="if(one < other, one, other)", right_id="if(one < other, other, one)"
    )
    return pairs.select(*id_columns, "jaccard")


def _add_lsh_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the text digest (``key``) and LSH ``buckets`` for each row with at least one word."""
    spark = docs.sparkSession
    buckets = map_slices(
        spark, similarity.band_hashes, _hash_words(), "array<bigint>", _SLICE_WORDS
    )
    columns = alias_columns(
        doc=document_key(),
        key=digest("text"),
        size="octet_length(text)",
        buckets=buckets,
    )
    return checkpoint_to_parquet(
        docs.where(_has_word()).select(col("doc_id").cast("long"), *columns)
    )


def _has_word() -> Column:
    return null_to_empty("text").rlike(WORD_PATTERN)


def _hash_words() -> Column:
    return transform(split_words(lower("text")), lambda word: xxhash64(word))


def _deduplicate_texts(hashed_docs: DataFrame) -> DataFrame:
    first_doc_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, doc))"
    columns = alias_columns(
        first=first_doc_expr,
        copies="count(*)",
        size="max(size)",
        buckets="any_value(buckets)",
    )
    return checkpoint_to_parquet(hashed_docs.groupBy("key").agg(*columns))


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return a row per text ``key`` and shared ``bucket``, with the bucket size in ``members``."""
    entries = texts.select("key", explode("buckets").alias("bucket"))
    shared_buckets = checkpoint_to_parquet(
        entries.groupBy("bucket")
        .agg(*alias_columns(members="count(*)"))
        .where("members > 1")
    )
    prefiltered = checkpoint_to_parquet(
        KeyFilter(shared_buckets, "bucket").possible(entries, col("bucket"))
    )
    return checkpoint_to_parquet(
        lookup_join(prefiltered, shared_buckets, ["bucket"], "inner", spread_by="key")
    )


def _assign_primary_buckets(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each text a primary bucket (``home``): the largest within a few hops through shared buckets.

    The assignment does not affect which pairs match. It keeps a loosely connected near-duplicate group
    together, which would otherwise be split into many small blocks that all have to be paired.
    """
    assignments = candidates.groupBy("key").agg(
        *alias_columns(home="max(struct(members, bucket))")
    )
    for _ in range(_STEPS_TO_HOME):
        bucket_labels = (
            candidates.join(assignments, "key")
            .groupBy("bucket")
            .agg(*alias_columns(home="max(home)"))
        )
        propagated = lookup_join(
            candidates, bucket_labels, ["bucket"], "inner", spread_by="key"
        )
        assignments = propagated.groupBy("key").agg(
            *alias_columns(home="max(home)", centrality="sum(members)")
        )
    columns = alias_columns(home="home.bucket", is_clique="false")
    joined = assignments.join(texts, "key")
    return checkpoint_to_parquet(
        joined.select("key", "first.doc_id", "copies", "size", "centrality", *columns)
    )


def _assign_blocks(assignments: DataFrame, block_texts: int) -> DataFrame:
    """Split each primary bucket into blocks, adding the block count (``blocks``) and each text's ``block``."""
    block_count_expr = (
        f"ceil(greatest(count(*) / {block_texts:d}, sum(size) / {BLOCK_BYTES}))"
    )
    with_counts = lookup_join(
        assignments,
        assignments.groupBy("home").agg(*alias_columns(blocks=block_count_expr)),
        ["home"],
        spread_by="key",
    )
    return checkpoint_to_parquet(
        with_counts.withColumn(
            "block", expr("xxhash64(home, pmod(xxhash64(key), blocks))")
        )
    )


def _replicate_to_tiles(
    docs: DataFrame, candidates: DataFrame, placed: DataFrame
) -> DataFrame:
    """Replicate each text to every tile ``(low, high)`` that includes its ``block``."""
    bucket_blocks = (
        candidates.join(placed, "key")
        .select("bucket", "home", "is_clique", "block")
        .distinct()
    )
    other_blocks = bucket_blocks.select(
        "bucket", *alias_columns(other="home", partner="block")
    )
    # Pair primary buckets before blocks, so that block pairs within a clique are never generated.
    bucket_pairs = bucket_blocks.join(
        other_blocks.drop("partner").distinct(), "bucket"
    ).where("NOT is_clique OR home <> other")
    block_pairs = (
        bucket_pairs.join(other_blocks, ["bucket", "other"])
        .select("block", "partner")
        .distinct()
    )
    with_text = join_document_text(
        placed.select("key", "doc_id", "copies", "block"), "key", docs, digest("text")
    )
    tile_keys = alias_columns(
        low="least(block, partner)", high="greatest(block, partner)"
    )
    return with_text.join(block_pairs, "block").select("*", *tile_keys)


def _verify(
    tiles: DataFrame,
    similarity: SimilarityConfig,
    report: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Find each tile's matching pairs by exact similarity, and build the output columns with ``report``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        left_mask, right_mask = (
            tile["block"].to_numpy() == tile[side].to_numpy()
            for side in ("low", "high")
        )
        return pa.table(
            report(
                tile,
                *similarity.links(
                    tile["words"].combine_chunks(), left_mask, right_mask
                ),
            )
        )

    # Repartition explicitly: near-duplicates compress so well that AQE would underestimate the work per tile.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "low", "high"
    )
    hashed = repartitioned.withColumn("words", _hash_words()).drop("text")
    return hashed.groupBy("low", "high").applyInArrow(verify_tile, schema)


def _find_pivot_cliques(
    docs: DataFrame, crowded: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the texts within half the maximum Jaccard distance of their primary bucket's ``pivot``.

    The pivot is the most central text. Jaccard distance is a metric, so by the triangle inequality any two
    texts this close to the same pivot match each other.
    """

    def build_pivot_matches(
        tile: pa.Table, src: np.ndarray, dst: np.ndarray, _: np.ndarray
    ) -> dict:
        return {"key": tile["key"].take(src), "pivot": tile["key"].take(dst)}

    pivots = crowded.groupBy("home").agg(
        *alias_columns(key="max(struct(centrality, key)).key")
    )
    # Pair each block with a synthetic block that contains only the pivot.
    block_pivots = crowded.select("home", "block").distinct().join(pivots, "home")
    tile_keys = alias_columns(low="block", high="~block")
    tile_rows = crowded.select("key", *tile_keys, "block").union(
        block_pivots.select("key", *tile_keys, expr("~block"))
    )
    pivot_config = replace(similarity, threshold=(1 + similarity.threshold) / 2)
    tiles = join_document_text(
        checkpoint_to_parquet(tile_rows), "key", docs, digest("text")
    )
    return checkpoint_to_parquet(
        _verify(tiles, pivot_config, build_pivot_matches, "key binary, pivot binary")
    )


def _summarize_edges(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return edges from each text ``a`` to a text ``b`` in its cluster, with partial match counts.

    Summing ``links`` by ``a`` gives the number of rows that match ``a``, excluding its exact duplicates.
    """

    def summarize_tile(
        tile: pa.Table, src: np.ndarray, dst: np.ndarray, _: np.ndarray
    ) -> dict:
        copies = tile["copies"].to_numpy()
        match_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        matched = np.flatnonzero(match_counts)
        roots = find_connected_components(len(tile), src, dst)[matched]
        endpoints = {"a": tile["key"].take(matched), "b": tile["key"].take(roots)}
        return endpoints | {"links": match_counts[matched].astype(np.int64)}

    def verify_blocks(placed: DataFrame) -> DataFrame:
        tiles = _replicate_to_tiles(docs, candidates, placed)
        return _verify(
            tiles, similarity, summarize_tile, "a binary, b binary, links bigint"
        )

    candidates = _find_shared_buckets(texts)
    assignments = _assign_primary_buckets(candidates, texts)
    placed = _assign_blocks(assignments, block_texts)
    crowded = placed.where(col("blocks") > _CROWDED_BLOCKS)
    if crowded.isEmpty():
        return verify_blocks(placed)

    clique_columns = {
        "home": xxhash64("home", "pivot"),
        "is_clique": col("pivot").isNotNull(),
    }
    assignments = checkpoint_to_parquet(
        assignments.join(
            _find_pivot_cliques(docs, crowded, similarity), "key", "left"
        ).withColumns(clique_columns)
    )
    clique_members = assignments.where("is_clique")
    clique_sizes = clique_members.groupBy("pivot").agg(
        *alias_columns(total="sum(copies)")
    )
    with_sizes = lookup_join(clique_members, clique_sizes, ["pivot"], spread_by="key")
    clique_edges = with_sizes.selectExpr("key", "pivot", "total - copies")
    return verify_blocks(_assign_blocks(assignments, block_texts)).union(clique_edges)


def _find_cluster_members(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return ``n_rows``, ``n_links``, ``class_size`` and the cluster's first document per matched ``doc``."""
    hashed_docs = _add_lsh_buckets(docs, similarity)
    texts = _deduplicate_texts(hashed_docs)
    edges = checkpoint_to_parquet(
        _summarize_edges(docs, texts, similarity, block_texts)
    )
    match_counts = edges.groupBy(col("a").alias("key")).agg(
        *alias_columns(links="sum(links)")
    )
    components = connected_components(
        edges.where("a <> b").select("a", "b")
    ).withColumnRenamed("node", "key")

    joined = texts.join(match_counts, "key", "left").join(components, "key", "left")
    columns = alias_columns(
        n_links="copies - 1 + coalesce(links, 0)", component="coalesce(component, key)"
    )
    matched = checkpoint_to_parquet(
        joined.select("key", "first", "copies", *columns).where("n_links > 0")
    )
    clusters = matched.groupBy("component").agg(
        *alias_columns(first="min(first)", class_size="sum(copies)")
    )
    clustered = checkpoint_to_parquet(
        lookup_join(matched.drop("first"), clusters, ["component"], spread_by="key")
    )
    members = lookup_join(
        hashed_docs.select("doc", "key"), clustered, ["key"], "inner", spread_by="doc"
    )
    first_doc_columns = alias_columns(first_id="first.doc_id", first_doc="first.doc")
    return members.groupBy("doc", "n_links", "class_size", *first_doc_columns).agg(
        *alias_columns(n_rows="count(*)")
    )
