"""Find connected components of records linked by shared keys.

Each record is linked to the minimum node with the same key, which needs one edge per record instead of all
pairs. The graph is then contracted iteratively: every node merges into whichever of its neighbours, or
itself, has the lowest random number. This shrinks any graph, including long chains, by a constant fraction per
iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first iteration
merges into the minimum neighbour instead, which immediately resolves every star centred on its minimum node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from channelwise.functions.columns import alias_columns
from channelwise.operators.joins import union_by_name, lookup_join
from channelwise.sources.scratch import checkpoint_to_parquet


def build_edges_by_shared_keys(
    records: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` from each record to the minimum node with the same non-null value, for each key."""

    def build_edges(key: str) -> DataFrame:
        keyed = records.where(col(key).isNotNull()).select(
            key, *alias_columns(a=node_col)
        )
        min_nodes = (
            keyed.groupBy(key)
            .agg(*alias_columns(b="min(a)", members="count(*)"))
            .where("members > 1")
        )
        return (
            lookup_join(keyed, min_nodes, [key], "inner", spread_by="a")
            .where("a <> b")
            .select("a", "b")
        )

    return union_by_name(map(build_edges, keys))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, the minimum node reachable from it.

    The edge endpoints ``a`` and ``b`` may have any orderable type and must not be null.
    """
    merges = []
    # A regular checkpoint would keep Spark's size estimate, which multiplies with every join of every iteration.
    edges = checkpoint_to_parquet(edges)
    while not edges.isEmpty():
        merges.append(
            checkpoint_to_parquet(_pick_random_merges(edges, seed=len(merges)))
        )
        relabelled = _relabel_endpoint(
            _relabel_endpoint(edges, "a", merges[-1]), "b", merges[-1]
        )
        remaining = relabelled.where("a <> b").select(
            *alias_columns(a="least(a, b)", b="greatest(a, b)")
        )
        edges = checkpoint_to_parquet(remaining.distinct())
    if not merges:
        return edges.select(*alias_columns(node="a", component="b"))

    # A node ID can label a component that converged early and be merged into another one an iteration later.
    # To keep labels unique, each includes the iteration in which its component ran out of edges.
    labelled = merges.pop().select(
        "node", *alias_columns(label=f"struct({len(merges)} AS ended, into)")
    )
    for iteration, merge in reversed(list(enumerate(merges))):
        joined = lookup_join(
            merge,
            labelled.withColumnRenamed("node", "into"),
            ["into"],
            spread_by="node",
        )
        label = f"coalesce(label, struct({iteration} AS ended, into))"
        labelled = checkpoint_to_parquet(
            joined.select("node", *alias_columns(label=label))
        )
    component_ids = labelled.groupBy("label").agg(*alias_columns(component="min(node)"))
    return lookup_join(labelled, component_ids, ["label"], spread_by="node").select(
        "node", "component"
    )


def _pick_random_merges(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    target_expr = f"min_by(choice, xxhash64({seed}, choice))" if seed else "min(choice)"
    return candidates.groupBy("node").agg(*alias_columns(into=target_expr))


def _relabel_endpoint(edges: DataFrame, endpoint: str, merges: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, merges.withColumnRenamed("node", endpoint), [endpoint], "inner"
    )
    return joined.withColumn(endpoint, col("into")).drop("into")
