"""Buyer segmentation by recency, frequency, monetary value (RFM) and channel usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, expr

from channelwise.functions.money import cents_to_decimal
from channelwise.model.sales import Sales
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table

CENTROIDS = "segment_centres"
SCALING = "feature_scaling"

FEATURES = {
    "recency": "ln(1 + recency_days)",
    "frequency": "ln(1 + invoices)",
    "value": "ln(1 + greatest(double(revenue), 0))",
    "channel_use": "channel_invoices / invoices",
}

# Distributed floating-point sums vary slightly between runs; rounding the fitted values makes them reproducible.
_ROUNDING_DIGITS = 8

_BUYERS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8

# A feature's name, mean and standard deviation.
FeatureScale = tuple[str, float, float]


def build_buyer_profiles(sales: Sales, anchor: Column) -> DataFrame:
    """Return each buyer's days since the last sale, invoice count, channel invoice count and revenue."""
    return sales.with_column(
        "age", datediff(anchor.cast("date"), "issue_date")
    ).per_customer(
        recency_days="greatest(min(age), 0)",
        invoices="count(*)",
        channel_invoices="count_if(by_channel)",
        revenue=cents_to_decimal("sum(cents)"),
    )


def fit_segments(
    profiles: DataFrame, output_path: str, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster the standardized features with k-means, save the centroids and scaling, and add ``segment``.

    Segments are numbered in descending order of monetary value.
    """
    profiles = checkpoint(profiles)
    moment_exprs = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURES.values()
    )
    num_buyers, *feature_stats = profiles.selectExpr("count(*)", *moment_exprs).first()
    scaling = [
        (name, *(round(x or 0.0, _ROUNDING_DIGITS) for x in stats))
        for name, stats in zip(FEATURES, feature_stats)
    ]

    centroids = [[0.0] * len(FEATURES)]
    if any(stddev for _, _, stddev in scaling):
        # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
        num_partitions = max(_MIN_PARTITIONS, num_buyers // _BUYERS_PER_PARTITION)
        repartitioned = profiles.repartition(
            num_partitions, "customer_id"
        ).sortWithinPartitions("customer_id")
        kmeans = KMeans(k=num_segments, seed=seed, tol=0.01)
        model = kmeans.fit(
            repartitioned.select(
                array_to_vector(_standardize_features(scaling)).alias("features")
            )
        )
        centroids = [
            [round(float(x), _ROUNDING_DIGITS) for x in centroid]
            for centroid in model.clusterCenters()
        ]
        centroids.sort(key=lambda centroid: -centroid[list(FEATURES).index("value")])

    store = Store(profiles.sparkSession, output_path)
    centroid_schema = ", ".join(
        ["segment int", *(f"{name} double" for name in FEATURES)]
    )
    store.replace_all(
        {
            CENTROIDS: create_small_table(
                store.spark, [(k, *c) for k, c in enumerate(centroids)], centroid_schema
            ),
            SCALING: create_small_table(
                store.spark, scaling, "feature string, mean double, deviation double"
            ),
        }
    )
    store.commit()
    return _assign_nearest_centroid(profiles, scaling, centroids)


def assign_segments(profiles: DataFrame, store: Store) -> DataFrame:
    """Add ``segment`` using the saved centroids and scaling, so segment definitions stay stable over time."""
    scaling = [tuple(row) for row in store[SCALING].collect()]
    centroids = [
        [row[name] for name, _, _ in scaling]
        for row in sorted(store[CENTROIDS].collect())
    ]
    return _assign_nearest_centroid(profiles, scaling, centroids)


def _standardize_features(scaling: Sequence[FeatureScale]) -> Column:
    z_scores = (
        f"({FEATURES[name]} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, mean, stddev in scaling
    )
    return expr(f"array({', '.join(z_scores)})")


def _assign_nearest_centroid(
    profiles: DataFrame,
    scaling: Sequence[FeatureScale],
    centroids: Sequence[list[float]],
) -> DataFrame:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(_x[{index}] - {value!r}D, 2)" for index, value in enumerate(centroid)
        )

    distances = f"array({', '.join(map(squared_distance, centroids))})"
    nearest = expr(f"int(array_position({distances}, array_min({distances}))) - 1")
    return (
        profiles.withColumn("_x", _standardize_features(scaling))
        .withColumn("segment", nearest)
        .drop("_x")
    )
