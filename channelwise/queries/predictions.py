"""Propensity, churn, segmentation and uplift queries based on customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelwise.learning import outlook, segments, uplift
from channelwise.model.business import BusinessModel
from channelwise.sources.scratch import new_scratch_path


def adoption_propensity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model to predict channel adoption within a year and return the holdout scores."""
    model = BusinessModel.read(spark, data_dir)
    return outlook.ADOPTION.train(model, target or new_scratch_path(spark, "adoption"))


def lapse_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model to predict churn (no purchases for a year) and return the holdout scores."""
    model = BusinessModel.read(spark, data_dir)
    return outlook.CHURN.train(model, target or new_scratch_path(spark, "lapse"))


def buyer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency, monetary value and channel usage."""
    model = BusinessModel.read(spark, data_dir)
    profiles = segments.build_buyer_profiles(model.sales, model.anchor)
    return segments.fit_segments(
        profiles, target or new_scratch_path(spark, "segments")
    )


def channel_revenue_uplift(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Estimate the revenue uplift from channel adoption, using similar non-adopters as controls."""
    return uplift.channel_revenue_uplift(BusinessModel.read(spark, data_dir), months)
