"""Full refresh of the stored star schema."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from channelwise.functions.dates import timestamp_ntz_literal
from channelwise.model.business import BusinessModel
from channelwise.model.star import build_derived_dimensions, build_base_tables
from channelwise.sources.store import Store

log = logging.getLogger(__name__)

REFRESH_STAMP_TABLE = "refresh_stamp"


def refresh_star(
    spark: SparkSession, model: BusinessModel, target: str, loaded_at: datetime
) -> Store:
    """Replace the two fact tables, the four dimensions and the refresh stamp in one commit.

    The bridge and last-purchase tables are intermediate join inputs and are not persisted. The bridge would
    risk double counting, and the last purchases would duplicate data already in the opportunities fact.
    """
    store = Store(spark, target)
    base_tables = store.replace_all(build_base_tables(model))
    derived_dims = build_derived_dimensions(
        base_tables["fact_sales"], base_tables["fact_opportunities"], model.rules
    )
    store.replace_all(
        {**derived_dims, REFRESH_STAMP_TABLE: build_refresh_stamp(spark, loaded_at)}
    )
    store.commit(loaded_at=loaded_at.isoformat())
    log.info("refreshed the star in %s as of %s", target, loaded_at)
    return store


def build_refresh_stamp(spark: SparkSession, loaded_at: datetime | date) -> DataFrame:
    """Return a single row with the load timestamp, so consumers can detect stale data."""
    return spark.range(1, numPartitions=1).select(
        timestamp_ntz_literal(loaded_at).alias("loaded_at")
    )
