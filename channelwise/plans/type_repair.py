"""Repair tables whose integer codes were loaded as floats."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from channelwise.operators.narrowing import (
    profile_float_columns,
    downcast_integral_columns,
)
from channelwise.session import run_per_table
from channelwise.sources.store import Store
from channelwise.sources.tables import Tables, create_small_table

_REPORT_SCHEMA = "table_name string, column_name string, filled bigint, fractional bigint, result_type string"


def write_downcast_tables(
    spark: SparkSession, tables: Tables, target: str
) -> DataFrame:
    """Write the tables with whole-number float columns cast to integers; return a report of all float columns."""
    store = Store(spark, target)

    def downcast_table(name: str) -> list[tuple]:
        profiles = profile_float_columns(tables[name])
        dtypes = dict(
            store.replace(
                name, downcast_integral_columns(tables[name], profiles)
            ).dtypes
        )
        return [
            (
                name,
                profile.name,
                profile.filled,
                profile.fractional,
                dtypes[profile.name],
            )
            for profile in profiles
        ]

    rows_by_table = run_per_table(spark, downcast_table, tables)
    store.commit()
    return create_small_table(
        spark, chain.from_iterable(rows_by_table.values()), _REPORT_SCHEMA
    )
