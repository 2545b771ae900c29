"""Star schema with two fact tables and four dimensions, and report filter propagation across it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from channelwise.functions.columns import alias_columns
from channelwise.model.business import BusinessModel
from channelwise.model.dimensions import dim_branch, dim_calendar
from channelwise.operators.joins import lookup_join
from channelwise.rules import Rules
from channelwise.sources.scratch import checkpoint_to_parquet
from channelwise.sources.tables import Tables

DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_calendar": "calendar_date",
    "dim_branch": "branch_id",
}

# Foreign keys from each fact to the dimensions that filter it. Facts do not filter each other, and the
# calendar does not filter opportunities, whose last-purchase dates are attributes rather than a time axis.
_SHARED_FOREIGN_KEYS = {
    "dim_branch": "branch_id",
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
}
FOREIGN_KEYS = {
    "fact_sales": {"dim_calendar": "issue_date", **_SHARED_FOREIGN_KEYS},
    "fact_opportunities": _SHARED_FOREIGN_KEYS,
}

STAR_TABLES = (*FOREIGN_KEYS, *DIMENSION_KEYS)

_LARGE_DIMENSIONS = ("dim_customer", "dim_seller")


@dataclass(frozen=True)
class Slicer:
    """A report filter, expressed as a SQL condition on one table of the star schema."""

    table: str
    condition: str

    def __post_init__(self) -> None:
        if self.table not in STAR_TABLES:
            raise ValueError(f"{self.table!r} is not one of {', '.join(STAR_TABLES)}")


def build_star_schema(model: BusinessModel) -> Tables:
    """Build the star schema as lazy DataFrames over the sources, interchangeable with a refreshed ``Store``."""
    sales_outline = checkpoint_to_parquet(model.sales.outline())
    return {
        **build_base_tables(model),
        **build_derived_dimensions(sales_outline, model.users, model.rules),
    }


def build_base_tables(model: BusinessModel) -> Tables:
    """Return the two fact tables and the two dimensions built directly from the sources."""
    return {name: getattr(model, name) for name in (*FOREIGN_KEYS, *_LARGE_DIMENSIONS)}


def build_derived_dimensions(
    sales: DataFrame, users: DataFrame, rules: Rules
) -> Tables:
    """Build the calendar and branch dimensions from the dates and branches in the facts."""
    return {
        "dim_calendar": dim_calendar(sales, rules),
        "dim_branch": dim_branch(sales, users, rules),
    }


def slice_fact(star: Tables, fact: str, slicers: Iterable[Slicer]) -> DataFrame:
    """Filter a fact table by every slicer that applies to it.

    A dimension filter drops fact rows with no match in that dimension. For example, any customer filter
    drops unregistered portal users. A filter on the fact's own columns keeps such rows.
    """
    df = star[fact]
    for slicer in slicers:
        if slicer.table == fact:
            df = df.where(slicer.condition)
        elif slicer.table in FOREIGN_KEYS[fact]:
            dim_df = star[slicer.table].where(slicer.condition)
            keys_df = dim_df.selectExpr(
                f"{DIMENSION_KEYS[slicer.table]} AS {FOREIGN_KEYS[fact][slicer.table]}"
            )
            df = lookup_join(df, keys_df, keys_df.columns, "left_semi")
    return df.select(star[fact].columns)


def aggregate_by_slicers(
    star: Tables, fact: str, slicers: Mapping[str, Slicer], metrics: Mapping[str, str]
) -> DataFrame:
    """Sum a fact table's metrics, grouped by one boolean column per slicer that marks the matching rows.

    Any number of slices can be derived from this single pass. Before each join to a large dimension, the
    fact is pre-aggregated to the remaining keys so that hot keys do not skew the join.
    """

    def get_conditions(table: str) -> dict[str, str]:
        return {
            name: slicer.condition
            for name, slicer in slicers.items()
            if slicer.table == table
        }

    def sum_metrics(df: DataFrame) -> DataFrame:
        sums = alias_columns(**{name: f"sum({name})" for name in metrics})
        return df.groupBy(*df.drop(*metrics).columns).agg(*sums)

    join_keys = {
        dimension: column
        for dimension, column in FOREIGN_KEYS[fact].items()
        if get_conditions(dimension)
    }
    df = star[fact].select(
        *join_keys.values(), *alias_columns(**get_conditions(fact), **metrics)
    )
    for dimension, key in join_keys.items():
        dim_df = star[dimension].select(
            *alias_columns(
                **{key: DIMENSION_KEYS[dimension]}, **get_conditions(dimension)
            )
        )
        df = sum_metrics(df) if dimension in _LARGE_DIMENSIONS else df
        df = df.join(dim_df, key, "left").drop(key)
    return sum_metrics(df).withColumns(
        {name: lit(True) for name in slicers if name not in df.columns}
    )
