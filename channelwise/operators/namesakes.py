"""Disambiguate records that share a name."""

from pyspark.sql import DataFrame

from channelwise.functions.columns import alias_columns
from channelwise.operators.joins import lookup_join


def disambiguate_names(df: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Add ``namesakes``, the row count per name, and ``display_name``, which appends the key to duplicate names."""
    name_counts = df.groupBy(name_col).agg(*alias_columns(namesakes="count(*)"))
    display_name = (
        f"if(namesakes > 1, concat_ws(' ', {name_col}, {key_col}), {name_col})"
    )
    with_counts = lookup_join(df, name_counts, [name_col], spread_by=key_col)
    return with_counts.select(
        *df.columns, "namesakes", *alias_columns(display_name=display_name)
    )
