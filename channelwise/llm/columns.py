"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    regexp_extract_all,
    transform,
    unhex,
    xxhash64,
)

from channelwise.functions.columns import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def digest(*columns: Column | str) -> Column:
    """Return a 16-byte hash of the columns, wide enough to make collisions negligible in any corpus."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (0, 1)
    )
    return unhex(concat(*hex_hashes))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if array lambdas in ``func`` reference it."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
