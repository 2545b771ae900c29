"""CSV I/O in a single dialect: UTF-8, commas, LF, a header, doubled quotes and unquoted empty fields for nulls.

Spark's defaults would trim surrounding whitespace and treat a backslash as an escape; these options preserve both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
)
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
FRACTIONAL_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as ``nullValue``. With the default, a quoted empty string would be null too.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "nullValue": "\0null\0",
}

# Matches a line with zero or more complete fields followed by an unterminated quoted field.
_OPEN_QUOTE_PATTERN = (
    r"""\A(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+\z"""
)

# Matches a line that closes a quoted field opened on an earlier line.
_CLOSING_QUOTE_PATTERN = r"""\A(?:[^"]++|"")*+"(?:,|\z)"""


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field."""


def write_csv(
    df: DataFrame, folder: str, split_by: Sequence[str] = (), lossless: bool = False
) -> None:
    """Write a DataFrame as CSV to a new folder, partitioned by the ``split_by`` columns.

    Args:
        lossless: keep fractional seconds, and quote empty strings so that they are not read back as null.
    """
    empty_value, timestamp_format = (
        ('""', FRACTIONAL_TIMESTAMP_FORMAT) if lossless else ("", TIMESTAMP_FORMAT)
    )
    writer = df.write.options(
        **_CSV_OPTIONS,
        emptyValue=empty_value,
        lineSep="\n",
        timestampNTZFormat=timestamp_format,
    )
    writer.partitionBy(*split_by).csv(folder)


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check in one splittable scan whether any quoted field contains a line break. Raise on an unclosed quote."""
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .where(col("value").contains('"'))
    )
    unbalanced_lines = lines.where(regexp_count("value", lit('"')) % 2 == 1).select(
        "_metadata.file_path",
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").rlike(_OPEN_QUOTE_PATTERN).alias("opens"),
        col("value").rlike(_CLOSING_QUOTE_PATTERN).alias("closes"),
    )
    is_closed = expr("count(*) % 2 = 0 AND max_by(closes, place) AS closed")
    multiline_files = (
        unbalanced_lines.groupBy("file_path")
        .agg(bool_or("opens").alias("spans"), is_closed)
        .where("spans")
    )
    multiline_count, unclosed_path = multiline_files.selectExpr(
        "count(*)", "min(if(closed, NULL, file_path))"
    ).first()
    if unclosed_path:
        raise UnclosedQuoteError(f"{unclosed_path}: a quote is never closed")
    return multiline_count > 0


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV files, binding columns by position and failing on the first malformed row.

    Args:
        multiline: allow line breaks in quoted fields. This makes files unsplittable (one task reads each
            file), so disable it for very large files that have no multiline records.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        **_STRICT_READ_OPTIONS,
        timestampNTZFormat=FRACTIONAL_TIMESTAMP_FORMAT,
    )
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.option("recursiveFileLookup", True).csv(path)
