"""Parse a raw ERP CSV dump, one record per line, and validate it against the ERP's schema constraints.

``lines`` arguments have the columns ``line_id`` (increasing in read order), ``erp_table``, ``file_name``,
``line_no`` (1 is the header) and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, expr, lit

from channelwise.functions.columns import decode, first_match, alias_columns
from channelwise.functions.csv_fields import unquote_field, split_fields, parse_field
from channelwise.operators.joins import lookup_join
from channelwise.operators.ranking import first_per_key
from channelwise.operators.subtotals import explode_records
from channelwise.sources.erp_csv import add_file_position
from channelwise.sources.schemas import ERP_TABLES, ErpTable
from channelwise.sources.scratch import checkpoint_to_parquet

_MAX_FIELDS = max(len(table.fields) for table in ERP_TABLES.values())


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from a folder of CSV files, each named after its table, as in ``MOVNFS_00017.csv``."""
    lines = add_file_position(spark.read.option("pathGlobFilter", "*.csv").text(folder))
    file_offsets = lines.groupBy("file_name").agg(
        *alias_columns(first_position="min(position)")
    )
    return lookup_join(
        lines, checkpoint_to_parquet(file_offsets), ["file_name"], spread_by="position"
    ).selectExpr(
        "position AS line_id",
        "lower(regexp_extract(file_name, '^[A-Za-z]*', 0)) AS erp_table",
        "file_name",
        "position - first_position + 1 AS line_no",
        "value AS line_text",
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header line."""
    return lines.where("line_no > 1")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add string columns ``field_0``, ``field_1``, etc., and ``fits``: whether the field count matches the schema."""
    expected_count = decode(
        "erp_table", {name: len(table.fields) for name, table in ERP_TABLES.items()}
    )
    field_exprs = {
        f"field_{index}": unquote_field(f"get(fields, {index})")
        for index in range(_MAX_FIELDS)
    }
    split_df = lines.withColumn("fields", split_fields("line_text"))
    has_expected_count = coalesce(array_size("fields") == expected_count, lit(False))
    # Unlike a projection, a generator blocks predicate pushdown, which would re-split the line for every field.
    return split_df.select(
        *lines.columns, explode_records({"fits": has_expected_count, **field_exprs})
    )


def field_of(table: ErpTable, column: str) -> str:
    """Return the name of the ``split_lines`` column that holds the raw value of a table's column."""
    return f"field_{table.columns.index(column)}"


def parse_valid_records(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse one table's valid lines into typed rows with ``_line_id``, keeping the first row for each key."""
    table = ERP_TABLES[table_name]
    valid_lines = split_lines(
        drop_header_lines(lines).where(col("erp_table") == table_name)
    ).where(_first_violation(table).isNull())
    typed_cols = {
        field.name: parse_field(field_of(table, field.name), field.type)
        for field in table.fields
    }
    return first_per_key(
        valid_lines.select(*alias_columns(**typed_cols, _line_id="line_id")),
        table.key,
        ["_line_id"],
    )


def add_rejection_reason(rejected_lines: DataFrame) -> DataFrame:
    """Add each line's rejection ``reason``. A line that passes row-level validation was a duplicate key."""
    violation = decode(
        "erp_table",
        {name: _first_violation(table) for name, table in ERP_TABLES.items()},
        "fields",
    )
    return split_lines(rejected_lines).select(
        *rejected_lines.columns, coalesce(violation, lit("key")).alias("reason")
    )


def _first_violation(table: ErpTable) -> Column:
    """Return the first row-level constraint that a split line of this table violates, or null."""
    fields_by_raw_col = {field_of(table, field.name): field for field in table.fields}
    has_type_error = lit(False)
    for raw_col, field in fields_by_raw_col.items():
        if field.type != "string":
            has_type_error |= (
                expr(f"{raw_col} IS NOT NULL")
                & parse_field(raw_col, field.type).isNull()
            )
    null_checks = [
        f"{raw_col} IS NULL"
        for raw_col, field in fields_by_raw_col.items()
        if field.required
    ]
    length_checks = [
        f"length({raw_col}) > {field.width}"
        for raw_col, field in fields_by_raw_col.items()
        if field.width
    ]
    return first_match(
        {
            "fields": "NOT fits",
            "type": has_type_error,
            "null": " OR ".join(null_checks),
            "width": " OR ".join(length_checks) or "false",
        }
    )
