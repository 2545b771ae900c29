"""Export ERP tables as CSV files for a bulk loader, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bround, col

from channelwise.functions.columns import alias_columns
from channelwise.operators.ranking import add_row_numbers_from_chunks
from channelwise.session import run_per_table
from channelwise.sources import files
from channelwise.sources.csv_files import read_csv, has_multiline_records, write_csv
from channelwise.sources.editions import new_edition
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.scratch import checkpoint
from channelwise.sources.tables import Tables

# Sidecar file recording a table's row count and whether any string value contains a line break.
CONTROL_FILE = "_control.json"

EXPORT_AMOUNT_TYPE = "decimal(18,4)"


def export_erp(spark: SparkSession, tables: Tables, target: str) -> dict[str, int]:
    """Replace the export with one folder for each of the seven tables, and return the row count per table.

    Invoices are sorted by number within and across files, with amounts rounded half-even to four decimal places.
    """
    amount = bround("vlr_totalnota", 4).cast(EXPORT_AMOUNT_TYPE)
    invoices = tables["movnfs"].orderBy("num_nota").withColumn("vlr_totalnota", amount)
    export_tables = {name: tables[name] for name in ERP_TABLES} | {"movnfs": invoices}
    with new_edition(spark, target) as folder:
        return run_per_table(
            spark,
            lambda name: write_erp_table(export_tables[name], folder, name),
            export_tables,
        )


def write_erp_table(
    df: DataFrame, folder: str, name: str, lossless: bool = False
) -> int:
    """Write one table as CSV, dropping helper columns prefixed with ``_``, and return the row count."""
    columns = [
        (column, data_type)
        for column, data_type in df.dtypes
        if not column.startswith("_")
    ]
    newline_checks = [
        rf"`{column}` RLIKE '[\r\n]'"
        for column, data_type in columns
        if data_type == "string"
    ]
    observation = Observation()
    observed_df = df.observe(
        observation,
        *alias_columns(
            rows="count(*)",
            multiline=f"count_if({' OR '.join(newline_checks) or 'false'}) > 0",
        ),
    )
    output_df = observed_df.selectExpr(
        *(f"`{column}` AS `{column.upper()}`" for column, _ in columns)
    )
    write_csv(output_df, f"{folder}/{name}", lossless=lossless)
    files.create_json(
        df.sparkSession, f"{folder}/{name}/{CONTROL_FILE}", observation.get
    )
    return observation.get["rows"]


def read_control_file(spark: SparkSession, folder: str, name: str) -> dict:
    """Return a table's export metadata, or an empty dict for external files that have no control file."""
    path = f"{folder}/{name}/{CONTROL_FILE}"
    return files.read_json(spark, path) if files.exists(spark, path) else {}


def read_erp_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read one table from the subfolder ``<name>`` or the single file ``<NAME>.csv``, using its declared schema.

    Files are split across tasks unless they contain multiline records. The control file records whether
    they do; external files without one are scanned first to find out.
    """
    path = (
        f"{folder}/{name}"
        if files.exists(spark, f"{folder}/{name}")
        else f"{folder}/{name.upper()}.csv"
    )
    multiline = read_control_file(spark, folder, name).get("multiline")
    if multiline is None:
        multiline = has_multiline_records(spark, path)
    return read_csv(spark, path, schema or ERP_TABLES[name].schema, multiline)


def read_exported_invoices(spark: SparkSession, target: str) -> DataFrame:
    """Read exported invoices as a bulk loader would: timestamps as raw strings, and ``position`` in file order."""
    schema = (
        ERP_TABLES["movnfs"]
        .schema.replace("timestamp_ntz", "string")
        .replace("double", EXPORT_AMOUNT_TYPE)
    )
    invoices = read_erp_table(spark, target, "movnfs", schema)
    return add_file_position(invoices).select("position", *invoices.columns)


def add_file_position(scan_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``position``, the row number across one folder's files in file name order."""
    with_metadata = scan_df.select(
        "*",
        *alias_columns(
            _piece="struct(_metadata.file_name, _metadata.file_block_start)",
            _step="monotonically_increasing_id()",
        ),
    )
    return add_row_numbers_from_chunks(
        checkpoint(with_metadata).withColumn("file_name", col("_piece.file_name"))
    )
