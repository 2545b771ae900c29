"""Ingestion and export of ERP and portal files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from channelwise.audits.constraints import count_dump_violations
from channelwise.model.business import BusinessModel
from channelwise.plans.dump_load import get_line_outcomes, load_dump
from channelwise.plans.portal_exchange import (
    export_regions,
    load_portal_files,
    read_regional_export,
)
from channelwise.queries.sql_terms import with_ctes
from channelwise.sources.catalog import open_tables, load_session_rules
from channelwise.sources.erp_csv import export_erp, read_exported_invoices
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_DECLARED_FIELDS = ", ".join(
    f"('{name}', {position}, '{field.name}', '{field.type}', {field.required}, {field.width or 'NULL'},"
    f" {field.name in table.key}, {len(table.fields)})"
    for name, table in ERP_TABLES.items()
    for position, field in enumerate(table.fields, start=1)
)
_CSV_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'

# CTEs that explode each dump line into one row per field and derive the line's load outcome.
# Only lines whose field count matches the table schema have their fields validated.
_DUMP_TERMS = {
    "declared": f"""
        SELECT * FROM (VALUES {_DECLARED_FIELDS})
            t(erp_table, place, column_name, data_type, required, max_width, in_key, field_count)""",
    "pieces": f"""
        SELECT line_id, erp_table, len(parts) AS field_count, unnest(parts) AS piece,
            generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_extract_all(line_text || ',', '({_CSV_FIELD}),', 1) AS parts FROM erp_csv
              WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(({_CSV_FIELD}),)*'))""",
    "cells": r"""
        SELECT *, nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '') AS cell,
            CASE WHEN data_type = 'string' THEN cell
                 WHEN data_type = 'double' THEN if(regexp_full_match(cell, '-?\d+(\.\d+)?'), cell, NULL)
                 WHEN data_type = 'timestamp_ntz' THEN
                     if(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell
                        AND length(cell) = 19 AND cell >= '0001', cell, NULL)
                 WHEN NOT regexp_full_match(cell, '-?\d+') THEN NULL
                 WHEN data_type = 'bigint' OR try_cast(cell AS BIGINT) BETWEEN 0 AND 255
                     THEN try_cast(cell AS BIGINT)::VARCHAR END AS typed
        FROM pieces JOIN declared USING (erp_table, field_count, place)""",
    "verdicts": """
        SELECT line_id, list(typed ORDER BY place) AS record,
            list(typed ORDER BY place) FILTER (in_key) AS key,
            CASE WHEN bool_or(cell IS NOT NULL AND typed IS NULL) THEN 'type'
                 WHEN bool_or(required AND cell IS NULL) THEN 'null'
                 WHEN bool_or(length(cell) > max_width) THEN 'width' END AS problem
        FROM cells GROUP BY line_id""",
    "outcomes": """
        SELECT line_id, erp_table, record,
            CASE WHEN record IS NULL THEN 'fields' WHEN problem IS NOT NULL THEN problem
                 WHEN line_id > min(line_id) OVER (PARTITION BY erp_table, key, problem) THEN 'key'
                 ELSE 'loaded' END AS outcome
        FROM erp_csv LEFT JOIN verdicts USING (line_id) WHERE line_no > 1""",
}


def erp_dump_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load a raw dump, quarantine lines that violate ERP constraints, and return each line's outcome."""
    lines = open_tables(spark, data_dir)["erp_csv"]
    return get_line_outcomes(
        load_dump(lines, target or new_scratch_path(spark, "dump"))
    )


ERP_DUMP_LOAD_SQL = with_ctes(
    "SELECT line_id, erp_table, outcome FROM outcomes", **_DUMP_TERMS
)


def invoice_csv_read(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the dump's invoice lines into typed rows, quarantining those that violate the schema."""
    lines = open_tables(spark, data_dir)["erp_csv"]
    invoices = load_dump(
        lines, target or new_scratch_path(spark, "invoice-dump"), ["movnfs"]
    )["movnfs"]
    key_col, *value_cols = ERP_TABLES["movnfs"].columns
    return invoices.selectExpr(key_col, "_line_id AS line_id", *value_cols)


INVOICE_CSV_READ_SQL = with_ctes(
    """
    SELECT record[1]::BIGINT AS num_nota, line_id, record[2]::TIMESTAMP AS dat_emissao,
        record[3]::BIGINT AS cod_cliente, record[4]::INT AS cod_estabe, record[5] AS des_layoutpde,
        record[6]::DOUBLE AS vlr_totalnota, record[7]::BIGINT AS cod_vendedor, record[8] AS tip_saida,
        record[9]::TIMESTAMP AS dat_cancelamento
    FROM outcomes WHERE erp_table = 'movnfs' AND outcome = 'loaded'""",
    **_DUMP_TERMS,
)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump lines that violate each declared ERP constraint."""
    return count_dump_violations(open_tables(spark, data_dir)["erp_csv"])


CONSTRAINT_VIOLATIONS_SQL = with_ctes(
    """
    SELECT erp_table, 'not_null' AS rule, column_name, count(line_id) FILTER (cell IS NULL) AS violations
        FROM declared d LEFT JOIN cells USING (erp_table, column_name) WHERE d.required GROUP BY ALL
    UNION ALL SELECT erp_table, 'width', column_name, count(*) FILTER (length(cell) > d.max_width)
        FROM declared d LEFT JOIN cells USING (erp_table, column_name) WHERE d.max_width > 0 GROUP BY ALL
    UNION ALL SELECT erp_table, 'primary_key', string_agg(column_name, '+' ORDER BY place),
            (SELECT count(*) FROM repeated_keys r WHERE r.erp_table = d.erp_table)
        FROM declared d WHERE in_key GROUP BY erp_table
    UNION ALL SELECT 'cadcli', 'repeated_tax_id', 'cgc_cpf', count(*)
        FROM (FROM cells WHERE column_name = 'cgc_cpf' QUALIFY count(cell) OVER (PARTITION BY cell) > 1)""",
    **_DUMP_TERMS,
    repeated_keys="""
        SELECT erp_table, list(cell ORDER BY place) AS key FROM cells WHERE in_key GROUP BY erp_table, line_id
        HAVING count(cell) = count(*) QUALIFY count(*) OVER (PARTITION BY erp_table, key) > 1""",
)


def erp_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the seven ERP tables as CSV for a bulk loader, and return the invoices in file order."""
    target = target or new_scratch_path(spark, "erp-export")
    written = export_erp(spark, open_tables(spark, data_dir), target)
    log.info("exported %s to %s", written, target)
    return read_exported_invoices(spark, target)


ERP_CSV_EXPORT_SQL = """
    SELECT row_number() OVER (ORDER BY num_nota) AS position, num_nota,
        strftime(dat_emissao, '%Y-%m-%d %H:%M:%S') AS dat_emissao, cod_cliente, cod_estabe,
        nullif(des_layoutpde, '') AS des_layoutpde,
        if(abs(exact) % 0.0002 = 0.00005, exact - sign(exact) * 0.00005, exact)::DECIMAL(18,4)
            AS vlr_totalnota,
        cod_vendedor, nullif(tip_saida, '') AS tip_saida,
        strftime(dat_cancelamento, '%Y-%m-%d %H:%M:%S') AS dat_cancelamento
    FROM (SELECT *, vlr_totalnota::VARCHAR::DECIMAL(36,20) AS exact FROM movnfs)"""


def portal_folder_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the portal's regional files into one table with normalized tax IDs, recording skipped files."""
    files = open_tables(spark, data_dir)["portal_files"]
    target = target or new_scratch_path(spark, "portal")
    return load_portal_files(files, target, load_session_rules(spark))["portal_export"]


def portal_region_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export users in the portal's file format, one folder per region, and return the written rows."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "regions")
    export_regions(model.users, model.customers, target, model.rules)
    return read_regional_export(spark, target)


PORTAL_REGION_EXPORT_SQL = with_ctes(
    """
    SELECT if(length(tax_id) > 14, tax_id, tax_id[1:2] || '.' || tax_id[3:5] || '.' || tax_id[6:8] || '/'
            || tax_id[9:12] || '-' || tax_id[13:14]) AS cnpj,
        nullif(coalesce(raz_social, nome), '') AS nome, nullif(municipio, '') AS municipio, uf,
        'Sim' AS portal, if(customer_id IS NOT NULL AND is_integrated = 1, 'Sim', 'Não') AS integracao
    FROM export_rows LEFT JOIN cadcli ON cod_cli = customer_id WHERE uf IN ('MG', 'GO')"""
)
