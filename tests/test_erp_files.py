"""Test exporting, reloading and quarantining ERP CSV data."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from channelwise.audits.registers import profile_columns
from channelwise.plans.dump_load import QUARANTINE_TABLE, get_line_outcomes, load_dump
from channelwise.plans.erp_reload import LoadRefused, reload_erp
from channelwise.sources.erp_csv import (
    export_erp,
    read_exported_invoices,
    write_erp_table,
)
from channelwise.sources.erp_dump import read_dump_lines
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.store import Store
from channelwise.sources.tables import ParquetTables
from tests.support import (
    assert_same_rows,
    read_csv_files,
    stopping_before_commit,
    write_erp_files,
    write_tables,
)
from tests.worked_example import TABLES


def test_csv_round_trip_preserves_all_values(spark, awkward, awkward_model, tmp_path):
    source = str(tmp_path / "files")
    target = str(tmp_path / "tables")
    for name in ERP_TABLES:
        write_erp_table(awkward_model.tables[name], source, name, lossless=True)
    with stopping_before_commit():
        reload_erp(spark, source, target)
    store = reload_erp(spark, source, target)
    for name in ERP_TABLES:
        assert_same_rows(store[name].collect(), awkward[name])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    return reload_erp(
        spark, write_erp_files(base_dir / "files", TABLES), str(base_dir / "tables")
    ).folder


# Each line is intentionally invalid.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("12.0,,1,1,EDI,5,100,V,", "MALFORMED"),
        ("12,,1,1,EDI,5,100,V", "MALFORMED"),
        ("12,2025-02-30 10:00:00,1,1,EDI,5,100,V,", "MALFORMED"),
        ('12,,1,1,"EDI,5,100,V,', "MOVNFS.csv: a quote is never closed"),
        (
            '12,,1,1,"EDI,5,100,V,\n13,,1,1,"EDI,5,100,V,',
            "MOVNFS.csv: a quote is never closed",
        ),
        ('12,,1,1,"ED"I,5,100,V,', "Unescaped quote"),
        ("12,,,1,EDI,5,100,V,", "movnfs.cod_cliente: 1 rows break not_null"),
        ("12,,1,1,EDI,5,100,VV,", "movnfs.tip_saida: 1 rows break width"),
        ("12,,1,1,EDI,NaN,100,V,", "movnfs.vlr_totalnota: 1 rows break range"),
        ("11,,1,1,EDI,5,100,V,", "movnfs.num_nota: 2 rows break primary_key"),
    ],
)
def test_invalid_row_aborts_entire_reload(spark, loaded, tmp_path, line, complaint):
    write_erp_files(tmp_path, TABLES | {"cadgrp": []})
    with open(tmp_path / "MOVNFS.csv", "a") as invoice_file:
        print(line, file=invoice_file)
    with pytest.raises(Exception, match=complaint):
        reload_erp(spark, str(tmp_path), loaded)
    assert Store(spark, loaded)["cadgrp"].collect() == TABLES["cadgrp"]


def compute_expected_profile(tables):
    for name, table in ERP_TABLES.items():
        for i, field in enumerate(table.fields):
            non_empty = [row[i] for row in tables[name] if row[i] not in (None, "")]
            n_chars = sum(map(len, non_empty)) if field.type == "string" else None
            n_rows = len(tables[name])
            yield name, field.name, n_rows, n_rows - len(non_empty), len(
                set(non_empty)
            ), n_chars


def test_profile_of_reloaded_tables_can_assume_validated_keys(spark, loaded):
    profile_df = profile_columns(Store(spark, loaded), keys_checked=True)
    assert_same_rows(profile_df.collect(), compute_expected_profile(TABLES))


def test_profile_of_unvalidated_tables_counts_duplicate_and_null_keys(spark, tmp_path):
    groups = [(1, ""), (1, None), (None, "é "), (None, "É")]
    tables = TABLES | {
        "cadgrp": groups,
        "cadsup": [],
        "movnfs": [*TABLES["movnfs"] * 2, (None,) * 9],
    }
    profile_df = profile_columns(ParquetTables(spark, write_tables(tmp_path, tables)))
    assert_same_rows(profile_df.collect(), compute_expected_profile(tables))


def test_external_files_preserve_quoted_newlines_and_empty_strings(spark, tmp_path):
    source = write_erp_files(tmp_path / "files", TABLES)
    (tmp_path / "files" / "CADGRP.csv").write_text(
        'CODE,NAME\n1,"A\n2,B"\n3,"C\n\n""D"""\n4,""\n'
    )
    (tmp_path / "files" / "CADSUP.csv").write_text('CODE,NAME\n1,Sam 5" tall\n')
    store = reload_erp(spark, source, str(tmp_path / "tables"))
    assert sorted(store["cadgrp"].collect()) == [
        (1, "A\n2,B"),
        (3, 'C\n\n"D"'),
        (4, ""),
    ]
    assert store["cadsup"].collect() == [(1, 'Sam 5" tall')]


def test_missing_export_file_aborts_reload(spark, example, tmp_path):
    source = str(tmp_path / "export")
    export_erp(spark, example.tables, source)
    next(iter(read_csv_files(f"{source}/vinest"))).unlink()
    with pytest.raises(
        LoadRefused, match="vinest: 5 rows were exported but 0 were read"
    ):
        reload_erp(spark, source, str(tmp_path / "tables"))


def test_export_uses_bulk_loader_format_and_overwrites_previous_export(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    target = str(tmp_path)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    tables = dict(ParquetTables(session, awkward_dir))
    export_erp(session, tables, target)
    tables["movnfs"] = (
        tables["movnfs"].where("num_nota > 1000").withColumn("_helper", lit(1))
    )
    row_counts = export_erp(session, tables, target)

    exported_rows = {}
    for name, table in ERP_TABLES.items():
        files = read_csv_files(f"{target}/{name}")
        assert all(
            rows[0] == [column.upper() for column in table.columns]
            for rows in files.values()
        )
        exported_rows[name] = [row for rows in files.values() for row in rows[1:]]
        assert len(exported_rows[name]) == row_counts[name] == tables[name].count()

    invoice_numbers = [int(row[0]) for row in exported_rows["movnfs"]]
    assert len(files) > 1 and invoice_numbers == sorted(invoice_numbers)
    assert (
        list(files)[-1]
        .read_bytes()
        .endswith(b"\n5000,2026-06-29 17:42:10,174,1,PORTAL,10.0000,1000,D,\n")
    )
    positions_df = read_exported_invoices(session, target).select(
        "position", "num_nota"
    )
    assert_same_rows(positions_df.collect(), enumerate(invoice_numbers, start=1))


def test_dump_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # Most of these lines are intentionally invalid.
    files = {
        "CADVEN_0.csv": [
            "HEADER",
            "7,,0,",
            '7," A, ""B"" ",0,',
            "",
            "8,C,1.0,",
            '9,"open,0,',
        ],
        "CADVEN_1.csv": ["HEADER", "007,D,,", f"10,{'x' * 61},,", "11,E,,900"],
        "MOVNFS.csv": ["HEADER", "1,2024-02-29 10:00:00,5,1,,-12.5,7,V,"],
        "NOTES.csv": ["HEADER", "1,2"],
    }
    (tmp_path / "dump").mkdir()
    for name, lines in files.items():
        (tmp_path / "dump" / name).write_text("\n".join(lines) + "\n")
    lines = read_dump_lines(spark, str(tmp_path / "dump"))
    target = str(tmp_path / "tables")
    load_dump(lines, target)
    store = load_dump(lines, target)

    sellers = sorted(store["cadven"].drop("_line_id").collect())
    assert sellers == [(7, ' A, "B" ', 0, None), (11, "E", None, 900)]
    expected_invoice = (1, datetime(2024, 2, 29, 10), 5, 1, None, -12.5, 7, "V", None)
    assert store["movnfs"].drop("_line_id").collect() == [expected_invoice]
    quarantined_rows = store[QUARANTINE_TABLE].collect()
    assert all(
        row.line_text == files[row.file_name][row.line_no - 1]
        for row in quarantined_rows
    )
    assert sorted(
        (row.file_name, row.line_no, row.reason) for row in quarantined_rows
    ) == [
        ("CADVEN_0.csv", 2, "null"),
        ("CADVEN_0.csv", 4, "fields"),
        ("CADVEN_0.csv", 5, "type"),
        ("CADVEN_0.csv", 6, "fields"),
        ("CADVEN_1.csv", 2, "key"),
        ("CADVEN_1.csv", 3, "width"),
        ("NOTES.csv", 2, "fields"),
    ]
    assert store.progress["lines"] == {"read": 10, "loaded": 3, "quarantined": 7}
    assert get_line_outcomes(store).count() == 10
