"""Test helpers for building input files and comparing results."""

import csv
import io
import zipfile
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from channelwise.sources.schemas import ERP_TABLES, SCHEMAS
from channelwise.sources.store import Store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path, name, rows):
    """Write tuples as a Parquet file with the declared schema of the named table."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_table(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection.execute(statement)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and other values exactly."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if type(value) is float
    }

    def sort_key(row):
        return [repr(value) for i, value in enumerate(row) if i not in float_indices]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, 1e-9, 1e-9) if type(v) is float else v
                for v in expected_row
            )


def assert_matches_sql(result_df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    columns = [column[0] for column in expected.description]
    assert_same_rows(result_df.select(columns).collect(), expected.fetchall())


def with_row_counter(df, accumulator):
    """Return the rows of ``df`` unchanged, incrementing the accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@contextmanager
def in_background(jobs):
    """Run jobs in a thread pool and yield futures by name, since small Spark jobs mostly wait on each other."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(job) for name, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopping_before_commit(folder_suffix=""):
    """Inject a worst-case failure, after all writes but before the commit, and expect the block to raise it."""
    original_commit = Store.commit

    def failing_commit(store, **progress):
        if store.folder.endswith(folder_suffix):
            raise InterruptedError("stopped by the test")
        original_commit(store, **progress)

    with mock.patch.object(Store, "commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def to_csv_bytes(rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue().encode()


def read_csv_files(root_dir):
    """Return the rows of each CSV file under ``root_dir``, header included, keyed and sorted by path."""
    return {
        path: list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in sorted(Path(root_dir).rglob("*.csv"))
    }


def write_erp_files(output_dir, tables):
    """Write one ``<NAME>.csv`` per ERP table, simulating an export from an external tool."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, table in ERP_TABLES.items():
        header = [column.upper() for column in table.columns]
        (Path(output_dir) / f"{name.upper()}.csv").write_bytes(
            to_csv_bytes([header, *tables[name]])
        )
    return str(output_dir)


def build_workbook_bytes(sheets, shared_strings=False):
    """Build a minimal XLSX workbook. Strings and numbers become typed cells, bytes are raw XML, None is skipped."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    string_items = []

    def render_cell(address, value):
        if isinstance(value, bytes):
            return value.decode()
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "_x000D_"})}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        string_items.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_items) - 1}</v></c>'

    def render_row(number, values):
        cells = "".join(
            render_cell(f"{chr(ord('A') + i)}{number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{number}">{cells}</row>'

    buffer = io.BytesIO()
    sheet_entries = ""
    parts = {"texts": "sharedStrings"}
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for number, (name, rows) in enumerate(sheets.items(), start=1):
            data = "".join(
                render_row(*numbered_row) for numbered_row in enumerate(rows, start=1)
            )
            archive.writestr(
                f"xl/s{number}.xml",
                f"<worksheet {main_xmlns}><sheetData>{data}</sheetData></worksheet>",
            )
            sheet_entries += (
                f'<sheet name="{name}" sheetId="{number}" r:id="s{number}"/>'
            )
            parts[f"s{number}"] = "worksheet"
        relationships = "".join(
            f'<Relationship Id="{part}" Type="{rels_namespace}/{part_type}" Target="{part}.xml"/>'
            for part, part_type in parts.items()
        )
        archive.writestr(
            "xl/texts.xml", f"<sst {main_xmlns}>{''.join(string_items)}</sst>"
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        sheets_xml = f"<sheets>{sheet_entries}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}">{sheets_xml}</workbook>',
        )
    return buffer.getvalue()


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def append_check_digits(digits):
    """Return a valid tax ID by appending two check digits to its first twelve digits."""
    for _ in range(2):
        remainder = (
            sum(int(digit) * (i % 8 + 2) for i, digit in enumerate(reversed(digits)))
            % 11
        )
        digits += "0" if remainder < 2 else str(11 - remainder)
    return digits
