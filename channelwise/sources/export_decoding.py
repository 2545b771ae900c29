"""Decode individual portal export files inside Spark tasks.

Spark has no Excel reader, and its CSV reader cannot map columns using each file's own header.
"""

from __future__ import annotations

import csv
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa

# One row of a file, as a mapping from column position to cell text.
Cells = dict[int, str]

# Exceptions raised when decoding a truncated, encrypted or wrong-format file.
_DECODING_ERRORS = (
    ArithmeticError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    csv.Error,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)

_ROWS_PER_BATCH = 10_000


class InvalidExportError(Exception):
    """Raised when a file is readable but is not a valid portal export. The message gives the reason."""


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheet: str, headers: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of files into export rows. A skipped file yields one row with a ``skip_reason``."""
    schema = pa.schema(
        [(name, pa.string()) for name in ("file_name", *headers, "skip_reason")]
    )
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["file_bytes"]):
            try:
                rows = _parse_export_rows(name, content.as_py(), sheet, headers)
                # Decode the whole file before yielding, so that a corrupt file emits no partial output.
                decoded = [
                    _to_record_batch(chunk, schema)
                    for chunk in batched(rows, _ROWS_PER_BATCH)
                ]
            except (InvalidExportError, *_DECODING_ERRORS) as error:
                reason = (
                    str(error)
                    if isinstance(error, InvalidExportError)
                    else f"unreadable: {error}"
                )
                decoded = [
                    _to_record_batch(
                        [{"file_name": name, "skip_reason": reason}], schema
                    )
                ]
            yield from decoded


def _to_record_batch(rows: Iterable[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), schema)


def _parse_export_rows(
    name: str, content: bytes, sheet: str, headers: Mapping[str, str]
) -> Iterator[dict]:
    if name.endswith(".xlsx"):
        rows = _read_sheet_rows(content, sheet)
    elif name.endswith(".csv"):
        rows = _read_csv_rows(content)
    else:
        raise InvalidExportError("neither .xlsx nor .csv")

    header_positions = {
        text: position for position, text in reversed(next(rows, {}).items())
    }
    if missing := [
        header for header in headers.values() if header not in header_positions
    ]:
        raise InvalidExportError(f"missing headers: {', '.join(missing)}")
    column_positions = {
        column: header_positions[header] for column, header in headers.items()
    }
    for cells in rows:
        if any(cells.values()):
            yield {"file_name": name} | {
                column: cells.get(pos) or None
                for column, pos in column_positions.items()
            }


def _read_csv_rows(content: bytes) -> Iterator[Cells]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    return (dict(enumerate(fields)) for fields in csv.reader(text, strict=True))


def _read_sheet_rows(content: bytes, sheet: str) -> Iterator[Cells]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:

        def iter_elements(part: str, tag: str) -> Iterator[ElementTree.Element]:
            with workbook.open(
                posixpath.normpath(posixpath.join("/xl", part)).lstrip("/")
            ) as stream:
                for _, element in ElementTree.iterparse(stream):
                    if element.tag.rpartition("}")[2] == tag:
                        yield element
                        element.clear()

        relationships = iter_elements("_rels/workbook.xml.rels", "Relationship")
        parts = {rel.get("Id"): dict(rel.attrib) for rel in relationships}
        sheet_part_ids = {
            entry.get("name"): part_id
            for entry in iter_elements("workbook.xml", "sheet")
            for attribute, part_id in entry.items()
            if attribute.endswith("}id")
        }
        if sheet not in sheet_part_ids:
            raise InvalidExportError(f"no sheet {sheet}")
        shared_strings = [
            _parse_rich_text(item)
            for part in parts.values()
            if part["Type"].endswith("/sharedStrings")
            for item in iter_elements(part["Target"], "si")
        ]
        for row in iter_elements(parts[sheet_part_ids[sheet]]["Target"], "row"):
            cells, position = {}, 0
            for cell in row.iterfind("{*}c"):
                position = _parse_column_number(cell.get("r", "")) or position + 1
                cells[position] = _parse_cell_text(cell, shared_strings)
            yield cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.iterfind("{*}is")))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "n":
        number = Decimal(value)
        return f"{number.to_integral_value() if number == number.to_integral_value() else number:f}"
    return value


def _parse_rich_text(item: ElementTree.Element) -> str:
    text = "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )
    # XLSX escapes control characters, and underscores that would look like an escape, as _xHHHH_ (e.g. _x000D_).
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
