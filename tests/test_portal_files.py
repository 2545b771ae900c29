"""Tests of portal file ingestion and of exports in the portal's format. All test files are synthetic."""

from random import Random

import pyarrow as pa

from channelwise import Rules
from channelwise.plans.portal_exchange import export_regions, load_portal_files
from channelwise.queries.file_exchange import portal_folder_load
from channelwise.sources.export_decoding import decode_batches
from channelwise.sources.portal_folder import read_folder
from channelwise.sources.schemas import PORTAL_HEADERS
from channelwise.sources.store import Store
from tests.support import (
    assert_same_rows,
    to_csv_bytes,
    read_csv_files,
    build_workbook_bytes,
)

HEADER = list(PORTAL_HEADERS.values())
USER_ROW = ["11.222.333/0001-81", "Alfa", "North", "MG", "Sim", "Não"]


def run_portal_load(spark, tmp_path, files, rules=Rules()):
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return load_portal_files(
        read_folder(spark, str(tmp_path / "in")), str(tmp_path / "out"), rules
    )


def test_rows_round_trip_in_any_file_layout(spark, awkward, awkward_dir):
    loaded = portal_folder_load(spark, awkward_dir).select(*PORTAL_HEADERS)
    expected = [
        [text or None for text in row] for row in awkward["portal_export"] if any(row)
    ]
    assert_same_rows(loaded.collect(), expected)


def test_decodes_numbers_rich_text_and_cells_without_references(spark, tmp_path):
    rich_text_cell = b'<c t="inlineStr"><is><r><t>Al</t></r><r><t>fa</t></r><rPh><t>hint</t></rPh></is></c>'
    rows = [
        HEADER,
        [
            b'<c r="A2"><v>1.1222333000181E+13</v></c>',
            rich_text_cell,
            b'<c t="str"><f>A1</f><v>North</v></c>',
        ],
        [7000103.0, None, b'<c r="C3" s="1"/>', "GO"],
        [],
        [None, ""],
    ]
    store = run_portal_load(
        spark, tmp_path, {"são paulo.xlsx": build_workbook_bytes({"Relatorio": rows})}
    )
    assert sorted(store["portal_export"].drop("portal", "integracao").collect()) == [
        ("são paulo.xlsx", "11222333000181", "Alfa", "North", None, "11222333000181"),
        ("são paulo.xlsx", "7000103", None, None, "GO", "00000007000103"),
    ]


def test_invalid_files_are_skipped_and_reported_with_reason(spark, tmp_path):
    valid_xlsx = build_workbook_bytes({"Relatorio": [HEADER, USER_ROW]})
    large_xlsx = build_workbook_bytes(
        {"Relatorio": [HEADER, *([str(n * 7919**3)] for n in range(4000))]}
    )
    codec_offset = large_xlsx.index(b"PK\x01\x02") + 10
    invalid_files = {
        "wrong_codec.xlsx": (
            large_xlsx[:codec_offset] + b"\x0e" + large_xlsx[codec_offset + 1 :],
            "unreadable",
        ),
        "backup.bak": (valid_xlsx, "neither .xlsx nor .csv"),
        "~$lock.xlsx": (b"\x00\x01", "unreadable"),
        "cut.xlsx": (valid_xlsx[: len(valid_xlsx) // 2], "unreadable"),
        "torn.xlsx": (
            build_workbook_bytes({"Relatorio": [HEADER, USER_ROW, [b"<c>"]]}),
            "unreadable",
        ),
        "draft.xlsx": (
            build_workbook_bytes({"Capa": [HEADER, USER_ROW]}),
            "no sheet Relatorio",
        ),
        "goals.csv": (b"MONTH,GOAL\n7,100\n", "missing headers"),
        "titled.csv": (to_csv_bytes([["Report"], HEADER, USER_ROW]), "missing headers"),
        "empty.xlsx": (b"", "unreadable"),
        "open_quote.csv": (
            to_csv_bytes([HEADER]) + b'1,"Alfa' + to_csv_bytes([USER_ROW, USER_ROW]),
            "unreadable",
        ),
        "latin.csv": (
            to_csv_bytes([HEADER, USER_ROW]) + "São".encode("latin-1"),
            "unreadable",
        ),
    }
    files = {name: content for name, (content, _) in invalid_files.items()}
    bom_csv = b"\xef\xbb\xbf" + to_csv_bytes([HEADER, USER_ROW]).replace(b"\n", b"\r\n")
    store = run_portal_load(
        spark, tmp_path, files | {"good.xlsx": valid_xlsx, "marked.csv": bom_csv}
    )

    rows = store["portal_export"].drop("tax_id").collect()
    assert sorted(rows) == [("good.xlsx", *USER_ROW), ("marked.csv", *USER_ROW)]
    reasons = {
        name: reason.partition(":")[0]
        for name, reason in store["skipped_files"].collect()
    }
    assert reasons == {name: reason for name, (_, reason) in invalid_files.items()}


def test_reads_every_file_regardless_of_name_or_subfolder(spark, tmp_path):
    names = [".sp.csv", "_mg.csv", "_old/go.csv", "go.csv", "x=1/[a]%20:.csv"]
    store = run_portal_load(
        spark, tmp_path, dict.fromkeys(names, to_csv_bytes([HEADER, USER_ROW]))
    )
    assert sorted(row.file_name for row in store["portal_export"].collect()) == names


def test_corrupted_workbooks_are_skipped_or_decoded_correctly():
    rng = Random(0)
    valid_xlsx = build_workbook_bytes(
        {"Relatorio": [HEADER, USER_ROW]}, shared_strings=True
    )

    def make_corrupted_workbook():
        content = bytearray(valid_xlsx)
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(valid_xlsx))] = rng.choice(
                [0, 1, 12, 14, 255, rng.randrange(256)]
            )
        return bytes(content)

    contents = [make_corrupted_workbook() for _ in range(10_000)]
    batch = pa.record_batch(
        {"file_name": ["a.xlsx"] * len(contents), "file_bytes": contents}
    )
    rows = pa.Table.from_batches(
        decode_batches([batch], "Relatorio", PORTAL_HEADERS)
    ).to_pylist()
    assert len(rows) == len(contents)
    assert all(
        row["skip_reason"] or [row[column] for column in PORTAL_HEADERS] == USER_ROW
        for row in rows
    )


def test_rules_override_sheet_name_and_headers(spark, tmp_path):
    rules = Rules.from_dict(
        {"portal_sheet": "Users", "portal_headers": {"portal": "Member"}}
    )
    xlsx = build_workbook_bytes(
        {"Users": [list(rules.portal_headers.values()), USER_ROW]}
    )
    assert run_portal_load(spark, tmp_path, {"a.xlsx": xlsx}, rules)[
        "portal_export"
    ].first()[1:-1] == tuple(USER_ROW)


def test_sample_folder_load_skips_only_invalid_files(spark, sample_dir, tmp_path):
    assert portal_folder_load(spark, sample_dir, str(tmp_path)).count() > 400
    skipped = [
        row.file_name for row in Store(spark, str(tmp_path))["skipped_files"].collect()
    ]
    assert skipped and not any(
        name.startswith(("export_mg", "export_go")) for name in skipped
    )


def test_regional_export_partitions_by_state_and_overwrites_previous_export(
    spark, example, tmp_path
):
    def export_and_read(users):
        export_regions(users, example.customers, str(tmp_path))
        files = read_csv_files(tmp_path)
        return {path.parent.name: rows for path, rows in files.items()}

    assert list(export_and_read(example.users)) == ["region=GO", "region=MG"]
    beta_row = ["00.000.007/0001-03", "Beta", "South", "GO", "Sim", "Sim"]
    assert export_and_read(example.users.where("nome = 'Beta'")) == {
        "region=GO": [HEADER, beta_row]
    }
