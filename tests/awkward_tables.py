"""Small tables covering the edge cases their schemas allow. All names and tax ids are synthetic.

The data is skewed: one customer has a third of the invoices, one tax id has a third of the customers, and
duplicates of one row make up a third of the portal export and of the change feed. Timestamps fall on window
boundaries and leap days, amounts fall on half cents, and strings include quotes, line breaks and empty values.
"""

from datetime import date, datetime, timedelta
from random import Random

from channelwise.sources.schemas import ERP_TABLES, PORTAL_HEADERS
from tests.support import to_csv_bytes, append_check_digits, build_workbook_bytes

ANCHOR_TIME = datetime(2026, 6, 29, 17, 42, 10)
ONE_MICROSECOND = timedelta(microseconds=1)

BOUNDARY_TIMESTAMPS = [
    *(
        ANCHOR_TIME.replace(year=2024) + offset * ONE_MICROSECOND
        for offset in (-1, 0, 1)
    ),
    *(datetime(2025, 6, 30) + offset * ONE_MICROSECOND for offset in (-1, 0)),
    *(
        datetime(year, 7, 1) + offset * ONE_MICROSECOND
        for year in (2024, 2025)
        for offset in (-1, 0)
    ),
    *(datetime(2025, 8, 15, 12) + offset * ONE_MICROSECOND for offset in (-1, 0)),
    *(
        datetime(year, 3, 1) - timedelta(days=days_back)
        for year in (2023, 2024, 2025)
        for days_back in (0, 1, 2)
    ),
    datetime(2026, 3, 8, 2, 30),
    datetime(2025, 11, 2, 1, 30),
]
EXPORT_DATES = [
    date(2024, 9, 30),
    date(2025, 2, 28),
    date(2025, 6, 1),
    date(2025, 6, 29),
    date(2026, 3, 8),
]
AMOUNTS = [
    0.0,
    1.005,
    -1.005,
    2.675,
    0.004999,
    1e-7,
    12.34565,
    12.34575,
    12_345_678.905,
    100.0,
    -100.0,
]
NAMES = ["CASA SÃO JOÃO", " casa são joão ", "CASA SAO JOAO", 'LOJA "A", B \\']
EDGE_CASE_NAMES = ["DUAS\r\nLINHAS", "A", "...", "😀B"]

# Raw CSV dump values by field type: two valid values, followed by malformed and borderline ones.
DUMP_VALUES_BY_TYPE = {
    "bigint": [
        "7",
        "8",
        "007",
        "-0",
        '"9"',
        "+7",
        "701.0",
        " 7",
        "７",
        "9223372036854775808",
        "",
    ],
    "int": ["1", "255", "0001", "256", "-1", "1e0", '""'],
    "double": ["12.5", "-3", "1.", ".5", "1e3", "NaN", '"1,5"', ""],
    "timestamp_ntz": [
        "2024-02-29 23:59:59",
        "2026-03-08 02:30:00",
        "2025-02-29 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
        "2025-1-01 10:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01",
        "",
    ],
    "string": ["V", "😀", '"a,"""', 'a"', " ", "x" * 121, '"open', '"a"b', '""', ""],
}


def generate_edge_case_tables(seed):
    """Return all input tables as lists of tuples, keyed by table name."""
    rng = Random(seed)
    tables = _generate_master_tables(rng)
    tables["movnfs"] = _generate_invoices(rng, [row[0] for row in tables["cadcli"]])
    tables["movnfs_feed"] = _generate_change_feed(
        rng, tables["movnfs"], [row[0] for row in tables["cadcli"]]
    )
    tables["portal_export"] = _generate_portal_export(rng, tables["cadcli"])
    tables["portal_history"] = [
        (export_date, *row)
        for export_date in EXPORT_DATES
        for row in _generate_portal_export(rng, tables["cadcli"])
    ]
    tables["portal_files"] = _build_portal_files(tables["portal_export"])
    tables["erp_csv"] = _generate_dump(rng)
    return tables


def _generate_master_tables(rng):
    choice = rng.choice
    tax_ids = [
        append_check_digits(f"{root * 1234567:08d}000{unit}")
        for root in range(30)
        for unit in (1, 2)
    ]
    customers = [
        (
            customer_id,
            (
                tax_ids[2]
                if rng.random() < 1 / 3
                else choice([*tax_ids, "0" * 14, "ISENTO", "191 ", "1" * 14])
            ),
            choice(
                [
                    *NAMES,
                    *EDGE_CASE_NAMES,
                    *(f"DROGARIA NÚMERO {number}" for number in range(0, 400, 17)),
                ]
            ),
            choice([None, "", " FANTASIA "]),
            choice([1, 1, 2, 999, None]),
            choice(["MG", "MG", "GO", "mg", "SP", None]),
            choice([0, 0, 0, 0, 1, 2, None]),
            choice(
                [
                    datetime(2019, 3, 10, 2, 30),
                    datetime(2020, 1, 1),
                    *BOUNDARY_TIMESTAMPS[:8],
                ]
            ),
            choice([10, 20, 30, 40, 99, None]),
        )
        for customer_id in [-5, 0, 2**62, *range(100, 175)]
    ]
    supervisor_ids = [900, 901, 5, None]
    return {
        "cadcid": [(1, "MG", "Norte"), (1, "GO", "Sul"), (2, "MG", "Não informado")],
        "cadgrp": [(10, "FRANQUIA"), (20, "FRANQUIA"), (30, "Sem grupo"), (40, "REDE")],
        "cadsup": [(900, "Sam"), (901, "Sem supervisor")],
        "cadven": [
            (
                sales_rep_id,
                choice(["ALEX", "ALEX", "Alex", f"V{sales_rep_id}"]),
                choice([0, 0, 1, 2, None]),
                choice(supervisor_ids),
            )
            for sales_rep_id in (0, *range(1000, 1007))
        ],
        "cadcli": customers,
        "vinest": [
            (customer_id, branch, choice([0, 1000, 1000, 1001, 1002, 1003, 4242]))
            for customer_id in [*(row[0] for row in customers), 9999]
            for branch in rng.sample([1, 2, choice([0, 3])], choice([0, 1, 2, 2, 3]))
        ],
    }


def _generate_invoice(rng, invoice_number, customer_id, issued_at):
    choice = rng.choice
    return (
        invoice_number,
        issued_at,
        customer_id,
        choice([1, 1, 2, 2, 3, 0]),
        choice(
            [
                "EDI",
                None,
                "portal",
                "",
                "Sem layout cadastrado",
                *["PORTAL"] * (customer_id % 3),
            ]
        ),
        choice([choice(AMOUNTS), round(rng.uniform(-50, 900), 3), rng.uniform(0, 900)]),
        choice([0, 1000, 1000, 1001, 1002, 1004, 4242]),
        choice("VVVVVVVVDv"),
        ANCHOR_TIME if rng.random() < 0.1 else None,
    )


def _generate_invoices(rng, customer_ids):
    active_day_offsets = [offset for offset in range(2, 1400) if not 130 < offset < 230]
    rows = []
    for invoice_number in rng.sample(range(1, 5000), 900):
        customer_id = (
            customer_ids[3]
            if rng.random() < 1 / 3
            else rng.choice([*customer_ids[:-8], 9999, 8888])
        )
        days_back = (
            rng.randint(735, 1400)
            if customer_id % 5 == 2
            else rng.choice(active_day_offsets)
        )
        regular_time = ANCHOR_TIME - timedelta(days=days_back, hours=rng.randint(0, 23))
        edge_case_time = (
            None if customer_id % 5 == 2 else rng.choice([*BOUNDARY_TIMESTAMPS, None])
        )
        rows.append(
            _generate_invoice(
                rng,
                invoice_number,
                customer_id,
                edge_case_time if rng.random() < 0.25 else regular_time,
            )
        )
    # The latest transaction is a return from a customer with no purchases.
    return [
        *rows,
        (5000, ANCHOR_TIME, customer_ids[-1], 1, "PORTAL", 10.0, 1000, "D", None),
    ]


def _generate_change_feed(rng, invoices, customer_ids):
    def build_change_event(change_id, changed_at, delay, invoice):
        return (change_id, changed_at, changed_at + delay, *invoice)

    delays = [
        timedelta(0),
        -ONE_MICROSECOND,
        timedelta(hours=24),
        timedelta(hours=24) + ONE_MICROSECOND,
        timedelta(days=35),
    ]
    # The first change nulls the latest transaction's date. Nothing newer arrives in July, so the anchor time moves back.
    rows = [
        build_change_event(
            1,
            datetime(2026, 7, 31, 23, 59, 59),
            ONE_MICROSECOND,
            (5000, None, *invoices[-1][2:]),
        )
    ]
    invoice_numbers = [row[0] for row in invoices[:120]] + list(range(6000, 6040))
    for change_id in range(2, 300):
        changed_at = datetime(2026, 7, 1) + timedelta(hours=7 * change_id)
        issued_at = rng.choice(
            [None, *BOUNDARY_TIMESTAMPS, *[changed_at] * (15 * (changed_at.month > 7))]
        )
        invoice = _generate_invoice(
            rng,
            rng.choice(invoice_numbers),
            rng.choice([*customer_ids, 9999]),
            issued_at,
        )
        rows.append(
            build_change_event(change_id, changed_at, rng.choice(delays), invoice)
        )
    rows += rng.sample(rows, 20) + [rows[40]] * 160
    return rng.sample(rows, len(rows))


def _generate_portal_export(rng, customers):
    choice = rng.choice

    def generate_user_row():
        _, tax_id, name, *_ = choice(customers)
        formatted_id = (
            f"{tax_id[:2]}.{tax_id[2:5]}.{tax_id[5:8]}/{tax_id[8:12]}-{tax_id[12:]}"
        )
        malformed_id = choice(
            [
                None,
                "",
                "0",
                "n/a",
                "１２３",
                tax_id + "9",
                tax_id[:5] + "7" + tax_id[6:],
            ]
        )
        return (
            choice(
                [
                    formatted_id,
                    formatted_id,
                    formatted_id,
                    tax_id.lstrip("0"),
                    malformed_id,
                ]
            ),
            choice(
                [
                    name,
                    name.title(),
                    name[1:],
                    name + "XY",
                    "São " + name * 60,
                    "",
                    None,
                ]
            ),
            choice(["Norte", "NORTE", "Sul", "", None]),
            choice(["MG", "MG", "MG", "GO", "GO", "mg", "MG ", "SP", None]),
            choice(["Sim", None]),
            choice(["Sim", "Sim", "Sim", "Não", "SIM", None]),
        )

    rows = [generate_user_row() for _ in range(120)]
    return [*rows, *[rows[0]] * 60, (None,) * 6]


def _build_portal_files(export_rows):
    header = tuple(PORTAL_HEADERS.values())
    files = {
        "north.xlsx": build_workbook_bytes(
            {"Capa": [["cover"]], "Relatorio": [header, *export_rows[:60]]}, True
        ),
        "south.xlsx": build_workbook_bytes(
            {"Relatorio": [row[::-1] for row in (header, *export_rows[60:100])]}
        ),
        "rest.csv": to_csv_bytes([header, *export_rows[100:]]),
        "~$north.xlsx": b"\x00lock",
    }
    return [(name, ANCHOR_TIME, content) for name, content in files.items()]


def _generate_dump(rng):
    def generate_field_value(field, key_column):
        if rng.random() < 0.12:
            return rng.choice(DUMP_VALUES_BY_TYPE[field.type])
        return (
            str(rng.randint(0, 60))
            if field.name == key_column
            else rng.choice(DUMP_VALUES_BY_TYPE[field.type][:2])
        )

    lines = [("other", "OTHER.csv", 2, "1,2")]
    for name, table in ERP_TABLES.items():
        for part in range(2):
            header = ",".join(table.columns).upper()
            records = [
                ",".join(
                    generate_field_value(field, table.key[0]) for field in table.fields
                )
                for _ in range(60)
            ]
            file_lines = [
                header,
                *records,
                "",
                header,
                records[0] + ",",
                *[records[1]] * 30,
            ]
            lines += [
                (name, f"{name.upper()}_{part}.csv", *numbered_line)
                for numbered_line in enumerate(file_lines, 1)
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
