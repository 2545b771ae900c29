"""Test dataset of five customers, eleven invoice records and seven portal users, small enough to verify by hand.

All names and tax IDs are fictitious.
"""

from datetime import datetime

parse_timestamp = datetime.fromisoformat

TABLES = {
    "cadcid": [(1, "MG", "North"), (1, "GO", "South")],
    "cadgrp": [(10, "Chain")],
    "cadsup": [(900, "Sam")],
    "cadven": [(100, "Alex", 0, 900), (101, "Alex", None, None)],
    "cadcli": [
        (
            1,
            "11222333000181",
            "Alfa",
            "Alfa",
            1,
            "MG",
            0,
            parse_timestamp("2020-01-05 09:30"),
            10,
        ),
        (
            2,
            "00000007000103",
            "Beta",
            None,
            1,
            "GO",
            0,
            parse_timestamp("2020-02-05 09:30"),
            None,
        ),
        (
            3,
            "01234567000195",
            "Gama",
            "Gama",
            999,
            "MG",
            1,
            parse_timestamp("2020-03-05 09:30"),
            10,
        ),
        (
            4,
            "44000000000100",
            "Delta",
            "Delta",
            1,
            "MG",
            None,
            parse_timestamp("2020-04-05 09:30"),
            10,
        ),
        (
            5,
            "55000000000100",
            "Eta",
            "Eta",
            1,
            "GO",
            0,
            parse_timestamp("2020-05-05 09:30"),
            10,
        ),
    ],
    "vinest": [(1, 1, 100), (1, 2, 101), (2, 2, 101), (3, 1, 100), (5, 2, 101)],
    "movnfs": [
        (1, parse_timestamp("2026-06-30 18:00"), 1, 1, "EDI", 50.0, 100, "D", None),
        (
            2,
            parse_timestamp("2026-06-10 10:00"),
            1,
            1,
            "PORTAL",
            100.005,
            100,
            "V",
            None,
        ),
        (3, parse_timestamp("2026-06-10 10:00"), 1, 2, None, 200.0, 101, "V", None),
        (4, parse_timestamp("2026-06-10 09:00"), 1, 1, "EDI", 40.0, 100, "V", None),
        (5, parse_timestamp("2025-06-30 19:00"), 1, 1, "PORTAL", 80.0, 100, "V", None),
        (6, parse_timestamp("2024-06-30 18:00"), 3, 3, "PORTAL", 20.0, 100, "V", None),
        (7, parse_timestamp("2024-06-30 17:59:59"), 2, 2, "EDI", 70.0, 101, "V", None),
        (
            8,
            parse_timestamp("2024-07-21 12:00"),
            2,
            2,
            "PORTAL",
            90.0,
            101,
            "V",
            parse_timestamp("2024-07-25 12:00"),
        ),
        (9, None, 4, 1, "EDI", 60.0, 100, "V", None),
        (10, parse_timestamp("2026-01-15 12:00"), 99, 1, "EDI", 30.0, 100, "V", None),
        (
            11,
            parse_timestamp("2026-02-01 12:00"),
            5,
            2,
            "EDI",
            10.0,
            101,
            "B",
            parse_timestamp("2026-02-02 12:00"),
        ),
    ],
    "portal_export": [
        ("11.222.333/0001-81", "Alfa", "North", "MG", "Sim", "Sim"),
        ("7000103", "Beta", "South", "GO", "Sim", "Sim"),
        ("01.234.567/0001-95", "Gama", "North", "MG", "Sim", "Sim"),
        ("44.000.000/0001-00", "Delta", "North", "MG", "Sim", "Não"),
        ("55.000.000/0001-00", "Eta", "North", "MG", "Sim", "Não"),
        ("n/a", "NoKey", "South", "GO", "Sim", "Não"),
        ("112223330001819", "TooLong", "North", "MG", "Sim", "Sim"),
    ],
}
