"""Test column functions against Python reference implementations."""

import csv
import math
import re
import sys
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from channelwise.functions.csv_fields import unquote_field, split_fields
from channelwise.functions.money import cents_to_decimal, round_to_cents
from channelwise.functions.names import base_letters, normalize_name
from channelwise.functions.ratios import change_pct, rounded_pct, safe_ratio
from channelwise.functions.tax_ids import (
    compute_check_digits,
    mask_tax_id,
    normalize_tax_id,
    parse_tax_id,
)
from channelwise.sources.tables import create_small_table
from tests.support import append_check_digits

batch_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def create_single_column_df(spark, values, data_type="string"):
    return create_small_table(spark, [(value,) for value in values], f"x {data_type}")


def evaluate(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_round_to_cents_rounds_shortest_decimal_repr_half_up(spark):
    rng = Random(0)
    ties = [
        (2 * rng.randrange(10 ** rng.randint(1, 14)) + 1) / 200 for _ in range(5000)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    whole_cents = [rng.randrange(10**9) / 100 for _ in range(5000)]
    edge_cases = [0.0, 1.005, 5e-324, 1e12, 2e12 + 0.125]
    amounts = [
        sign * magnitude
        for magnitude in (*edge_cases, *ties, *near_ties, *whole_cents)
        for sign in (1, -1)
    ]

    df = create_single_column_df(spark, amounts, "double").withColumn(
        "cents", round_to_cents("x")
    )
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(df, cents_to_decimal("cents")) == expected


def test_zero_or_null_denominator_returns_zero_ratio_and_null_change_pct(spark):
    df = create_small_table(
        spark, [(1, 0), (1, None), (1, 800), (-1, 800)], "a bigint, b bigint"
    )
    assert evaluate(df, safe_ratio("a", "b")) == [0, 0, 0.00125, -0.00125]
    assert evaluate(df, change_pct("a", "b"))[:3] == [None, None, -99.875]
    assert evaluate(df.dropna(), rounded_pct("a", "b")) == [
        0,
        Decimal("0.13"),
        Decimal("-0.13"),
    ]


@batch_settings
@given(
    st.lists(st.text("0123456789./- ７a\n", max_size=30), min_size=100, max_size=100)
)
def test_tax_ids_are_padded_without_truncation_and_masking_round_trips(spark, texts):
    texts = [*texts, "1" * 15, "11.222.333/0001-81"]
    expected = [
        digits.zfill(14) if (digits := re.sub("[^0-9]", "", text)) else None
        for text in texts
    ]
    normalized_df = create_single_column_df(spark, texts).withColumn(
        "clean", normalize_tax_id("x")
    )
    masked_df = normalized_df.withColumn("masked", mask_tax_id("clean"))

    assert evaluate(normalized_df, "clean") == expected
    assert evaluate(masked_df, normalize_tax_id("masked")) == expected
    assert evaluate(masked_df, "masked")[-2:] == texts[-2:]


def test_check_digits(spark):
    rng = Random(0)
    valid_ids = [
        append_check_digits(f"{rng.randrange(10**12):012d}") for _ in range(500)
    ]
    malformed_ids = ["1122233300018", "11222333000181\n", "1122233300018１", ""]
    expected = [tax_id[12:] for tax_id in valid_ids] + [None] * len(malformed_ids)
    parsed_df = create_single_column_df(spark, valid_ids + malformed_ids).withColumn(
        "number", parse_tax_id("x")
    )
    assert evaluate(parsed_df, compute_check_digits("number")) == expected


def normalize_text(text):
    return re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", text)).upper()


def test_every_accented_unicode_letter_maps_to_one_base_letter():
    expected = {
        char: normalize_text(char)
        for char in map(chr, range(128, sys.maxunicode + 1))
        if normalize_text(char)
    }
    assert {char: base.upper() for char, base in base_letters().items()} == expected
    assert {len(base) for base in expected.values()} == {1}


@batch_settings
@given(st.lists(st.text(max_size=20), min_size=50, max_size=50))
def test_normalize_name_matches_python_reference(spark, texts):
    texts = [*texts, "São João & Cia.", "São", "Straße ½ ﬁ Ø", "".join(base_letters())]
    assert evaluate(create_single_column_df(spark, texts), normalize_name("x")) == [
        normalize_text(text) for text in texts
    ]


def test_split_fields_matches_strict_csv_reader(spark):
    def parse_strict(line):
        try:
            return [
                field or None for field in next(csv.reader([line], strict=True))
            ] or [None]
        except csv.Error:
            return []

    rng = Random(0)
    lines = {"".join(rng.choices('a,"\\ ', k=rng.randint(0, 9))) for _ in range(3000)}
    lines.add('1,"' + 'long ""quote"", ' * 5000 + '"')
    fields_df = create_single_column_df(spark, lines).withColumn(
        "fields", split_fields("x")
    )
    actual = {line: [] for line in lines}
    for line, value in (
        fields_df.selectExpr("x", "explode(fields) AS f")
        .select("x", unquote_field("f"))
        .collect()
    ):
        actual[line].append(value)
    assert actual == {line: parse_strict(line) for line in lines}
