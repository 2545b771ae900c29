"""Tests that physical plans include the optimizations needed for large tables."""

import re

import pytest

from channelwise.audits.registers import profile_columns
from channelwise.operators.near_match import find_fuzzy_matches
from channelwise.queries import period_reports, sales_reports, star_tables
from channelwise.queries.listing import discover_queries
from channelwise.sources.tables import ParquetTables, create_small_table


@pytest.fixture(scope="module")
def verbose_spark(spark):
    """A session with auto-broadcast disabled and untruncated scan metadata in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def find_invoice_scan_index(lines):
    (scan_index,) = [
        index
        for index, line in enumerate(lines)
        if "FileScan" in line and "movnfs" in line
    ]
    return scan_index


def test_sale_and_window_filters_are_pushed_down_and_unused_columns_pruned(
    verbose_spark, example_dir
):
    lines = get_plan_lines(
        period_reports.channel_growth_sources(verbose_spark, example_dir)
    )
    filters, schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", lines[find_invoice_scan_index(lines)]
    ).groups()
    assert "EqualTo(tip_saida,V)" in filters and "IsNull(dat_cancelamento)" in filters
    assert (
        "GreaterThanOrEqual(dat_emissao,2024-06-30T18:00)" in filters
        and "des_layoutpde,PORTAL" in filters
    )
    assert not re.search("num_nota|cod_estabe|cod_vendedor", schema)


@pytest.mark.parametrize(
    "query",
    [
        star_tables.last_purchase,
        star_tables.dim_calendar,
        period_reports.yearly_channel_summary,
        period_reports.rolling_channel_buyers,
        sales_reports.sales_kpi_cube,
    ],
)
def test_invoices_are_aggregated_before_their_first_shuffle(
    verbose_spark, example_dir, query
):
    lines = get_plan_lines(query(verbose_spark, example_dir))
    lines_above_scan = reversed(lines[: find_invoice_scan_index(lines)])
    assert "partial_" in next(
        line for line in lines_above_scan if re.search("Aggregate|Exchange", line)
    )


def test_top_customers_are_limited_before_the_shuffle(spark, example_dir):
    lines = get_plan_lines(sales_reports.top_channel_customers(spark, example_dir))
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_column_profile_scans_invoices_once_per_data_type(verbose_spark, example_dir):
    lines = get_plan_lines(profile_columns(ParquetTables(verbose_spark, example_dir)))
    invoice_scans = [line for line in lines if "FileScan" in line and "movnfs" in line]
    assert len(invoice_scans) == len(("integers", "amounts", "times", "texts"))


def test_fuzzy_match_blocks_are_never_broadcast(spark):
    names = create_small_table(spark, [("ALFA",), ("ALPHA",)], "text string")
    assert not any(
        "Broadcast" in line for line in get_plan_lines(find_fuzzy_matches(names, names))
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("load_check_report", 1),
        ("fact_sales", 2),
        ("cycle_to_date", 2),
        ("audit_report", 3),
        ("executive_overview", 3),
    ],
)
def test_invoice_scan_count_per_query(
    verbose_spark, example_dir, monkeypatch, name, scans
):
    scan_count = verbose_spark.sparkContext.accumulator(0)
    read_table = ParquetTables.__getitem__

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    def read_with_counter(tables, table_name):
        df = read_table(tables, table_name)
        return df.mapInArrow(count_scan, df.schema) if table_name == "movnfs" else df

    monkeypatch.setattr(ParquetTables, "__getitem__", read_with_counter)
    discover_queries()[name](verbose_spark, example_dir).collect()
    assert scan_count.value == scans
