"""Test that incremental merges match a full rebuild, including after reruns and failures."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from channelwise import BusinessModel, Rules
from channelwise.plans.integration_history import (
    read_integration_periods,
    merge_exports,
)
from channelwise.plans.invoice_merge import (
    FACT_TABLE,
    merge_invoice_feed,
    refresh_sales,
)
from channelwise.plans.star_refresh import REFRESH_STAMP_TABLE
from channelwise.plans.stored_invoices import INVOICES
from channelwise.queries.updates import (
    INTEGRATION_HISTORY_MERGE_SQL,
    INVOICE_FEED_MERGE_SQL,
)
from channelwise.sources.store import Store
from channelwise.sources.tables import ParquetTables
from tests.awkward_tables import ANCHOR_TIME, EXPORT_DATES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_row_counter,
    stopping_before_commit,
    write_tables,
)
from tests.worked_example import TABLES, parse_timestamp


def test_merge_handles_overlapping_and_out_of_order_batches(
    awkward_model, awkward_dir, tmp_path
):
    initial_df = awkward_model.tables["movnfs"]
    feed_df = awkward_model.tables["movnfs_feed"]
    target = str(tmp_path)
    merge_invoice_feed(
        initial_df, feed_df.where("change_id BETWEEN 150 AND 220"), target
    )
    with stopping_before_commit():
        merge_invoice_feed(initial_df, feed_df.where("change_id > 200"), target)
    merge_invoice_feed(initial_df, feed_df.where("change_id > 200"), target)
    store = merge_invoice_feed(initial_df, feed_df.where("change_id < 180"), target)
    assert_matches_sql(store[INVOICES], awkward_dir, INVOICE_FEED_MERGE_SQL)
    replayed_store = merge_invoice_feed(initial_df, feed_df, target)
    assert_matches_sql(replayed_store[INVOICES], awkward_dir, INVOICE_FEED_MERGE_SQL)


def test_fact_table_matches_rebuild_as_window_moves_in_either_direction(
    awkward_model, awkward_dir, tmp_path
):
    tables = awkward_model.tables
    target = str(tmp_path)
    anchors = []
    for run_date in (
        date(2026, 6, 30),
        date(2026, 8, 1),
        date(2026, 9, 10),
        date(2026, 12, 31),
    ):
        if run_date.month == 9:
            with stopping_before_commit():
                refresh_sales(tables, target, run_date)
        store = refresh_sales(tables, target, run_date)
        rebuilt_model = BusinessModel(
            {"movnfs": store[INVOICES], "cadcli": tables["cadcli"]}
        )
        assert_same_rows(
            store[FACT_TABLE].collect(), rebuilt_model.fact_sales.collect()
        )
        assert store[REFRESH_STAMP_TABLE].first().loaded_at.date() == run_date
        anchors.append(datetime.fromisoformat(store.progress["anchor"]))

    assert anchors[1] < anchors[0] == ANCHOR_TIME < anchors[2]
    assert_matches_sql(store[INVOICES], awkward_dir, INVOICE_FEED_MERGE_SQL)
    for rerun_date in (date(2026, 12, 31), date(2026, 8, 1)):
        assert refresh_sales(tables, target, rerun_date).version == store.version


def test_refresh_ingests_late_arriving_feed_file(awkward_model, awkward_dir, tmp_path):
    tables = dict(awkward_model.tables)
    target = str(tmp_path)
    run_date = date(2026, 12, 31)
    on_time_df = tables["movnfs_feed"].where("change_id % 3 > 0")
    refresh_sales(tables | {"movnfs_feed": on_time_df}, target, run_date)
    store = refresh_sales(tables, target, date(2027, 1, 31))
    assert_matches_sql(store[INVOICES], awkward_dir, INVOICE_FEED_MERGE_SQL)
    rebuilt_model = BusinessModel(
        {"movnfs": store[INVOICES], "cadcli": tables["cadcli"]}
    )
    assert_same_rows(store[FACT_TABLE].collect(), rebuilt_model.fact_sales.collect())


def test_fact_table_reflects_customer_inserts_deletes_and_updates(
    awkward_model, tmp_path
):
    tables = dict(awkward_model.tables)
    customers_df = awkward_model.tables["cadcli"]
    refresh_sales(
        tables | {"cadcli": customers_df.where("cod_cli < 150")},
        str(tmp_path),
        date(2026, 8, 1),
    )

    corrected_tax_id = expr("if(cod_cli < 130, 'NEW', cgc_cpf)")
    updated_customers_df = customers_df.where("cod_cli > 110").withColumn(
        "cgc_cpf", corrected_tax_id
    )
    store = refresh_sales(
        tables | {"cadcli": updated_customers_df}, str(tmp_path), date(2026, 8, 20)
    )
    rebuilt_model = BusinessModel(
        {"movnfs": store[INVOICES], "cadcli": updated_customers_df}
    )
    assert_same_rows(store[FACT_TABLE].collect(), rebuilt_model.fact_sales.collect())


def test_new_rules_apply_to_unchanged_invoices(awkward_model, tmp_path):
    tables = awkward_model.tables
    rules = Rules(channel_layout="EDI", window_months=36)
    refresh_sales(tables, str(tmp_path), date(2026, 8, 1))
    store = refresh_sales(tables, str(tmp_path), date(2026, 8, 2), rules)
    rebuilt_model = BusinessModel(
        {"movnfs": store[INVOICES], "cadcli": tables["cadcli"]}, rules
    )
    assert_same_rows(store[FACT_TABLE].collect(), rebuilt_model.fact_sales.collect())


def build_daily_feed(spark, data_dir, changes, invoices=TABLES["movnfs"]):
    """Build the worked example's tables with one (invoice number, issue time) change per day from 1 July."""
    feed_rows = [
        (
            day,
            *[datetime(2026, 7, day)] * 2,
            invoice_number,
            issued_at,
            1,
            1,
            "EDI",
            5.0,
            100,
            "V",
            None,
        )
        for day, (invoice_number, issued_at) in enumerate(changes, start=1)
    ]
    rows_by_table = {
        "movnfs": invoices,
        "cadcli": TABLES["cadcli"],
        "movnfs_feed": feed_rows,
    }
    tables = ParquetTables(spark, write_tables(data_dir, rows_by_table))
    return {name: tables[name] for name in rows_by_table}


def test_refresh_avoids_redundant_feed_and_invoice_scans(spark, tmp_path, monkeypatch):
    changes = [
        (12, parse_timestamp("2026-07-01 09:00")),
        (13, parse_timestamp("2026-07-02 09:00")),
    ]
    tables = build_daily_feed(spark, tmp_path, changes)
    original_read = Store._read
    feed_rows_read, invoice_rows_read = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    tables["movnfs_feed"] = with_row_counter(tables["movnfs_feed"], feed_rows_read)

    def read_with_counter(store, schema, parts):
        df = original_read(store, schema, parts)
        return (
            with_row_counter(df, invoice_rows_read)
            if df.columns[-1] == "merge_result"
            else df
        )

    monkeypatch.setattr(Store, "_read", read_with_counter)
    for day, invoice_scans in ((1, 3), (2, 2)):
        feed_rows_read.value = invoice_rows_read.value = 0
        refresh_sales(tables, str(tmp_path / "store"), date(2026, 7, day))
        assert feed_rows_read.value == 2 * len(changes)
        assert invoice_rows_read.value == invoice_scans * len(TABLES["movnfs"])


@pytest.mark.parametrize("number", [1, None], ids=["repeated number", "no number"])
def test_anchor_updates_when_invoice_date_changes_or_becomes_null(
    spark, tmp_path, number
):
    issue_times = [
        parse_timestamp("2026-07-05 09:00"),
        parse_timestamp("2026-07-09 09:00"),
        parse_timestamp("2026-07-02 09:00"),
        None,
    ]
    tables = build_daily_feed(
        spark,
        tmp_path,
        [(number, issued_at) for issued_at in issue_times],
        TABLES["movnfs"] * 2,
    )
    fallback_anchor = parse_timestamp(
        "2026-06-10 10:00" if number else "2026-06-30 18:00"
    )
    # No changes arrive on the fifth day.
    for day, anchor in enumerate(
        [*issue_times[:3], fallback_anchor, fallback_anchor], start=1
    ):
        store = refresh_sales(tables, str(tmp_path / "store"), date(2026, 7, day))
        assert store.progress["anchor"] == anchor.isoformat()
        assert store[FACT_TABLE].where("invoice_id = 6").isEmpty() == (day <= 3)


def test_refresh_handles_empty_initial_invoices_and_all_dates_becoming_null(
    spark, tmp_path
):
    issue_times = [None, parse_timestamp("2026-07-02 09:00"), None]
    tables = build_daily_feed(
        spark, tmp_path, [(1, issued_at) for issued_at in issue_times], invoices=[]
    )
    for day, anchor in enumerate(issue_times, start=1):
        store = refresh_sales(tables, str(tmp_path / "store"), date(2026, 7, day))
        assert store.progress["anchor"] == (anchor and anchor.isoformat())
        assert store[FACT_TABLE].count() == (1 if anchor else 0)


def test_merging_exports_incrementally_builds_full_history(
    awkward_model, awkward_dir, tmp_path
):
    history_df = awkward_model.tables["portal_history"]
    target = str(tmp_path)
    for export_date in EXPORT_DATES:
        export_df = history_df.where(col("exported_on") == export_date)
        if export_date == EXPORT_DATES[2]:
            with stopping_before_commit():
                merge_exports(export_df, target)
        store = merge_exports(export_df, target)
        assert merge_exports(export_df, target).version == store.version
    assert_matches_sql(
        read_integration_periods(store), awkward_dir, INTEGRATION_HISTORY_MERGE_SQL
    )

    with pytest.raises(ValueError, match="older than the last merged"):
        merge_exports(
            history_df.withColumn("exported_on", lit(date(2025, 1, 1))), target
        )
