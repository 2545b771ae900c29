"""Test reports on the worked example dataset against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from channelwise.audits.registers import profile_columns
from channelwise.plans.restatement import RESTATED_TABLE
from channelwise.plans.type_repair import write_downcast_tables
from channelwise.queries import funnel_reports, period_reports, updates
from channelwise.reports.worklists import action_plan, plan_workload
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table
from tests.support import assert_same_rows, write_tables
from tests.worked_example import TABLES, parse_timestamp

APRIL, MAY = date(2026, 4, 30), date(2026, 5, 31)
ALFA, BETA, GAMA, DELTA, ETA = (row[:5] for row in TABLES["portal_export"][:5])
UNREGISTERED = "Sem cadastro interno"
WAITING = "Não integrado"
IDLE = "Integrado sem compra"
BUYING = "Integrado com compra"

# From April to May: Alfa keeps buying, Delta integrates, Beta is still pending, Gama leaves and Eta joins.
HISTORY = [
    *(
        (APRIL, *user, flag)
        for user, flag in [(ALFA, "Sim"), (BETA, "Não"), (DELTA, "Não"), (GAMA, "Sim")]
    ),
    *(
        (MAY, *user, flag)
        for user, flag in [(ALFA, "Sim"), (BETA, "Não"), (DELTA, "Sim"), (ETA, "Não")]
    ),
]


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("history"), TABLES | {"portal_history": HISTORY}
    )


def test_cycle_variation_compares_with_previous_cycle(spark, example_dir):
    # 2023/24 contains invoice 6, 2024/25 invoice 5, and 2025/26 invoices 2, 3 and 4.
    total_df = period_reports.cycle_variation(spark, example_dir).where(
        "branch = 'Total'"
    )
    change_columns = ["revenue_change_pct", "channel_change_pct", "buyers_change"]
    result_df = total_df.select("cycle_start_year", "revenue", *change_columns)
    expected = [
        (2023, Decimal("20.00"), None, None, None),
        (2024, Decimal("80.00"), 300.0, 300.0, 0),
        (2025, Decimal("340.01"), 325.0125, 25.0125, 0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_monthly_revenue_is_compared_year_over_year(spark, example_dir):
    june_df = period_reports.same_month_prior_cycle(spark, example_dir).where(
        "month = '2026-06-01'"
    )
    expected = [
        (100, Decimal("140.01"), Decimal("80.00"), 75.0125),
        (101, Decimal("200.00"), None, None),
        (None, Decimal("340.01"), Decimal("80.00"), 325.0125),
    ]
    result_df = june_df.select(
        "seller_id", "revenue", "prior_revenue", "revenue_change_pct"
    )
    assert_same_rows(result_df.collect(), expected)


def test_rolling_window_excludes_purchases_after_twelve_months(spark, example_dir):
    rows = period_reports.rolling_channel_buyers(spark, example_dir).collect()
    metrics = {str(row.day): row[1:5] for row in rows}
    assert metrics["2024-06-30"] == metrics["2025-06-29"] == (2, 1, 90, 20)
    assert metrics["2025-06-30"] == (1, 1, 80, 80)
    assert (
        metrics[max(metrics)]
        == metrics["2026-06-10"]
        == (1, 1, Decimal("420.01"), Decimal("180.01"))
    )


def test_adoption_cohorts_include_inactive_months(spark, example_dir):
    rows = period_reports.adoption_cohorts(spark, example_dir).collect()
    expected = [
        (date(2024, 6, 1), 0, 1, 1, Decimal("20.00"), Decimal("20.00"), 1.0),
        (date(2025, 6, 1), 0, 1, 1, Decimal("80.00"), Decimal("80.00"), 1.0),
        (date(2025, 6, 1), 12, 1, 1, Decimal("340.01"), Decimal("100.01"), 1.0),
    ]
    assert len(rows) == 25 + 13
    assert_same_rows([row for row in rows if row.revenue or row.retention], expected)


def test_share_forecast_extrapolates_linear_trend_capped_at_one(spark, tmp_path):
    invoices = [
        (
            10 * month + len(layout),
            datetime(2026, month, 10),
            1,
            1,
            layout,
            amount,
            100,
            "V",
            None,
        )
        for month in range(1, 7)
        for layout, amount in (("PORTAL", 10.0 * month), ("EDI", 100 - 10.0 * month))
    ]
    data_dir = write_tables(tmp_path, TABLES | {"movnfs": invoices})
    forecast_df = period_reports.channel_share_forecast(spark, data_dir)
    shares = enumerate([0.7, 0.8, 0.9, 1.0, 1.0, 1.0], start=7)
    expected = [
        (seller, date(2026, month, 1), 6, share)
        for month, share in shares
        for seller in (100, None)
    ]
    assert_same_rows(forecast_df.collect(), expected)


def test_counts_funnel_transitions_between_exports(spark, history_dir):
    transitions = [
        (BUYING, BUYING),
        (WAITING, WAITING),
        (WAITING, IDLE),
        (BUYING, "Ausente"),
        ("Ausente", WAITING),
    ]
    result_df = funnel_reports.funnel_transitions(spark, history_dir)
    assert_same_rows(
        result_df.collect(), [(MAY, *transition, 1) for transition in transitions]
    )


def test_projects_funnel_two_months_ahead(spark, history_dir):
    # Each month one account joins, half of the pending accounts integrate, and half of the buyers churn.
    counts = {
        UNREGISTERED: [0.0] * 3,
        WAITING: [2.0] * 3,
        IDLE: [1.0, 2.0, 3.0],
        BUYING: [1.0, 0.5, 0.25],
    }
    expected = [
        (month, state, count)
        for state in counts
        for month, count in enumerate(counts[state])
    ]
    assert_same_rows(
        funnel_reports.funnel_projection(spark, history_dir, months=2).collect(),
        expected,
    )


def test_action_plan_progress_tracks_previously_open_accounts(spark, history_dir):
    # Beta has integrated since May. Of the two unassigned accounts, Delta has disconnected and Eta is still pending.
    expected = [(101, 1, 0, 1, 0, 0, 0, 0.0), (None, 2, 0, 0, 1, 1, 0, 0.0)]
    assert_same_rows(
        funnel_reports.action_plan_progress(spark, history_dir).collect(), expected
    )


def test_blocked_seller_opportunity_falls_back_to_last_active_seller(spark, tmp_path):
    overrides = {
        "cadven": [TABLES["cadven"][0], (101, "Alex", 1, None)],
        "movnfs": [
            *TABLES["movnfs"],
            (12, parse_timestamp("2023-03-01 10:00"), 2, 2, "EDI", 5.0, 100, "V", None),
        ],
    }
    stranded_df = funnel_reports.stranded_opportunities(
        spark, write_tables(tmp_path, TABLES | overrides)
    )
    expected = [
        (2, 2, 101, "blocked_seller", 100, date(2023, 3, 1)),
        (4, 1, None, "unassigned", None, None),
        (5, 1, None, "unassigned", None, None),
    ]
    assert_same_rows(stranded_df.collect(), expected)


def test_activation_wait_curve_accounts_for_right_censoring(spark, tmp_path):
    # Alfa buys after 30 days. As of 30 June 2026, Delta is censored at 30 days and Beta at 61 days.
    history = [(date(2025, 4, 30), *ETA, "Sim"), (date(2025, 5, 31), *ALFA, "Sim")]
    history += [(APRIL, *BETA, "Sim"), (MAY, *DELTA, "Sim"), (MAY, *GAMA, "Sim")]
    data_dir = write_tables(tmp_path, TABLES | {"portal_history": history})
    curve_df = funnel_reports.activation_wait_curve(spark, data_dir)
    assert_same_rows(curve_df.collect(), [(30, 3, 1, 1, 1 / 3), (61, 1, 0, 1, 1 / 3)])


def test_layout_switching_pairs_consecutive_sales(spark, example_dir):
    # Alfa's sales in chronological order are invoices 5, 4, 2 and 3.
    expected = [
        (2025, "PORTAL", "EDI", 1, 1, Decimal("40.00"), 345.0, 0.5),
        (2025, "EDI", "PORTAL", 1, 1, Decimal("100.01"), 0.0, 1.0),
        (2025, "PORTAL", "Sem layout cadastrado", 1, 1, Decimal("200.00"), 0.0, 0.5),
    ]
    assert_same_rows(
        period_reports.order_layout_switching(spark, example_dir).collect(), expected
    )


def test_restatement_records_cause_of_each_change_to_reported_month(spark, tmp_path):
    invoices = {row[0]: row for row in TABLES["movnfs"]}
    versions = [
        (*invoices[4][:5], 45.0, *invoices[4][6:]),
        (*invoices[5][:8], parse_timestamp("2026-07-02 08:00")),
        (*invoices[8][:8], None),
        (20, *invoices[3][1:]),
        (21, parse_timestamp("2026-07-01 08:00"), *invoices[3][2:]),
        (*invoices[2][:8], parse_timestamp("2026-07-02 08:00")),
        invoices[2],
    ]
    feed = [
        (change_id, parse_timestamp("2026-07-03"), parse_timestamp("2026-07-03"), *row)
        for change_id, row in enumerate(versions)
    ]
    data_dir = write_tables(tmp_path / "data", TABLES | {"movnfs_feed": feed})
    target_dir = str(tmp_path / "out")
    ledger_df = updates.sales_restatement(spark, data_dir, target_dir).select(
        "invoice_id", "entry", "cause", "amount"
    )
    assert sorted(ledger_df.collect()) == [
        (4, "posting", "corrected", 45),
        (4, "reversal", "corrected", -40),
        (5, "reversal", "withdrawn", -80),
        (8, "posting", "admitted", 90),
        (20, "posting", "late_entry", 200),
    ]
    june_row = (
        Store(spark, target_dir)[RESTATED_TABLE]
        .where("month = '2026-06-01' AND seller_id = 101")
        .first()
    )
    assert (june_row.reported_revenue, june_row.restated_revenue) == (200, 400)


def test_summarizes_action_plan_workload(example):
    expected = [
        (900, "acompanhar cliente ativo", "monitoramento", 1, 1, 1),
        (900, "validar cadastro e financeiro", "validação", 1, 1, 1),
        (None, "ativar uso do canal", "alta", 1, 1, 1),
        (None, "solicitar integração", "alta", 2, 2, 0),
        (None, "avaliar cadastro", "média", 2, 0, 0),
    ]
    assert_same_rows(
        plan_workload(action_plan(example.fact_opportunities)).collect(), expected
    )


def test_profiles_every_column(spark, example):
    groups_df = create_small_table(
        spark, [(1, ""), (2, "é😀"), (3, "é😀")], "cod_grpcli bigint, des_grpcli string"
    )
    rows = profile_columns(example.with_tables(cadgrp=groups_df).tables).collect()
    profile = {row[:2]: row[2:] for row in rows}
    assert len(profile) == 32
    assert profile["cadcli", "nom_fantasia"] == (5, 1, 4, 16)
    assert profile["movnfs", "dat_emissao"] == (11, 1, 9, None)
    assert profile["cadgrp", "des_grpcli"] == (3, 1, 1, 4)


def test_whole_number_float_columns_are_downcast_to_integers(spark, tmp_path):
    sellers_df = create_small_table(
        spark, [(9000.0, 1.5), (None, 2.0)], "supervisor double, share double"
    )
    report_df = write_downcast_tables(spark, {"sellers": sellers_df}, str(tmp_path))
    expected = [
        ("sellers", "supervisor", 1, 0, "bigint"),
        ("sellers", "share", 2, 1, "double"),
    ]
    assert report_df.collect() == expected
    assert_same_rows(
        Store(spark, str(tmp_path))["sellers"].collect(), [(9000, 1.5), (None, 2.0)]
    )
