"""Tests of the business rules against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from channelwise import Branch, BusinessModel, Rules
from channelwise.audits import modelled, movements, registers
from channelwise.model.opportunities import filter_eligible_users
from channelwise.model.sales import Sales
from channelwise.model.star import Slicer, slice_fact
from channelwise.plans.star_refresh import refresh_star
from channelwise.reports import commercial, funnel, periods
from channelwise.reports.measures import compute_sales_kpis
from tests.support import write_table, write_tables
from tests.worked_example import TABLES


def values(df, column):
    return sorted(row[0] for row in df.select(column).collect())


def collect_by_key(df, key, *columns):
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in df.select(key, *columns).collect()
    }


@pytest.fixture(scope="module")
def star(spark, example, tmp_path_factory):
    return refresh_star(
        spark, example, str(tmp_path_factory.mktemp("star")), datetime(2026, 7, 1)
    )


def test_only_dated_uncancelled_sales_are_valid(example):
    assert values(example.valid_sales, "invoice_id") == [2, 3, 4, 5, 6, 7, 10]


def test_return_invoice_anchors_window_with_second_precision(example):
    assert example.as_of == datetime(2026, 6, 30, 18)
    assert values(example.fact_sales, "invoice_id") == [2, 3, 4, 5, 6]


def test_rolling_year_compares_dates_and_rounds_each_invoice(example):
    summary = periods.yearly_channel_summary(example.sales, example.anchor)
    assert collect_by_key(summary, *summary.columns) == {
        "Ano atual": (3, Decimal("340.01"), Decimal("100.01"), Decimal("29.41"), 1),
        "Ano anterior": (2, Decimal("100.00"), Decimal("100.00"), Decimal("100.00"), 2),
    }


def test_dim_customer_labels_missing_values_and_joins_city_on_code_and_state(example):
    assert collect_by_key(
        example.dim_customer, "customer_id", "customer_group", "city", "customer_status"
    ) == {
        1: ("Chain", "North", "Ativo"),
        2: ("Sem grupo", "South", "Ativo"),
        3: ("Chain", "Não informado", "Bloqueado"),
        4: ("Chain", "North", "Não informado"),
        5: ("Chain", "South", "Ativo"),
    }


def test_last_purchase_orders_by_timestamp_then_invoice_id(example):
    latest = collect_by_key(
        example.last_purchase,
        "customer_id",
        "last_invoice_id",
        "last_channel_invoice_id",
    )
    assert latest == {
        1: (3, 2),
        2: (7, None),
        3: (6, 6),
        4: (None, None),
        5: (None, None),
    }


def test_distinguishes_lapsed_customers_from_those_who_never_bought(example):
    statuses = collect_by_key(example.situations, "customer_id", "situation")
    assert statuses == {1: "active", 2: "lapsed", 3: "active", 4: "never", 5: "never"}


def test_audit_metrics(example):
    discard_audit = movements.audit_discarded_movements(
        movements.count_movements_by_type(example.movements)
    )
    assert discard_audit.first() == (11, 1, 2, 2, 7, Decimal("36.36"))
    assert movements.measure_last_purchase_filter_impact(example.activity).first() == (
        5,
        3,
        1,
        20,
        21,
        3,
    )
    assert modelled.audit_bridge_grain(example.customer_branch_bridge).first() == (
        6,
        5,
        1,
        1,
    )
    tax_id_audit = registers.audit_tax_ids(example.customers)
    assert values(tax_id_audit.where("verdict = 'valid'"), "customer_id") == [1, 2, 3]


def test_users_have_at_most_one_owner_and_blocked_status_takes_precedence(star):
    assert collect_by_key(
        star["fact_opportunities"],
        "portal_name",
        "customer_id",
        "seller_id",
        "priority",
    ) == {
        "Alfa": (1, 100, "monitoramento"),
        "Beta": (2, 101, "alta"),
        "Gama": (3, 100, "validação"),
        "Delta": (4, None, "alta"),
        "Eta": (5, None, "alta"),
        "NoKey": (None, None, "média"),
        "TooLong": (None, None, "média"),
    }


def test_each_funnel_stage_requires_previous_stage(star):
    users = star["fact_opportunities"]
    assert collect_by_key(funnel.adoption_funnel(users), "stage_no", "users") == {
        1: 7,
        2: 5,
        3: 3,
        4: 2,
    }
    assert values(filter_eligible_users(users), "customer_id") == [1, 2, 4, 5]


def test_portal_base_revenue_includes_only_sales_at_users_branch(star):
    revenue = commercial.portal_base_revenue(
        Sales.of_fact(star["fact_sales"]), star["fact_opportunities"]
    )
    assert collect_by_key(revenue, "level", "invoices", "revenue")["total"] == (
        3,
        Decimal("220.01"),
    )


def test_stored_fact_kpis_match_source_kpis(example, star):
    kpis = compute_sales_kpis(example.sales).first()
    assert compute_sales_kpis(Sales.of_fact(star["fact_sales"])).first() == kpis
    assert (kpis.buyers, kpis.average_ticket, kpis.revenue_per_channel_buyer) == (
        2,
        88.002,
        100.005,
    )


@pytest.mark.parametrize(
    ("slicer", "invoices", "users"),
    [
        (Slicer("dim_branch", "branch = 'Filial'"), [3], ["Beta", "NoKey"]),
        (Slicer("dim_customer", "state = 'GO'"), [], ["Beta", "Eta"]),
        (
            Slicer("fact_opportunities", "portal_state = 'GO'"),
            [2, 3, 4, 5, 6],
            ["Beta", "NoKey"],
        ),
        (
            Slicer("dim_calendar", "year = 2024"),
            [6],
            sorted(row[1] for row in TABLES["portal_export"]),
        ),
    ],
)
def test_slicer_filters_only_related_fact_tables(star, slicer, invoices, users):
    assert values(slice_fact(star, "fact_sales", [slicer]), "invoice_id") == invoices
    assert (
        values(slice_fact(star, "fact_opportunities", [slicer]), "portal_name") == users
    )


def test_reconciliation_detects_missing_and_duplicated_rows(example):
    model = BusinessModel(example.tables)
    model.fact_sales = example.fact_sales.where("invoice_id <> 6")
    model.fact_opportunities = example.fact_opportunities.union(
        example.fact_opportunities
    )
    failed_checks = collect_by_key(
        modelled.reconcile(model).where("NOT ok"), "check_name", "expected", "actual"
    )
    assert failed_checks == {"fact_sales": (5, 4), "fact_opportunities": (7, 14)}


def test_rules_override_channel_window_cycle_and_branches(example):
    rules = Rules(
        "EDI",
        "Direct",
        window_months=6,
        cycle_start_month=1,
        branches=(Branch(2, "West", "MG"),),
    )
    model = BusinessModel(example.tables, rules)
    assert collect_by_key(model.fact_sales, "invoice_id", "channel", "branch") == {
        2: ("Outros", "Sem estabelecimento vinculado"),
        3: ("Outros", "West"),
        4: ("Direct", "Sem estabelecimento vinculado"),
    }
    assert collect_by_key(model.owned_users, "portal_name", "seller_id")["Alfa"] == 101
    cycles = collect_by_key(
        model.dim_calendar, "calendar_date", "cycle_start_year", "cycle_month_no"
    )
    assert cycles[date(2026, 3, 1)] == (2026, 3)


@pytest.mark.parametrize(
    "settings",
    [
        {"window_months": 0},
        {"cycle_start_month": 13},
        {
            "branches": [
                {"id": 1, "name": "A", "state": "MG"},
                {"id": 2, "name": "B", "state": "MG"},
            ]
        },
        {"portal_headers": {"phone": "Telefone"}},
    ],
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        Rules.from_dict(settings)


def test_views_are_not_materialized_and_reflect_source_changes(spark, tmp_path):
    session = spark.newSession()
    write_tables(
        tmp_path, {name: rows for name, rows in TABLES.items() if name != "movnfs"}
    )
    write_table(tmp_path / "movnfs.parquet" / "old.parquet", "movnfs", TABLES["movnfs"])
    for _ in range(2):
        BusinessModel.read(session, str(tmp_path)).publish_views()
    assert values(session.table("fact_sales"), "invoice_id") == [2, 3, 4, 5, 6]

    new_invoice = (12, datetime(2026, 7, 5), 1, 1, "EDI", 1.0, 100, "V", None)
    write_table(tmp_path / "movnfs.parquet" / "new.parquet", "movnfs", [new_invoice])
    session.catalog.refreshTable("fact_sales")
    assert values(session.table("fact_sales"), "invoice_id") == [2, 3, 4, 5, 12]

    sources = BusinessModel.read(session, str(tmp_path)).tables
    BusinessModel(sources, as_of=datetime(2028, 1, 1)).publish_views()
    assert values(session.table("fact_sales"), "invoice_id") == [2, 3, 4, 12]
