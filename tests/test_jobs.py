"""End-to-end tests of the batch jobs, from source files to action plan, mostly run through the CLI."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from channelwise import BusinessModel
from channelwise.cli import main
from channelwise.model.sales import Sales
from channelwise.model.star import STAR_TABLES, Slicer, slice_fact
from channelwise.plans.audit_report import (
    compute_audit_metrics,
    compute_movement_totals,
)
from channelwise.plans.end_to_end import run_pipeline
from channelwise.plans.report_pages import build_page_index, write_report_pages
from channelwise.plans.star_refresh import REFRESH_STAMP_TABLE, refresh_star
from channelwise.reports import funnel
from channelwise.reports.measures import MEASURES, compute_sales_kpis
from channelwise.sources.catalog import RULES_CONF_KEY
from channelwise.sources.schemas import PORTAL_HEADERS
from channelwise.sources.store import Store
from tests.support import (
    assert_same_rows,
    with_row_counter,
    read_csv_files,
    stopping_before_commit,
    build_workbook_bytes,
    write_erp_files,
    write_tables,
)
from tests.worked_example import TABLES


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Output path of a worked-example run that is interrupted, restarted, interrupted again and resumed."""
    run_dir = tmp_path_factory.mktemp("run")
    (run_dir / "portal").mkdir()
    users = [list(PORTAL_HEADERS.values()), *TABLES["portal_export"]]
    (run_dir / "portal" / "users.xlsx").write_bytes(
        build_workbook_bytes({"Relatorio": users})
    )
    (run_dir / "portal" / "readme.txt").write_text("not an export")
    erp_dir = write_erp_files(run_dir / "erp", TABLES)
    command = [
        "run",
        erp_dir,
        str(run_dir / "portal"),
        str(run_dir / "out"),
        "--loaded-at",
        "2026-07-01 06:00",
    ]
    for stage in ("audit", "action_plan.editions"):
        with stopping_before_commit(stage):
            main(command)
    assert main([*command, "--resume"]) == 0
    return str(run_dir / "out")


def read_plan_files(plan_dir):
    """Return the (position, portal_name) rows of each action plan CSV, keyed by partition directory."""
    return {
        str(path.parent.relative_to(plan_dir)): [
            (int(row[header.index("position")]), row[header.index("portal_name")])
            for row in rows
        ]
        for path, (header, *rows) in read_csv_files(plan_dir).items()
    }


def test_action_plan_is_partitioned_by_team_and_sorted(spark, output):
    assert read_plan_files(f"{output}/action_plan") == {
        "team=900": [(1, "Gama"), (2, "Alfa")],
        "team=unsupervised": [(1, "Beta")],
        "team=unowned": [(1, "Delta"), (2, "Eta"), (3, "TooLong"), (4, "NoKey")],
    }


def test_action_plan_includes_all_opportunity_columns(spark, output):
    headers = [rows[0] for rows in read_csv_files(f"{output}/action_plan").values()]
    fact_columns = Store(spark, f"{output}/star")["fact_opportunities"].columns
    assert all(
        sorted(header) == sorted([*fact_columns, "position"]) for header in headers
    )


def test_filtered_export_overwrites_full_export(spark, output, tmp_path):
    command = ["export-plan", f"{output}/star", str(tmp_path)]
    main(command)
    main([*command, "--priority", "alta", "média", "--branch-id", "2", "--per-seller"])
    assert read_plan_files(tmp_path) == {
        "team=unsupervised/seller=101": [(1, "Beta")],
        "team=unowned/seller=none": [(1, "NoKey")],
    }


def test_resume_skips_completed_stages(spark, output):
    expected = {"star": 2, "audit": 1, "action_plan.editions": 1}
    assert {
        stage: Store(spark, f"{output}/{stage}").version for stage in expected
    } == expected


def test_star_schema_has_two_facts_four_dimensions_and_refresh_timestamp(spark, output):
    star = Store(spark, f"{output}/star")
    assert sorted(star) == sorted([*STAR_TABLES, REFRESH_STAMP_TABLE])
    assert [star[name].count() for name in STAR_TABLES] == [5, 7, 5, 2, 1096, 3]


def test_interrupted_refresh_leaves_timestamp_unchanged(spark, output):
    with stopping_before_commit():
        main(
            [
                "refresh-star",
                f"{output}/sources",
                f"{output}/star",
                "--loaded-at",
                "2026-08-01",
            ]
        )
    assert Store(spark, f"{output}/star")[REFRESH_STAMP_TABLE].collect() == [
        (datetime(2026, 7, 1, 6),)
    ]


def test_audit_records_measurement_date_and_anchor(spark, output):
    report = Store(spark, f"{output}/audit")["audit_report"].collect()
    assert {row.block for row in report} == set(range(1, 9))
    audit_dates = {(row.measured_on, row.anchor) for row in report}
    assert audit_dates == {(date(2026, 7, 1), datetime(2026, 6, 30, 18))}


def test_star_refresh_and_audit_share_invoice_scans(
    shuffling_spark, tmp_path, monkeypatch
):
    rows_read = shuffling_spark.sparkContext.accumulator(0)
    read_table = Store.__getitem__

    def read_with_counter(store, name):
        return (
            with_row_counter(read_table(store, name), rows_read)
            if name == "movnfs"
            else read_table(store, name)
        )

    monkeypatch.setattr(Store, "__getitem__", read_with_counter)
    erp_dir = write_erp_files(tmp_path / "erp", TABLES)
    portal_dir = tmp_path / "portal"
    portal_dir.mkdir()
    users = [list(PORTAL_HEADERS.values()), *TABLES["portal_export"]]
    (portal_dir / "users.xlsx").write_bytes(build_workbook_bytes({"Relatorio": users}))
    run_pipeline(
        shuffling_spark,
        erp_dir,
        str(portal_dir),
        str(tmp_path / "out"),
        datetime(2026, 7, 1),
    )
    expected_scans = (
        "load rules",
        "row count",
        "anchor and hot keys",
        "per type",
        "per customer",
        "sales fact",
    )
    assert rows_read.value == len(expected_scans) * len(TABLES["movnfs"])


def test_reusing_audit_totals_produces_same_opportunities(
    spark, awkward_model, awkward_dir
):
    model = BusinessModel.read(spark, awkward_dir)
    model.reuse_activity(compute_movement_totals(model).per_customer)
    assert not any("movnfs" in path for path in model.fact_opportunities.inputFiles())
    assert_same_rows(
        model.fact_opportunities.collect(), awkward_model.fact_opportunities.collect()
    )


def test_audit_counts_sales_once_for_duplicate_customer_ids_and_excludes_null_ids(
    shuffling_spark, tmp_path
):
    customers = [*TABLES["cadcli"] * 2, (None, *TABLES["cadcli"][0][1:])]
    invoices = [
        *TABLES["movnfs"],
        (12, datetime(2026, 6, 1), None, 1, None, 9.0, 100, "V", None),
    ]
    data_dir = write_tables(
        tmp_path, TABLES | {"cadcli": customers, "movnfs": invoices}
    )
    report = compute_audit_metrics(
        BusinessModel.read(shuffling_spark, data_dir)
    ).collect()
    metrics = {row[:3]: row.value for row in report}
    assert (metrics[1, "fact_sales", "rows"], metrics[7, "all", "no_layout"]) == (5, 1)
    assert sorted(row.value for row in report if row.metric == "revenue") == [
        100,
        Decimal("340.01"),
    ]
    assert sorted(row.value for row in report if row.metric == "channel_buyers") == [
        1,
        2,
    ]
    assert metrics[3, "all", "customers"] == 6
    assert [
        metrics[4, "all", status] for status in ("active", "lapsed", "never_bought")
    ] == [4, 2, 5]


def test_query_and_sql_commands_run_on_loaded_sources(spark, output, tmp_path, capsys):
    main(
        [
            "query",
            f"{output}/sources",
            "adoption_funnel",
            "--save",
            str(tmp_path / "funnel"),
        ]
    )
    stages = sorted(spark.read.parquet(str(tmp_path / "funnel")).collect())
    assert [stage.users for stage in stages] == [7, 5, 3, 2]
    main(
        [
            "sql",
            f"{output}/sources",
            "SELECT sum(amount) FROM fact_sales WHERE is_channel = 1",
        ]
    )
    assert "200.01" in capsys.readouterr().out


def test_rules_file_applies_to_builtin_queries(spark, output, tmp_path):
    rules_path = tmp_path / "rules.json"
    save_path = str(tmp_path / "summary")
    rules_path.write_text(json.dumps({"channel_layout": "EDI", "window_months": 6}))
    try:
        main(
            [
                "--rules",
                str(rules_path),
                "query",
                f"{output}/sources",
                "yearly_channel_summary",
                "--save",
                save_path,
            ]
        )
    finally:
        spark.conf.unset(RULES_CONF_KEY)
    assert [row.channel_revenue for row in spark.read.parquet(save_path).collect()] == [
        Decimal("40.00")
    ]


def test_rejected_load_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    erp_dir = write_erp_files(
        tmp_path / "erp", TABLES | {"cadsup": TABLES["cadsup"] * 2}
    )
    assert main(["reload-erp", erp_dir, str(tmp_path / "tables")]) == 1
    assert "cadsup.cod_supervisor: 2 rows break primary_key" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "options", "table"),
    [
        ("refresh-sales", ["--run-date", "2026-07-31"], "fact_sales"),
        ("merge-exports", [], "open_periods"),
        ("stream", ["activations"], "activation_notices"),
        ("stream", ["portal-accounts"], "portal_accounts"),
    ],
)
def test_update_commands_populate_target_table(
    spark, awkward_dir, tmp_path, command, options, table
):
    assert main([command, awkward_dir, str(tmp_path), *options]) == 0
    assert not Store(spark, str(tmp_path))[table].isEmpty()


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)


def test_page_tables_include_names_tickets_and_cycles_and_group_sellers_by_id(
    spark, output, tmp_path
):
    pages = write_report_pages(Store(spark, f"{output}/star"), str(tmp_path))
    totals_filter = "branch = 'Total' AND customer_group = 'Total'"

    sellers = pages["commercial_sellers"].where(
        f"{totals_filter} AND cycle = 'Total' AND supervisor <> 'Total'"
    )
    assert sorted(
        sellers.select(
            "seller_id", "seller_name", "supervisor_name", "revenue"
        ).collect()
    ) == [
        (100, "Alex", "Sam", Decimal("240.01")),
        (101, "Alex", "Sem supervisor", Decimal("200.00")),
    ]
    customers = pages["commercial_customers"].where(
        "branch = 'Matriz' AND cycle = '2025/26'"
    )
    tickets = customers.select("legal_name", "average_ticket", "channel_ticket")
    assert tickets.collect() == [("Alfa", 70.005, 100.01)]
    cycles = pages["evolution_cycles"].where(
        f"{totals_filter} AND supervisor_name = 'Sam'"
    )
    changes = dict(cycles.select("cycle_label", "revenue_change_pct").collect())
    assert changes == {
        "2023/24": None,
        "2024/25": 300,
        "2025/26": pytest.approx(75.0125),
    }


def test_page_tables_match_measures_from_sliced_star_schema(
    spark, awkward_model, tmp_path
):
    star = refresh_star(
        spark, awkward_model, str(tmp_path / "star"), datetime(2026, 7, 1)
    )
    pages = write_report_pages(star, str(tmp_path / "pages"))

    revenue = star["fact_sales"].groupBy().sum("amount").first()[0]
    user_count = star["fact_opportunities"].count()
    index = build_page_index(pages).collect()
    assert {row.page for row in index} == {
        "overview",
        "funnel",
        "commercial",
        "evolution",
        "plan",
    }
    assert {(row.revenue, row.users) for row in index} == {
        (revenue, None),
        (None, user_count),
    }

    page_filter = (
        "branch = 'Matriz' AND supervisor = '900' AND customer_group = 'Total'"
    )
    slicers = [
        Slicer("dim_branch", "branch = 'Matriz'"),
        Slicer("dim_seller", "supervisor_id = 900"),
        Slicer("dim_calendar", "cycle_label = '2024/25'"),
    ]
    sales_kpis = compute_sales_kpis(
        Sales.of_fact(slice_fact(star, "fact_sales", slicers))
    ).first()
    funnel_counts = funnel.count_opportunities_by(
        slice_fact(star, "fact_opportunities", slicers)
    ).first()
    assert sales_kpis.invoices and funnel_counts.users
    cycle_sales = pages["overview_sales"].where("cycle = '2024/25'")
    assert cycle_sales.where(page_filter).select(*MEASURES).collect() == [sales_kpis]
    assert pages["overview_funnel"].where(page_filter).select(
        *funnel.WORKLOAD_COUNTS
    ).collect() == [funnel_counts]
    june = (
        pages["evolution_months"]
        .where(f"{page_filter} AND month = '2025-06-01'")
        .first()
    )
    assert (june.cycle_revenue, june.cycle_channel_revenue) == (
        sales_kpis.revenue,
        sales_kpis.channel_revenue,
    )
