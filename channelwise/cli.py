"""The command line: one subcommand per job, and ``query`` for every ready-made query."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from channelwise.learning import outlook
from channelwise.model.business import BusinessModel
from channelwise.plans.audit_report import write_audit_report
from channelwise.plans.dump_load import load_dump
from channelwise.plans.end_to_end import run_pipeline
from channelwise.plans.erp_reload import LoadRefused, reload_erp
from channelwise.plans.integration_history import merge_exports
from channelwise.plans.invoice_merge import refresh_sales
from channelwise.plans.plan_export import export_action_plan
from channelwise.plans.portal_exchange import load_portal_files
from channelwise.plans.report_pages import write_report_pages
from channelwise.plans.star_refresh import refresh_star
from channelwise.queries.listing import discover_queries
from channelwise.reports.worklists import PlanFilter
from channelwise.session import build_session
from channelwise.sources.catalog import RULES_CONF_KEY, open_tables, load_session_rules
from channelwise.sources.erp_dump import read_dump_lines
from channelwise.sources.portal_folder import read_folder
from channelwise.sources.store import Store
from channelwise.sources.tables import stream_table
from channelwise.streaming.action_plan import start_action_plan
from channelwise.streaming.activations import start_activations
from channelwise.streaming.daily_revenue import start_daily_revenue
from channelwise.streaming.feed_audit import start_feed_audit
from channelwise.streaming.last_purchases import start_last_purchases
from channelwise.streaming.portal_accounts import start_portal_accounts

_FOLDER_HELP = {
    "erp": "folder with the ERP's CSV files",
    "portal": "folder with the portal's workbooks and CSV files",
    "dump": "folder with unchecked CSV files, each named after its table",
    "data": "folder with the source tables: the target of a load, or <name>.parquet files",
    "star": "folder of a refreshed star",
    "scorecard": "folder of a trained model",
    "target": "folder to write to",
}
_SALES_STREAMS = {
    "daily-revenue": start_daily_revenue,
    "last-purchases": start_last_purchases,
    "activations": start_activations,
}
_PROPENSITY_TASKS = {"adoption": outlook.ADOPTION, "lapse": outlook.CHURN}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status: 1 if a load was refused."""
    args = _build_parser().parse_args(argv)
    if args.job is _list:
        _list()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelwise").setLevel(logging.INFO)
    spark = build_session(
        args.master, {RULES_CONF_KEY: args.rules} if args.rules else None
    )
    try:
        args.job(spark, args)
    except LoadRefused as refusal:
        print(f"load refused: {refusal}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load the files, build the star, audit it and export the action plan."""
    output = args.target.rstrip("/")
    rules = load_session_rules(spark)
    run_pipeline(
        spark, args.erp, args.portal, output, args.loaded_at, rules, args.resume
    )
    print(f"{output}/action_plan")


def _reload_erp(spark: SparkSession, args: Namespace) -> None:
    """Replace the seven ERP tables, if the files pass every check."""
    reload_erp(spark, args.erp, args.target)


def _load_dump(spark: SparkSession, args: Namespace) -> None:
    """Load the good lines of an unchecked dump and quarantine the rest."""
    load_dump(read_dump_lines(spark, args.dump), args.target)


def _load_portal(spark: SparkSession, args: Namespace) -> None:
    """Load the portal's exports and list the files that are none."""
    load_portal_files(
        read_folder(spark, args.portal), args.target, load_session_rules(spark)
    )


def _refresh_star(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored star model."""
    refresh_star(
        spark, BusinessModel.read(spark, args.data), args.target, args.loaded_at
    )


def _refresh_sales(spark: SparkSession, args: Namespace) -> None:
    """Update the stored invoices and sales fact with the changes delivered through a date."""
    refresh_sales(
        open_tables(spark, args.data),
        args.target,
        args.run_date,
        load_session_rules(spark),
    )


def _merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge new monthly portal exports into the stored integration history."""
    merge_exports(open_tables(spark, args.data)["portal_history"], args.target)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Store the audit report and show it."""
    report = write_audit_report(
        BusinessModel.read(spark, args.data), args.target, date.today()
    )
    _save_or_show(report.orderBy("block", "item", "metric"), args)


def _export_plan(spark: SparkSession, args: Namespace) -> None:
    """Export the action plan, or a part of it, and print its folder."""
    only = PlanFilter(
        **{column.name: getattr(args, column.name) for column in fields(PlanFilter)}
    )
    export_action_plan(
        Store(spark, args.star)["fact_opportunities"],
        args.target,
        only,
        args.per_seller,
    )
    print(args.target)


def _report_pages(spark: SparkSession, args: Namespace) -> None:
    """Write the tables behind the report pages."""
    write_report_pages(Store(spark, args.star), args.target, load_session_rules(spark))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from the files that land in the feed or the export history."""
    model = BusinessModel.read(spark, args.data)
    if args.table == "portal-accounts":
        exports = stream_table(spark, args.data, "portal_history")
        query = start_portal_accounts(exports, model.customers, args.target, args.every)
    elif args.table == "action-plan":
        feed, exports = (
            stream_table(spark, args.data, name)
            for name in ("movnfs_feed", "portal_history")
        )
        query = start_action_plan(feed, exports, model, args.target, args.every)
    elif args.table == "feed-audit":
        query = start_feed_audit(
            stream_table(spark, args.data, "movnfs_feed"), args.target, args.every
        )
    else:
        feed = stream_table(spark, args.data, "movnfs_feed")
        query = _SALES_STREAMS[args.table](feed, model, args.target, args.every)
    query.awaitTermination()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score today's customers with a stored model."""
    model = BusinessModel.read(spark, args.data)
    _save_or_show(
        _PROPENSITY_TASKS[args.outlook].score_present(
            model, Store(spark, args.scorecard)
        ),
        args,
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the five business views."""
    BusinessModel.read(spark, args.data).publish_views()
    _save_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query."""
    query = discover_queries()[args.name]
    if args.target and "target" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} stores nothing, so it takes no --target")
    _save_or_show(
        query(spark, args.data, **({"target": args.target} if args.target else {})),
        args,
    )


def _list() -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__}")


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="channelwise", description="Sales-channel adoption analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rules",
        help="JSON file with the business rules that differ from the defaults",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *folders: str, has_result: bool = False
    ) -> ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for folder in folders:
            options.add_argument(folder, help=_FOLDER_HELP[folder])
        if has_result:
            options.add_argument(
                "--save", help="write the whole result to this new Parquet folder"
            )
            options.add_argument(
                "--show", type=int, default=100, help="rows to print without --save"
            )
        return options

    run = command(_run, "erp", "portal", "target")
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped run finished",
    )
    for stamped in (run, command(_refresh_star, "data", "target")):
        stamped.add_argument(
            "--loaded-at", type=datetime.fromisoformat, default=datetime.now()
        )
    command(_reload_erp, "erp", "target")
    command(_load_dump, "dump", "target")
    command(_load_portal, "portal", "target")
    command(_merge_exports, "data", "target")
    command(_audit, "data", "target", has_result=True)
    command(_report_pages, "star", "target")

    refresh = command(_refresh_sales, "data", "target")
    refresh.add_argument("--run-date", type=date.fromisoformat, default=date.today())

    plan = command(_export_plan, "star", "target")
    plan.add_argument(
        "--per-seller", action="store_true", help="give each seller a subfolder"
    )
    for column in fields(PlanFilter):
        value_type = int if column.name.endswith("_id") else str
        plan.add_argument(
            f"--{column.name.replace('_', '-')}", nargs="+", type=value_type, default=()
        )

    stream = command(_stream, "data", "target")
    stream.add_argument(
        "table",
        choices=[*_SALES_STREAMS, "feed-audit", "portal-accounts", "action-plan"],
    )
    stream.add_argument(
        "--every", help='keep running with this trigger interval, such as "5 minutes"'
    )

    command(_score, "data", "scorecard", has_result=True).add_argument(
        "outlook", choices=_PROPENSITY_TASKS
    )
    command(_sql, "data", has_result=True).add_argument("statement")

    query = command(_query, "data", has_result=True)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--target", help="where a query that stores tables or a model keeps them"
    )
    command(_list)
    return parser
