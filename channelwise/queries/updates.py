"""Batch and streaming queries that incrementally update stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from channelwise.functions.dates import month_start
from channelwise.model.accounts import get_export_dates
from channelwise.model.business import BusinessModel
from channelwise.model.sales import Sales
from channelwise.operators.joins import union_by_name
from channelwise.plans.integration_history import (
    read_integration_periods,
    merge_exports,
)
from channelwise.plans.invoice_merge import (
    FACT_TABLE,
    merge_invoice_feed,
    refresh_sales,
)
from channelwise.plans.restatement import LEDGER_TABLE, restate_sales
from channelwise.plans.stored_invoices import INVOICES
from channelwise.queries.sql_terms import (
    CHANNEL_BUYERS,
    CHANNEL_INVOICES,
    CHANNEL_REVENUE,
    REVENUE,
    export_rows_sql,
    sales_sql,
    with_ctes,
)
from channelwise.reports.measures import compute_sales_kpis
from channelwise.sources.catalog import open_tables, load_session_rules
from channelwise.sources.scratch import new_scratch_path
from channelwise.sources.store import Store
from channelwise.sources.tables import stream_table
from channelwise.streaming import (
    activations,
    daily_revenue,
    feed_audit,
    last_purchases,
    portal_accounts,
)
from channelwise.streaming.action_plan import ACTION_PLAN_TABLE, start_action_plan

RUN_DATES = (date(2026, 7, 31), date(2026, 8, 31), date(2026, 9, 30))


def invoice_feed_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new, corrected and cancelled invoices into the stored invoice table and return it."""
    tables = open_tables(spark, data_dir)
    target = target or new_scratch_path(spark, "invoices")
    return merge_invoice_feed(tables["movnfs"], tables["movnfs_feed"], target)[INVOICES]


INVOICE_FEED_MERGE_SQL = with_ctes("""
    SELECT *, CASE WHEN change_id IS NULL THEN 'kept'
        WHEN num_nota IN (SELECT num_nota FROM movnfs) THEN 'updated' ELSE 'inserted' END AS merge_result
    FROM standing_invoices""")


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Incrementally refresh a new sales fact table for each run date and return monthly KPIs per run."""
    tables = open_tables(spark, data_dir)
    target = new_scratch_path(spark, "sales-refresh")
    rules = load_session_rules(spark)
    fact_snapshots = union_by_name(
        refresh_sales(tables, target, run_date, rules)[FACT_TABLE].withColumn(
            "run_date", lit(run_date)
        )
        for run_date in sorted(run_dates)
    )
    return compute_sales_kpis(
        Sales.of_fact(fact_snapshots).with_column("month", month_start("issue_date")),
        ["run_date", "month"],
        ["invoices", "revenue", "channel_revenue", "channel_buyers"],
    )


INCREMENTAL_REFRESH_SQL = with_ctes(
    f"""
    SELECT run_date, month, count(*) AS invoices, {REVENUE} AS revenue, {CHANNEL_REVENUE} AS channel_revenue,
        {CHANNEL_BUYERS} AS channel_buyers
    FROM ({sales_sql("anchored")}) SEMI JOIN cadcli ON cod_cli = customer_id
    WHERE dat_emissao >= run_anchor - INTERVAL 2 YEAR GROUP BY run_date, month""",
    rebuilt=f"""
        SELECT * FROM unnest({[str(day) for day in RUN_DATES]}::DATE[]) t(run_date)
        JOIN invoice_versions ON delivered_on IS NULL OR delivered_on <= run_date
        QUALIFY row_number() OVER (PARTITION BY run_date, num_nota ORDER BY change_id DESC NULLS LAST) = 1""",
    anchored="SELECT *, max(dat_emissao) OVER (PARTITION BY run_date) AS run_anchor FROM rebuilt",
)


def integration_history_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the stored history from earlier exports, merge the latest export and return all periods."""
    exports = open_tables(spark, data_dir)["portal_history"]
    target = target or new_scratch_path(spark, "integration-history")
    merge_exports(
        exports.where(col("exported_on").isin(get_export_dates(exports)[:-1])), target
    )
    return read_integration_periods(merge_exports(exports, target))


INTEGRATION_HISTORY_MERGE_SQL = with_ctes(
    """
    SELECT tax_id, min(exported_on) AS valid_from, arg_max_null(next_export, exported_on) AS valid_to,
        is_integrated, count(*)::INT AS exports
    FROM (SELECT *, sum(opens) OVER (PARTITION BY tax_id ORDER BY exported_on) AS period_no FROM marked)
    GROUP BY tax_id, is_integrated, period_no""",
    marked="""
        SELECT *, (NOT EXISTS (FROM listings p WHERE p.tax_id = l.tax_id AND p.exported_on = previous_export
                               AND p.is_integrated = l.is_integrated))::INT AS opens
        FROM listings l JOIN export_days USING (exported_on)""",
)


def stream_daily_channel_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the invoice feed and return daily revenue per branch, net of cancellations."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "daily-revenue")
    feed = stream_table(spark, data_dir, "movnfs_feed")
    daily_revenue.start_daily_revenue(feed, model, target).awaitTermination()
    return daily_revenue.read_daily_revenue(Store(spark, target))


STREAM_DAILY_CHANNEL_REVENUE_SQL = with_ctes(f"""
    SELECT issue_date, branch_id, count(*) AS invoices, {REVENUE} AS revenue,
        {CHANNEL_INVOICES} AS channel_invoices, {CHANNEL_REVENUE} AS channel_revenue
    FROM standing_sales SEMI JOIN cadcli ON cod_cli = customer_id GROUP BY ALL""")


def stream_last_purchase(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the invoice feed and return each customer's latest purchase."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "last-purchases")
    feed = stream_table(spark, data_dir, "movnfs_feed")
    last_purchases.start_last_purchases(feed, model, target).awaitTermination()
    return Store(spark, target)[last_purchases.LAST_PURCHASE].select(
        "customer_id",
        "last_date",
        "last_invoice_id",
        "last_channel_date",
        "last_channel_invoice_id",
    )


STREAM_LAST_PURCHASE_SQL = with_ctes("""
    SELECT cod_cli AS customer_id, max(issue_date) AS last_date,
        last(invoice_id ORDER BY dat_emissao, invoice_id) AS last_invoice_id,
        max(issue_date) FILTER (is_channel = 1) AS last_channel_date,
        last(invoice_id ORDER BY dat_emissao, invoice_id) FILTER (is_channel = 1) AS last_channel_invoice_id
    FROM cadcli LEFT JOIN standing_sales ON cod_cliente = cod_cli GROUP BY cod_cli""")


def stream_channel_activations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the invoice feed and return seller notifications for customers' first channel purchases."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "activations")
    feed = stream_table(spark, data_dir, "movnfs_feed")
    activations.start_activations(feed, model, target).awaitTermination()
    return Store(spark, target)[activations.NOTICES_TABLE]


STREAM_CHANNEL_ACTIVATIONS_SQL = with_ctes(f"""
    SELECT customer_id, change_id, invoice_id, issue_date, branch_id, amount, v.cod_vendedor AS seller_id
    FROM ({sales_sql("movnfs_feed")}) JOIN cadcli ON cod_cli = customer_id
    LEFT JOIN vinest v ON cod_client = customer_id AND v.cod_estabe = branch_id
    WHERE is_channel = 1 AND customer_id NOT IN (SELECT customer_id FROM valid_sales WHERE is_channel = 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id) = 1""")


def stream_feed_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the invoice feed and return daily metrics on duplicate, late and non-sale records."""
    feed = stream_table(spark, data_dir, "movnfs_feed")
    target = target or new_scratch_path(spark, "feed-audit")
    feed_audit.start_feed_audit(feed, target).awaitTermination()
    return Store(spark, target)[feed_audit.DAILY_METRICS_TABLE]


STREAM_FEED_AUDIT_SQL = """
    SELECT changed_at::DATE AS change_date, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
        count(DISTINCT change_id) FILTER (delivered_at > changed_at + INTERVAL 24 HOUR) AS late,
        count(DISTINCT change_id) FILTER (dat_emissao IS NULL) AS undated,
        count(DISTINCT change_id) FILTER (dat_cancelamento IS NOT NULL) AS cancelled,
        count(DISTINCT change_id) FILTER (tip_saida <> 'V') AS non_sale,
        count(DISTINCT change_id)
            FILTER (dat_emissao IS NOT NULL AND dat_cancelamento IS NULL AND tip_saida = 'V') AS valid,
        floor(max(epoch_us(delivered_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds
    FROM movnfs_feed GROUP BY change_date"""


def stream_portal_accounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the portal exports and return one current row per account, matched to its ERP customer."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "portal-accounts")
    exports = stream_table(spark, data_dir, "portal_history")
    portal_accounts.start_portal_accounts(
        exports, model.customers, target
    ).awaitTermination()
    return Store(spark, target)[portal_accounts.ACCOUNTS_TABLE]


STREAM_PORTAL_ACCOUNTS_SQL = with_ctes("""
    SELECT tax_id, (SELECT min(cod_cli) FROM cadcli WHERE cgc_cpf = tax_id) AS customer_id,
        min(exported_on) AS first_seen, max(exported_on) AS last_seen,
        arg_max(is_integrated, exported_on) AS is_integrated,
        min(exported_on) FILTER (is_integrated = 1) AS first_integrated
    FROM listings GROUP BY tax_id""")


def sales_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return revenue adjustments to already reported months from late entries, cancellations and corrections."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "restatement")
    return restate_sales(model, target)[LEDGER_TABLE]


_COUNTING = """
    SELECT invoice_id, month, customer_id, branch_id, seller_id, is_channel, amount
    FROM {} SEMI JOIN cadcli ON cod_cli = customer_id WHERE month <= (SELECT latest FROM anchor)"""

SALES_RESTATEMENT_SQL = with_ctes(
    """
    SELECT invoice_id, entry,
        CASE WHEN invoice_id NOT IN (SELECT num_nota FROM movnfs) THEN 'late_entry'
             WHEN count(*) OVER (PARTITION BY invoice_id) = 2 THEN 'corrected'
             WHEN entry = 'posting' THEN 'admitted' ELSE 'withdrawn' END AS cause,
        month, customer_id, branch_id, seller_id, is_channel, if(entry = 'posting', amount, -amount) AS amount
    FROM (SELECT *, 'posting' AS entry FROM (FROM restated EXCEPT FROM reported)
          UNION ALL SELECT *, 'reversal' FROM (FROM reported EXCEPT FROM restated))""",
    reported=_COUNTING.format("valid_sales"),
    restated=_COUNTING.format("standing_sales"),
)


def stream_action_plan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the invoice feed and portal exports and return the action plan for the latest export."""
    model = BusinessModel.read(spark, data_dir)
    target = target or new_scratch_path(spark, "live-plan")
    feed, exports = (
        stream_table(spark, data_dir, name)
        for name in ("movnfs_feed", "portal_history")
    )
    start_action_plan(feed, exports, model, target).awaitTermination()
    return Store(spark, target)[ACTION_PLAN_TABLE].select(
        *(
            "exported_on",
            "tax_id",
            "portal_name",
            "branch_id",
            "customer_id",
            "seller_id",
            "supervisor_id",
        ),
        *("last_channel_date", "funnel_state", "action", "priority"),
    )


STREAM_ACTION_PLAN_SQL = with_ctes(
    """
    SELECT exported_on, tax_id, nome AS portal_name, branch_id, customer_id, seller_id, supervisor_id,
        last_channel_date, funnel_state,
        ['avaliar cadastro', 'solicitar integração', 'ativar uso do canal', 'acompanhar cliente ativo',
         'validar cadastro e financeiro'][if(is_blocked, 5, reached)] AS action,
        ['média', 'alta', 'alta', 'monitoramento', 'validação'][if(is_blocked, 5, reached)] AS priority
    FROM portal_users""",
    valid_sales=sales_sql(
        """(
        FROM (FROM movnfs UNION ALL BY NAME FROM movnfs_feed)
        QUALIFY row_number() OVER (PARTITION BY num_nota ORDER BY change_id DESC NULLS LAST) = 1)"""
    ),
    export_rows=export_rows_sql(
        "(FROM portal_history QUALIFY exported_on = max(exported_on) OVER ())"
    ),
)
