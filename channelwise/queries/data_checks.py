"""Data quality audits of the source tables and the model built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelwise.audits import modelled, movements, registers
from channelwise.model.business import BusinessModel
from channelwise.plans.audit_report import write_audit_report
from channelwise.queries.period_reports import YEARLY_CHANNEL_SUMMARY_SQL
from channelwise.queries.sql_terms import CHANNEL_REVENUE, REVENUE, share_sql, with_ctes
from channelwise.sources.catalog import open_tables
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.scratch import new_scratch_path

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS item, count(*) AS rows FROM {t}" for t in ERP_TABLES
)
_MOVEMENT_TYPES = (
    "SELECT tip_saida AS item, count(*) AS rows FROM movnfs GROUP BY tip_saida"
)
_LAST_MOVEMENTS = """
    SELECT cod_cliente AS customer_id, max(dat_emissao) AS moved_at
    FROM movnfs WHERE dat_emissao IS NOT NULL GROUP BY cod_cliente"""


def discard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw movements excluded from valid sales, by reason."""
    type_counts = movements.count_movements_by_type(
        BusinessModel.read(spark, data_dir).movements
    )
    return movements.audit_discarded_movements(type_counts)


DISCARD_AUDIT_SQL = with_ctes(f"""
    SELECT *, (100 * {share_sql("total - valid", "total")})::DECIMAL(18,10)::DECIMAL(5,2) AS discarded_pct
    FROM (SELECT count(*) AS total, count(*) - count(dat_emissao) AS undated,
              count(dat_cancelamento) AS cancelled, count(*) FILTER (tip_saida <> 'V') AS non_sale,
              (SELECT count(*) FROM valid_sales) AS valid
          FROM movnfs)""")


def last_purchase_filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much returns and cancelled invoices would distort customers' last-purchase dates."""
    return movements.measure_last_purchase_filter_impact(
        BusinessModel.read(spark, data_dir).activity
    )


LAST_PURCHASE_FILTER_IMPACT_SQL = with_ctes(
    """
    SELECT count(*) AS customers, count(*) FILTER (sold_at IS NULL OR gap > 0) AS differing,
        count(*) - count(sold_at) AS without_valid_sale,
        trunc(avg(gap) FILTER (gap > 0))::BIGINT AS mean_gap_days, max(gap) FILTER (gap > 0) AS max_gap_days,
        count(*) FILTER (sold_at IS NULL OR moved_at > sold_at) AS differing_by_time
    FROM (SELECT *, moved_at::DATE - sold_at::DATE AS gap
          FROM last_movements LEFT JOIN last_sales USING (customer_id))""",
    last_movements=_LAST_MOVEMENTS,
    last_sales="SELECT customer_id, max(dat_emissao) AS sold_at FROM valid_sales GROUP BY customer_id",
)


def misrouted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who would be routed to the wrong queue if returns and cancellations were purchases."""
    return movements.find_misrouted_customers(
        BusinessModel.read(spark, data_dir).situations
    )


MISROUTED_CUSTOMERS_SQL = with_ctes(
    """
    SELECT * FROM (
        SELECT customer_id, situation,
            if(moved_at >= (SELECT window_start FROM anchor), 'active', 'lapsed') AS unfiltered_situation,
            last_date AS last_sale_date, moved_at::DATE AS last_movement_date
        FROM purchases JOIN last_movements USING (customer_id))
    WHERE situation <> unfiltered_situation""",
    last_movements=_LAST_MOVEMENTS,
)


def purchase_situation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who never purchased, have lapsed, are active, or have ever used the channel."""
    return movements.count_purchase_statuses(
        BusinessModel.read(spark, data_dir).situations
    )


PURCHASE_SITUATION_COUNTS_SQL = with_ctes("""
    SELECT count(*) AS customers, count(*) FILTER (situation = 'never') AS never_bought,
        count(*) FILTER (situation = 'lapsed') AS lapsed, count(*) FILTER (situation = 'active') AS active,
        count(last_channel_date) AS ever_channel
    FROM purchases""")


def status_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all customers and those with at least one purchase, by customer status."""
    return movements.audit_purchases_by_status(
        BusinessModel.read(spark, data_dir).situations
    )


STATUS_PURCHASE_AUDIT_SQL = with_ctes(
    """
    SELECT customer_status, count(*) AS customers, count(last_date) AS ever_bought
    FROM customer_details JOIN purchases USING (customer_id) GROUP BY customer_status"""
)


def bridge_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer-branch bridge table's row count with its distinct customer count."""
    return modelled.audit_bridge_grain(
        BusinessModel.read(spark, data_dir).customer_branch_bridge
    )


BRIDGE_GRAIN_AUDIT_SQL = with_ctes("""
    SELECT count(*) AS bridge_rows, count(DISTINCT customer_id) AS customers,
        bridge_rows - customers AS excess, count(*) - count(branch_id) AS unassigned
    FROM bridge""")


def labelled_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete records that the model retains with a placeholder label."""
    model = BusinessModel.read(spark, data_dir)
    return modelled.audit_placeholder_labels(
        model.dim_customer, model.dim_seller, model.sales
    )


LABELLED_GAP_AUDIT_SQL = with_ctes("""
    SELECT count(*) FILTER (customer_group = 'Sem grupo') AS no_group,
        count(*) FILTER (city = 'Não informado') AS unknown_city,
        count(*) FILTER (customer_status = 'Não informado') AS unknown_status,
        count(*) FILTER (customer_blocked = 1) AS blocked,
        (SELECT count(*) FROM seller_details WHERE supervisor_name = 'Sem supervisor') AS no_supervisor,
        (SELECT count(*) FROM sales WHERE des_layoutpde IS NULL OR des_layoutpde = 'Sem layout cadastrado')
            AS no_layout
    FROM customer_details""")


def audit_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    measured_on: date | None = None,
) -> DataFrame:
    """Run the eight audit blocks with the same anchor date, write a dated report, and return its metrics."""
    model = BusinessModel.read(spark, data_dir)
    report = write_audit_report(
        model, target or new_scratch_path(spark, "audit"), measured_on or date.today()
    )
    return report.select("block", "item", "metric", "value")


_AUDIT_BLOCKS = [
    (1, with_ctes(f"{_ROW_COUNTS} UNION ALL SELECT 'fact_sales', count(*) FROM sales")),
    (2, f"SELECT 'all' AS item, * FROM ({DISCARD_AUDIT_SQL})"),
    (2, _MOVEMENT_TYPES),
    (3, f"SELECT 'all' AS item, * FROM ({LAST_PURCHASE_FILTER_IMPACT_SQL})"),
    (4, f"SELECT 'all' AS item, * FROM ({PURCHASE_SITUATION_COUNTS_SQL})"),
    (5, f"SELECT * RENAME (period AS item) FROM ({YEARLY_CHANNEL_SUMMARY_SQL})"),
    (6, f"SELECT 'all' AS item, * FROM ({BRIDGE_GRAIN_AUDIT_SQL})"),
    (7, f"SELECT 'all' AS item, * FROM ({LABELLED_GAP_AUDIT_SQL})"),
    (
        8,
        f"SELECT * RENAME (customer_status AS item) FROM ({STATUS_PURCHASE_AUDIT_SQL})",
    ),
]

AUDIT_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT {block_number} AS block, item, metric, value
    FROM (SELECT item, COLUMNS(* EXCLUDE (item))::DECIMAL(18,2) FROM ({block_sql}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))"""
    for block_number, block_sql in _AUDIT_BLOCKS
)


def model_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the model with its sources and control totals to detect dropped or duplicated rows."""
    return modelled.reconcile(BusinessModel.read(spark, data_dir))


MODEL_RECONCILIATION_SQL = with_ctes(f"""
    SELECT check_name, e::DECIMAL(18,2) AS expected, a::DECIMAL(18,2) AS actual, e = a AS ok FROM (VALUES
        ('dim_customer', (SELECT count(*) FROM cadcli), (SELECT count(*) FROM customer_details)),
        ('last_purchase', (SELECT count(*) FROM cadcli), (SELECT count(*) FROM purchases)),
        ('dim_seller', (SELECT count(*) FROM cadven), (SELECT count(*) FROM seller_details)),
        ('fact_opportunities', (SELECT count(*) FROM portal_export), (SELECT count(*) FROM portal_users)),
        ('customer_branch_bridge', (SELECT count(*) FROM cadcli),
            (SELECT count(DISTINCT customer_id) FROM bridge)),
        ('fact_sales', (SELECT count(*) FROM sales), (SELECT count(*) FROM sales)),
        ('revenue_by_seller', (SELECT {REVENUE} FROM sales),
            (SELECT {REVENUE} FROM sales SEMI JOIN seller_details USING (seller_id))),
        ('portal_base_channel_revenue', (SELECT {CHANNEL_REVENUE} FROM sales),
            (SELECT {CHANNEL_REVENUE} FROM sales SEMI JOIN export_rows USING (customer_id, branch_id)))
    ) t(check_name, e, a)""")


def load_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks: row counts, tax ID lengths, invalid movements and missing master data."""
    return registers.load_check_report(open_tables(spark, data_dir))


LOAD_CHECK_REPORT_SQL = f"""
    SELECT 'rows' AS check_name, item, rows AS value FROM ({_ROW_COUNTS})
    UNION ALL SELECT 'tax_id_length', length(rtrim(cgc_cpf, ' '))::VARCHAR, count(*) FROM cadcli GROUP BY ALL
    UNION ALL SELECT 'movements', item, value
        FROM ({DISCARD_AUDIT_SQL}) UNPIVOT (value FOR item IN (total, undated, cancelled, non_sale, valid))
    UNION ALL SELECT 'movement_type', * FROM ({_MOVEMENT_TYPES})
    UNION ALL SELECT 'gaps', 'no_group', count(*) FROM cadcli WHERE cod_grpcli IS NULL
    UNION ALL SELECT 'gaps', 'no_status', count(*) FROM cadcli WHERE bloqueado IS NULL
    UNION ALL SELECT 'gaps', 'orphan_city', count(*)
        FROM cadcli ANTI JOIN cadcid USING (cod_cidade, cod_estado)
    UNION ALL SELECT 'gaps', 'no_assignment', count(*) FROM cadcli ANTI JOIN vinest ON cod_client = cod_cli
    UNION ALL SELECT 'gaps', 'no_supervisor', count(*) FROM cadven WHERE cod_supervisor IS NULL"""


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that violate referential integrity, since the ERP has no foreign key constraints."""
    return registers.find_all_orphans(open_tables(spark, data_dir))


ORPHAN_RECORDS_SQL = """
    SELECT 'customer_city' AS relation, cod_cli AS record_id, cod_cidade AS missing_code
        FROM cadcli ANTI JOIN cadcid USING (cod_cidade, cod_estado)
    UNION ALL SELECT 'customer_group', cod_cli, cod_grpcli
        FROM cadcli ANTI JOIN cadgrp USING (cod_grpcli)
    UNION ALL SELECT 'customer_assignment', cod_cli, cod_cli
        FROM cadcli ANTI JOIN vinest ON cod_client = cod_cli
    UNION ALL SELECT 'seller_supervisor', cod_vendedor, cod_supervisor
        FROM cadven ANTI JOIN cadsup USING (cod_supervisor)
    UNION ALL SELECT 'invoice_customer', num_nota, cod_cliente
        FROM movnfs ANTI JOIN cadcli ON cod_cli = cod_cliente
    UNION ALL SELECT 'invoice_seller', num_nota, cod_vendedor
        FROM movnfs ANTI JOIN cadven USING (cod_vendedor)"""


def tax_id_check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each customer's tax ID, flagging malformed values and incorrect check digits."""
    return registers.audit_tax_ids(BusinessModel.read(spark, data_dir).customers)


def _check_digit_sql(digits: str, weights: list[int]) -> str:
    weighted_sum = " + ".join(
        f"{digits}[{pos}]::INT * {weight}" for pos, weight in enumerate(weights, 1)
    )
    return f"if(({weighted_sum}) % 11 < 2, 0, 11 - ({weighted_sum}) % 11)::VARCHAR"


TAX_ID_CHECK_AUDIT_SQL = with_ctes(
    f"""
    SELECT cod_cli AS customer_id, cgc_cpf AS tax_id,
        head[13] || {_check_digit_sql("head", [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])} AS expected_digits,
        CASE WHEN d IS NULL THEN 'malformed' WHEN d[13:14] = expected_digits THEN 'valid' ELSE 'wrong_digits'
        END AS verdict,
        d[1:2] || '.' || d[3:5] || '.' || d[6:8] || '/' || d[9:12] || '-' || d[13:14] AS masked_tax_id
    FROM first_checked""",
    first_checked=f"""
        SELECT *, d[1:12] || {_check_digit_sql("d", [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])} AS head
        FROM (SELECT *, if(regexp_full_match(cgc_cpf, '[0-9]{{14}}'), cgc_cpf, NULL) AS d FROM cadcli)""",
)
