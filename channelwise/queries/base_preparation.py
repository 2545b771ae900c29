"""Sampling, assignment, calibration and defect injection on ERP tables for planning, demos and tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelwise.model.business import BusinessModel
from channelwise.operators import sampling
from channelwise.operators.namesakes import disambiguate_names
from channelwise.preparation import ownership
from channelwise.preparation.defects import (
    STANDARD_DEFECTS,
    list_injected_defects,
    inject_defects,
)
from channelwise.preparation.revenue_targets import RevenueTargets, calibrate_revenue
from channelwise.queries.period_reports import CLOSING_DATE
from channelwise.queries.sql_terms import with_ctes
from channelwise.sources.catalog import open_tables
from channelwise.sources.scratch import new_scratch_path
from channelwise.sources.store import Store

# Standard dataset defaults: seed, fallback seller, revenue targets, cohort shares and customer group weights.
SEED = 42
HOUSE_SELLER = 1000
REVENUE_PLAN = RevenueTargets(
    106_000_000, growth=1.08, channel_share=0.095, previous_channel_share=0.065
)
COHORT_SHARES = {"ativo": 0.22, "ativacao": 0.18, "integracao": 0.35}
GROUP_WEIGHTS = {10: 0.11, 20: 0.08, 30: 0.20, 40: 0.47, 50: 0.14}


def invoice_attribution(
    spark: SparkSession, data_dir: str, default_seller: int = HOUSE_SELLER
) -> DataFrame:
    """Attribute each movement to its customer's first assigned branch and seller."""
    model = BusinessModel.read(spark, data_dir)
    return ownership.attribute_invoices(
        model.movements, model.customers, model.assignments, default_seller, model.rules
    )


INVOICE_ATTRIBUTION_SQL = f"""
    SELECT num_nota AS invoice_id, cod_cliente AS customer_id, coalesce(v.cod_estabe, home) AS branch_id,
        coalesce(v.cod_vendedor, {HOUSE_SELLER}) AS seller_id, (cod_client IS NULL)::INT AS is_default,
        (branch_id IS DISTINCT FROM m.cod_estabe OR seller_id <> m.cod_vendedor)::INT AS differs
    FROM movnfs m
    LEFT JOIN (SELECT cod_cli, CASE cod_estado WHEN 'MG' THEN 1 WHEN 'GO' THEN 2 END AS home FROM cadcli)
        ON cod_cli = cod_cliente
    LEFT JOIN vinest v ON cod_client = cod_cliente
    QUALIFY row_number()
        OVER (PARTITION BY num_nota ORDER BY if(v.cod_estabe = home, -1, v.cod_estabe)) = 1"""


def revenue_calibration(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Scale invoice amounts to the revenue target of each year and channel.

    All other invoices are scaled to match the previous year's average amount.
    """
    return calibrate_revenue(
        BusinessModel.read(spark, data_dir).movements, REVENUE_PLAN, as_of
    )


REVENUE_CALIBRATION_SQL = with_ctes(
    """
    SELECT invoice_id, period, is_channel,
        scaled_amount * if(period = 'rest', coalesce(
            nullif(avg(scaled_amount) FILTER (period = 'previous') OVER (), 0)
            / nullif(avg(scaled_amount) FILTER (period = 'rest') OVER (), 0), 1), 1) AS calibrated_amount
    FROM scaled""",
    classified="""
        SELECT num_nota AS invoice_id, m.vlr_totalnota AS raw_amount,
            coalesce(m.des_layoutpde = 'PORTAL', false)::INT AS is_channel,
            CASE WHEN issue_date >= '2025-07-01' THEN 'current'
                 WHEN issue_date >= '2024-07-01' THEN 'previous' ELSE 'rest' END AS period
        FROM movnfs m LEFT JOIN valid_sales USING (num_nota)""",
    scaled="""
        SELECT *, sum(raw_amount) OVER (PARTITION BY period, is_channel) AS total,
            CASE period WHEN 'current' THEN 106e6 * if(is_channel = 1, 0.095, 0.905)
                        WHEN 'previous' THEN 106e6 / 1.08 * if(is_channel = 1, 0.065, 0.935) END AS goal,
            if(goal IS NOT NULL AND total > 0, raw_amount * goal / total, raw_amount) AS scaled_amount
        FROM classified""",
)


def unique_seller_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate duplicate seller names so that reports grouped by name do not merge sellers."""
    sellers = BusinessModel.read(spark, data_dir).sellers.select(
        "seller_id", "seller_name"
    )
    return disambiguate_names(sellers, "seller_name", "seller_id")


UNIQUE_SELLER_NAMES_SQL = """
    SELECT cod_vendedor AS seller_id, nom_guerra AS seller_name,
        count(*) OVER (PARTITION BY nom_guerra) AS namesakes,
        if(namesakes = 1, nom_guerra, nom_guerra || ' ' || cod_vendedor) AS display_name
    FROM cadven"""


def _read_unblocked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return BusinessModel.read(spark, data_dir).customers.where("customer_blocked = 0")


def eligible_customer_sample(
    spark: SparkSession, data_dir: str, size: int = 285, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of exactly `size` unblocked customers."""
    customers = _read_unblocked_customers(spark, data_dir).select(
        "customer_id", "tax_id", "legal_name", "state"
    )
    return sampling.sample_exact_size(customers, "customer_id", size, seed)


def quota_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly split the unblocked customers into cohorts of exact sizes."""
    customers = _read_unblocked_customers(spark, data_dir).select("customer_id")
    return sampling.split_by_quota(customers, "customer_id", COHORT_SHARES, seed)


def weighted_group_assignment(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each customer to a group by weighted random sampling."""
    group_col = sampling.weighted_choice("customer_id", GROUP_WEIGHTS, seed).cast(
        "bigint"
    )
    return BusinessModel.read(spark, data_dir).customers.select(
        "customer_id", group_col.alias("drawn_group")
    )


def owner_assignment(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each customer a random unblocked seller from the same region."""
    model = BusinessModel.read(spark, data_dir)
    return ownership.assign_owners(
        model.customers, model.sellers, model.assignments, seed, model.rules
    )


def defect_injection(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write customers, assignments and invoices with injected defects, and return the affected records."""
    source_tables = open_tables(spark, data_dir)
    tables = {name: source_tables[name] for name in ("cadcli", "vinest", "movnfs")}
    store = Store(spark, target or new_scratch_path(spark, "damaged"))
    store.replace_all(inject_defects(tables, STANDARD_DEFECTS, seed))
    store.commit(seed=seed)
    return list_injected_defects(tables, STANDARD_DEFECTS, seed)
