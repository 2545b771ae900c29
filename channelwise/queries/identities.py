"""Entity resolution: matching portal users to customers, and customers to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelwise.learning.linkage import link_customers
from channelwise.matching import by_name, by_tax_id, companies
from channelwise.model.business import BusinessModel
from channelwise.model.dimensions import with_city
from channelwise.queries.sql_terms import sales_sql, with_ctes
from channelwise.sources.scratch import new_scratch_path


def portal_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal row's normalized tax ID and match result, flagging failed or ambiguous matches."""
    model = BusinessModel.read(spark, data_dir)
    return by_tax_id.diagnose_tax_id_matches(model.users, model.customers)


PORTAL_CUSTOMER_MATCH_SQL = with_ctes("""
    SELECT *, CASE WHEN tax_id IS NULL THEN 'no_key' WHEN length(tax_id) > 14 THEN 'too_long'
        WHEN erp_matches = 0 THEN 'unknown' WHEN erp_matches = 1 THEN 'matched' ELSE 'ambiguous'
        END AS match_result
    FROM (SELECT cnpj, tax_id, customer_id,
              (SELECT count(*) FROM cadcli WHERE cgc_cpf = tax_id) AS erp_matches,
              count(tax_id) OVER (PARTITION BY tax_id) AS portal_rows
          FROM export_rows)""")


def region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag registered users whose portal and ERP states differ, and those left unassigned as a result."""
    model = BusinessModel.read(spark, data_dir)
    return by_tax_id.find_region_mismatches(
        model.users, model.customers, model.assignments, model.rules
    )


REGION_MISMATCH_SQL = with_ctes("""
    SELECT customer_id, uf AS portal_state, state AS erp_state, seller_id, cod_vendedor AS erp_seller_id,
        (uf IS DISTINCT FROM state)::INT AS is_mismatch,
        (seller_id IS NULL AND cod_vendedor IS NOT NULL)::INT AS lost_owner
    FROM portal_users LEFT JOIN vinest
        ON cod_client = customer_id AND cod_estabe = CASE state WHEN 'MG' THEN 1 WHEN 'GO' THEN 2 END
    WHERE customer_id IS NOT NULL""")


def name_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched portal users to customers by name, so sellers do not treat them as new leads."""
    model = BusinessModel.read(spark, data_dir)
    return by_name.find_name_match_candidates(model.users, model.customers)


NAME_MATCH_CANDIDATES_SQL = with_ctes(
    """
    SELECT cnpj, nome, uf, cod_cli AS customer_id, raz_social AS legal_name,
        levenshtein(typed, registered)::INT AS distance
    FROM strangers JOIN known ON cod_estado = uf AND abs(length(typed) - length(registered)) <= 2
    WHERE typed <> '' AND registered <> '' AND distance <= 2""",
    strangers="""
        SELECT DISTINCT cnpj, nome, uf,
            upper(regexp_replace(strip_accents(nome), '[^A-Za-z0-9]', '', 'g')) AS typed
        FROM export_rows WHERE customer_id IS NULL""",
    known="""
        SELECT *, upper(regexp_replace(strip_accents(raz_social), '[^A-Za-z0-9]', '', 'g')) AS registered
        FROM cadcli""",
)


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by company to find those whose affiliated stores already use the channel."""
    model = BusinessModel.read(spark, data_dir)
    return companies.cluster_customers_by_company(model.customers, model.adoption)


COMPANY_CLUSTERS_SQL = f"""
    WITH RECURSIVE traits AS (
        SELECT cod_cli, [cgc_cpf[1:8]] AS trait FROM cadcli
        WHERE regexp_full_match(cgc_cpf, '[0-9]{{14}}') AND cgc_cpf <> '00000000000000'
        UNION ALL SELECT cod_cli, [cod_cidade::VARCHAR, cod_estado, upper(trim(raz_social, ' '))] FROM cadcli
        WHERE cod_cidade IS NOT NULL AND cod_estado IS NOT NULL),
    links AS MATERIALIZED (SELECT x.cod_cli AS a, y.cod_cli AS b FROM traits x JOIN traits y USING (trait)),
    reach(origin, customer_id) AS (
        SELECT cod_cli, cod_cli FROM cadcli ANTI JOIN links ON a = cod_cli AND b < a
        UNION SELECT origin, b FROM reach JOIN links ON a = customer_id),
    adopters AS (SELECT DISTINCT customer_id AS adopter FROM ({sales_sql("movnfs")}) WHERE is_channel = 1)
    SELECT customer_id, company_id, count(*) OVER company AS company_size,
        count(adopter) OVER company AS channel_members
    FROM (SELECT customer_id, min(origin) AS company_id FROM reach GROUP BY customer_id)
    LEFT JOIN adopters ON adopter = customer_id WINDOW company AS (PARTITION BY company_id)"""


def learned_customer_linkage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Link portal users with invalid tax IDs to customers using a record linkage model.

    The model compares name, location and partial tax ID.
    """
    model = BusinessModel.read(spark, data_dir)
    customers = with_city(model.customers, model.tables["cadcid"])
    return link_customers(
        model.users, customers, target or new_scratch_path(spark, "linkage")
    )
