"""Business terms in DuckDB SQL, for the statements that the queries are checked against."""

import re


def tax_id_sql(text: str) -> str:
    """SQL for the clean form of a typed tax id."""
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    padded = f"lpad({digits}, 14, '0')"
    return f"CASE WHEN length({digits}) >= 14 THEN {digits} WHEN {digits} <> '' THEN {padded} END"


def branch_sql(code: str, other: str = "Sem estabelecimento vinculado") -> str:
    """SQL for the name of a branch code."""
    return f"CASE {code} WHEN 1 THEN 'Matriz' WHEN 2 THEN 'Filial' ELSE '{other}' END"


def money_sql(value: str, condition: str = "true") -> str:
    """SQL for a sum of money that is 0 when empty."""
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::DECIMAL(18,2)"


def share_sql(part: str, whole: str) -> str:
    """SQL for a share that is 0 when empty."""
    return f"coalesce(({part})::DOUBLE / nullif({whole}, 0)::DOUBLE, 0)"


def sales_sql(invoices: str) -> str:
    """SQL for the valid sales among some invoices, with business names beside the ERP's."""
    return f"""
        SELECT *, num_nota AS invoice_id, dat_emissao::DATE AS issue_date, cod_cliente AS customer_id,
            cod_estabe AS branch_id, {branch_sql("cod_estabe")} AS branch, cod_vendedor AS seller_id,
            coalesce(des_layoutpde = 'PORTAL', false)::INT AS is_channel,
            if(des_layoutpde = 'PORTAL', 'Portal', 'Outros') AS channel,
            vlr_totalnota::VARCHAR::DECIMAL(18,2) AS amount,
            date_trunc('month', dat_emissao)::DATE AS month,
            (year(dat_emissao) - (month(dat_emissao) < 7)::INT)::INT AS cycle_start_year
        FROM {invoices} WHERE dat_emissao IS NOT NULL AND tip_saida = 'V' AND dat_cancelamento IS NULL"""


def export_rows_sql(export: str) -> str:
    """SQL for the rows of an export with their clean tax id, customer and branch."""
    return f"""
        SELECT *, (SELECT min(cod_cli) FROM cadcli WHERE cgc_cpf = tax_id) AS customer_id,
            coalesce(integracao = 'Sim', false)::INT AS is_integrated,
            CASE uf WHEN 'MG' THEN 1 WHEN 'GO' THEN 2 END AS branch_id
        FROM (SELECT *, {tax_id_sql("cnpj")} AS tax_id FROM {export})"""


REVENUE = money_sql("amount")
CHANNEL_REVENUE = money_sql("amount", "is_channel = 1")
CHANNEL_SHARE = share_sql(CHANNEL_REVENUE, REVENUE)
CHANNEL_INVOICES = "count(*) FILTER (is_channel = 1)"
BUYERS = "count(DISTINCT customer_id)"
CHANNEL_BUYERS = "count(DISTINCT customer_id) FILTER (is_channel = 1)"

_STATUS_SQL = "CASE bloqueado WHEN 1 THEN 'Bloqueado' WHEN 0 THEN 'Ativo' ELSE 'Não informado' END"
_INVOICE_COLUMNS = """num_nota, dat_emissao, cod_cliente, cod_estabe, des_layoutpde, vlr_totalnota, cod_vendedor,
    tip_saida, dat_cancelamento"""

# Each term may use those above it.
_SHARED_CTES = {
    "anchor": """
        SELECT max(dat_emissao) AS latest, max(dat_emissao) - INTERVAL 2 YEAR AS window_start,
            (max(dat_emissao)::DATE - INTERVAL 1 YEAR)::DATE AS year_ago, min(dat_emissao) AS earliest
        FROM movnfs""",
    "valid_sales": sales_sql("movnfs"),
    "sales_history": """
        SELECT s.*, cgc_cpf AS tax_id, raz_social AS legal_name
        FROM valid_sales s JOIN cadcli ON cod_cli = customer_id""",
    "sales": "SELECT * FROM sales_history WHERE dat_emissao >= (SELECT window_start FROM anchor)",
    "customer_details": f"""
        SELECT cod_cli AS customer_id, cgc_cpf AS tax_id, raz_social AS legal_name,
            nom_fantasia AS trade_name, coalesce(des_grpcli, 'Sem grupo') AS customer_group,
            coalesce(des_cidade, 'Não informado') AS city, cod_estado AS state,
            bloqueado AS customer_blocked, {_STATUS_SQL} AS customer_status, dat_cadastro::DATE AS registered_on
        FROM cadcli LEFT JOIN cadgrp USING (cod_grpcli) LEFT JOIN cadcid USING (cod_cidade, cod_estado)""",
    "seller_details": f"""
        SELECT cod_vendedor AS seller_id, nom_guerra AS seller_name, bloqueado AS seller_blocked,
            {_STATUS_SQL} AS seller_status, cod_supervisor AS supervisor_id,
            coalesce(nom_completo, 'Sem supervisor') AS supervisor_name
        FROM cadven LEFT JOIN cadsup USING (cod_supervisor)""",
    "bridge": f"""
        SELECT cod_cli AS customer_id, cgc_cpf AS tax_id, cod_estabe AS branch_id,
            {branch_sql("cod_estabe")} AS branch, cod_vendedor AS seller_id
        FROM cadcli LEFT JOIN vinest ON cod_client = cod_cli""",
    "purchases": """
        SELECT cod_cli AS customer_id, max(issue_date) AS last_date,
            max(issue_date) FILTER (is_channel = 1) AS last_channel_date,
            CASE WHEN max(dat_emissao) >= (SELECT window_start FROM anchor) THEN 'active'
                 WHEN count(invoice_id) > 0 THEN 'lapsed' ELSE 'never' END AS situation
        FROM cadcli LEFT JOIN valid_sales ON cod_cliente = cod_cli GROUP BY cod_cli""",
    "export_rows": export_rows_sql("portal_export"),
    "portal_users": """
        SELECT u.*, c.* EXCLUDE (customer_id, tax_id), v.cod_vendedor AS seller_id, s.* EXCLUDE (seller_id),
            last_date, last_channel_date,
            CASE WHEN u.customer_id IS NULL THEN 1 WHEN is_integrated = 0 THEN 2
                 WHEN last_channel_date IS NULL THEN 3 ELSE 4 END AS reached,
            ['Sem cadastro interno', 'Não integrado', 'Integrado sem compra', 'Integrado com compra'][reached]
                AS funnel_state,
            coalesce(customer_blocked = 1, false) AS is_blocked, NOT is_blocked AND reached < 4 AS is_open
        FROM export_rows u
        LEFT JOIN customer_details c ON c.customer_id = u.customer_id
        LEFT JOIN purchases p ON p.customer_id = u.customer_id
        LEFT JOIN vinest v ON cod_client = u.customer_id AND cod_estabe = u.branch_id
        LEFT JOIN seller_details s ON s.seller_id = v.cod_vendedor""",
    "selections": "SELECT * FROM (VALUES ('Matriz', 1), ('Filial', 2), ('Total', NULL)) t(selection, chosen)",
    "history_rows": f"""
        SELECT exported_on, {tax_id_sql("cnpj")} AS tax_id,
            coalesce(integracao = 'Sim', false)::INT AS is_integrated
        FROM portal_history""",
    "export_days": """
        SELECT exported_on, lag(exported_on) OVER (ORDER BY exported_on) AS previous_export,
            lead(exported_on) OVER (ORDER BY exported_on) AS next_export
        FROM (SELECT DISTINCT exported_on FROM portal_history)""",
    "listings": """
        SELECT exported_on, tax_id, max(is_integrated) AS is_integrated
        FROM history_rows WHERE tax_id IS NOT NULL GROUP BY ALL""",
    "invoice_versions": f"""
        SELECT {_INVOICE_COLUMNS}, NULL::BIGINT AS change_id, NULL::DATE AS delivered_on FROM movnfs
        UNION ALL SELECT {_INVOICE_COLUMNS}, change_id, delivered_at::DATE FROM movnfs_feed""",
    "standing_invoices": """
        SELECT * EXCLUDE (delivered_on) FROM invoice_versions
        QUALIFY row_number() OVER (PARTITION BY num_nota ORDER BY change_id DESC NULLS LAST) = 1""",
    "standing_sales": sales_sql("standing_invoices"),
}


def with_ctes(select: str, **own_terms: str) -> str:
    """A complete statement: ``select``, preceded by its own terms and the shared ones that it needs."""
    needed: list[str] = []
    for name, definition in reversed({**_SHARED_CTES, **own_terms}.items()):
        if re.search(rf"\b{name}\b", " ".join([select, *needed])):
            needed.insert(0, f"{name} AS ({definition})")
    return "WITH " + ",\n".join(needed) + f"\n{select}" if needed else select
