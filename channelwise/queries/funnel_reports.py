"""Current and historical adoption funnel reports, and the seller worklists derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelwise.model.accounts import (
    deduplicate_account_listings,
    get_export_dates,
    assign_funnel_states,
)
from channelwise.model.business import BusinessModel
from channelwise.plans.plan_export import export_action_plan
from channelwise.queries.sql_terms import REVENUE, share_sql, tax_id_sql, with_ctes
from channelwise.queries.star_tables import FACT_OPPORTUNITIES_SQL
from channelwise.reports import adoption, follow_up, funnel, funnel_history, worklists
from channelwise.sources.scratch import new_scratch_path

_WORKLOAD = """count(*) AS users, count(*) FILTER (is_open) AS open_users,
    count(*) FILTER (reached = 1) AS unregistered, count(*) FILTER (reached = 2) AS not_integrated,
    count(*) FILTER (reached = 3) AS integrated_idle, count(*) FILTER (reached = 4) AS integrated_buying"""


def adoption_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the portal users who reach each funnel stage, from membership to first channel purchase."""
    return funnel.adoption_funnel(BusinessModel.read(spark, data_dir).placed_users)


ADOPTION_FUNNEL_SQL = with_ctes(
    f"""
    SELECT *, {share_sql("users", "max(users) OVER ()")} AS share_of_users,
        if(stage_no > 1, {share_sql("users", "lag(users) OVER (ORDER BY stage_no)")}, NULL)
            AS share_of_previous
    FROM stages""",
    stages="""
        SELECT *, (SELECT count(*) FROM portal_users WHERE reached >= stage_no) AS users
        FROM (VALUES (1, 'on_portal'), (2, 'registered'), (3, 'integrated'), (4, 'bought'))
            t(stage_no, stage)""",
)


def funnel_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count portal users per branch in the four mutually exclusive states, each needing its own action."""
    return funnel.funnel_state_counts(BusinessModel.read(spark, data_dir).placed_users)


FUNNEL_STATE_COUNTS_SQL = with_ctes("""
    SELECT branch_id, funnel_state, count(*) AS users, count(*) FILTER (is_blocked) AS blocked_users,
        count(*) / sum(count(*)) OVER (PARTITION BY branch_id) AS share_of_branch
    FROM portal_users GROUP BY branch_id, funnel_state""")


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach rates over all portal users and conversion rates over eligible users."""
    model = BusinessModel.read(spark, data_dir)
    return funnel.funnel_rates(model.placed_users, model.rules)


FUNNEL_RATES_SQL = with_ctes(f"""
    SELECT selection, count(reached) AS users, count(*) FILTER (unblocked >= 2) AS eligible,
        {share_sql("count(*) FILTER (reached >= 2)", "users")} AS registered_of_users,
        {share_sql("count(*) FILTER (reached >= 3)", "users")} AS integrated_of_users,
        {share_sql("count(*) FILTER (reached >= 4)", "users")} AS bought_of_users,
        {share_sql("count(*) FILTER (unblocked >= 3)", "eligible")} AS integrated_of_eligible,
        {share_sql("count(*) FILTER (unblocked >= 4)", "eligible")} AS bought_of_eligible
    FROM selections LEFT JOIN (SELECT *, if(is_blocked, 0, reached) AS unblocked FROM portal_users)
        ON chosen IS NULL OR chosen = branch_id
    GROUP BY selection""")


def opportunities_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up open opportunity counts by seller, by supervisor and in total."""
    model = BusinessModel.read(spark, data_dir)
    return funnel.opportunities_by_owner(model.owned_users, model.sellers)


OPPORTUNITIES_BY_OWNER_SQL = with_ctes(f"""
    SELECT CASE grouping(supervisor_id, seller_id) WHEN 0 THEN 'seller' WHEN 1 THEN 'supervisor' ELSE 'total'
        END AS level, supervisor_id, seller_id, {_WORKLOAD}
    FROM portal_users GROUP BY ROLLUP (supervisor_id, seller_id) HAVING count(*) > 0""")


def opportunities_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open opportunities by city, using the portal's city so that unregistered users are included."""
    return funnel.opportunities_by_city(
        BusinessModel.read(spark, data_dir).placed_users
    )


OPPORTUNITIES_BY_CITY_SQL = with_ctes(f"""
    SELECT uf AS portal_state, municipio AS portal_city, {_WORKLOAD},
        (rank() OVER (PARTITION BY uf ORDER BY open_users DESC))::INT AS city_rank
    FROM portal_users GROUP BY uf, municipio""")


def opportunity_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each seller's high-priority opportunities by the revenue that could move to the channel."""
    model = BusinessModel.read(spark, data_dir)
    return worklists.opportunity_sizing(
        model.owned_users, model.valid_sales, model.anchor
    )


OPPORTUNITY_SIZING_SQL = with_ctes(
    f"""
    SELECT customer_id, branch_id, t.seller_id, {REVENUE} AS off_channel_revenue,
        row_number() OVER (PARTITION BY t.seller_id ORDER BY off_channel_revenue DESC, customer_id, branch_id)
            AS position
    FROM targets t LEFT JOIN movable USING (customer_id, branch_id)
    GROUP BY customer_id, branch_id, t.seller_id""",
    targets="""
        SELECT DISTINCT customer_id, branch_id, seller_id FROM portal_users WHERE is_open AND reached > 1""",
    movable="SELECT * FROM valid_sales WHERE is_channel = 0 AND issue_date > (SELECT year_ago FROM anchor)",
)


def reactivation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each seller's lapsed customers for reactivation, highest lifetime revenue first."""
    model = BusinessModel.read(spark, data_dir)
    return worklists.reactivation_queue(
        model.valid_sales, model.customers, model.assignments, model.anchor, model.rules
    )


REACTIVATION_QUEUE_SQL = with_ctes(f"""
    SELECT customer_id, b.branch_id, b.seller_id, max(issue_date) AS last_date, count(*) AS invoices,
        {REVENUE} AS lifetime_revenue, max(is_channel) AS has_bought_channel,
        row_number() OVER (PARTITION BY b.seller_id ORDER BY lifetime_revenue DESC, customer_id, b.branch_id)
            AS position
    FROM bridge b JOIN purchases USING (customer_id) JOIN customer_details USING (customer_id)
    JOIN valid_sales USING (customer_id)
    WHERE situation = 'lapsed' AND customer_blocked IS DISTINCT FROM 1
    GROUP BY customer_id, b.branch_id, b.seller_id""")


def action_plan_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export a worklist of portal users for each supervisor and seller, and return the exported rows."""
    opportunities = BusinessModel.read(spark, data_dir).fact_opportunities
    return export_action_plan(
        opportunities, target or new_scratch_path(spark, "plan")
    ).select(
        "supervisor_id",
        "seller_id",
        "position",
        "tax_id",
        "portal_name",
        "customer_id",
        "action",
        "priority",
    )


ACTION_PLAN_EXPORT_SQL = f"""
    SELECT supervisor_id, seller_id,
        row_number() OVER (PARTITION BY seller_id
            ORDER BY list_position(['alta', 'média', 'validação', 'monitoramento'], priority),
                tax_id, action, nullif(o.portal_name, '')) AS position,
        tax_id, nullif(o.portal_name, '') AS portal_name, customer_id, action, priority
    FROM ({FACT_OPPORTUNITIES_SQL}) o"""


def _get_classified_listings(model: BusinessModel) -> DataFrame:
    return assign_funnel_states(
        deduplicate_account_listings(model.tables["portal_history"]),
        model.customers,
        model.adoption,
    )


def _point_in_time_state_sql(rows: str) -> str:
    return f"""
        SELECT *, CASE WHEN holder IS NULL THEN 'Sem cadastro interno'
            WHEN is_integrated = 0 THEN 'Não integrado'
            WHEN EXISTS (FROM valid_sales WHERE customer_id = holder AND is_channel = 1
                         AND issue_date <= exported_on) THEN 'Integrado com compra'
            ELSE 'Integrado sem compra' END AS state_then
        FROM (SELECT *, (SELECT min(cod_cli) FROM cadcli WHERE cgc_cpf = tax_id
                         AND dat_cadastro::DATE <= exported_on) AS holder FROM {rows})"""


def funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the integrated share and open opportunity count across monthly exports."""
    return funnel_history.funnel_trend(
        _get_classified_listings(BusinessModel.read(spark, data_dir))
    )


FUNNEL_TREND_SQL = with_ctes(
    """
    SELECT exported_on, count(*) AS users, count(holder) AS registered,
        count(holder) FILTER (is_integrated = 1) AS integrated,
        count(*) FILTER (state_then = 'Integrado com compra') AS bought,
        count(*) FILTER (state_then <> 'Integrado com compra' AND bloqueado IS DISTINCT FROM 1) AS open_users,
        integrated / users AS integrated_share,
        open_users - lag(open_users) OVER (ORDER BY exported_on) AS open_change
    FROM placed LEFT JOIN cadcli ON cod_cli = holder GROUP BY exported_on""",
    placed=_point_in_time_state_sql("history_rows"),
)


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account transitions between funnel states across consecutive monthly exports."""
    model = BusinessModel.read(spark, data_dir)
    export_dates = get_export_dates(model.tables["portal_history"])
    return funnel_history.funnel_transitions(
        _get_classified_listings(model), export_dates
    )


FUNNEL_TRANSITIONS_SQL = with_ctes(
    """
    SELECT exported_on, coalesce(a.state_then, 'Ausente') AS from_state,
        coalesce(b.state_then, 'Ausente') AS to_state, count(*) AS accounts
    FROM (SELECT next_export AS exported_on, tax_id, state_then FROM placed WHERE next_export IS NOT NULL) a
    FULL JOIN (FROM placed WHERE previous_export IS NOT NULL) b USING (exported_on, tax_id) GROUP BY ALL""",
    placed=_point_in_time_state_sql("listings JOIN export_days USING (exported_on)"),
)


def funnel_projection(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Project monthly account counts for the four funnel states using the observed transition rates."""
    model = BusinessModel.read(spark, data_dir)
    export_dates = get_export_dates(model.tables["portal_history"])
    transitions = funnel_history.funnel_transitions(
        _get_classified_listings(model), export_dates
    )
    return funnel_history.funnel_projection(transitions, export_dates, months)


FUNNEL_PROJECTION_SQL = f"""
    WITH RECURSIVE moves AS MATERIALIZED ({FUNNEL_TRANSITIONS_SQL}),
    states AS (
        SELECT name, (SELECT count(DISTINCT exported_on) - 1 FROM portal_history) AS steps,
            (SELECT coalesce(sum(accounts), 0) FROM moves WHERE from_state = 'Ausente' AND to_state = name)
                AS joined
        FROM unnest(['Sem cadastro interno', 'Não integrado', 'Integrado sem compra', 'Integrado com compra'])
            t(name)),
    rates AS (
        SELECT from_state, to_state, sum(accounts) / sum(sum(accounts)) OVER (PARTITION BY from_state) AS rate
        FROM moves GROUP BY from_state, to_state
        UNION ALL SELECT name, name, (name NOT IN (SELECT from_state FROM moves))::INT FROM states),
    projected(months_ahead, funnel_state, accounts) AS (
        SELECT 0, name, (SELECT coalesce(sum(accounts), 0)::DOUBLE FROM moves WHERE to_state = name
                         AND exported_on = (SELECT max(exported_on) FROM portal_history))
        FROM states WHERE steps > 0
        UNION ALL
        SELECT months_ahead + 1, name, sum(accounts * rate) + joined / steps
        FROM projected JOIN rates ON from_state = funnel_state JOIN states ON name = to_state
        WHERE months_ahead < 12 GROUP BY months_ahead, name, joined, steps)
    SELECT * FROM projected"""


def channel_sales_by_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each channel sale to its customer's point-in-time integration status to find unexplained sales."""
    model = BusinessModel.read(spark, data_dir)
    history = model.tables["portal_history"]
    listings = deduplicate_account_listings(history)
    return funnel_history.channel_sales_by_integration(
        model.sales, listings, get_export_dates(history)
    )


CHANNEL_SALES_BY_INTEGRATION_SQL = with_ctes("""
    SELECT invoice_id, customer_id, issue_date, amount, exported_on,
        CASE WHEN exported_on IS NULL THEN 'no_export' WHEN is_integrated = 1 THEN 'integrated'
             WHEN is_integrated = 0 THEN 'not_integrated' ELSE 'absent' END AS status
    FROM (SELECT *, (SELECT max(exported_on) FROM export_days WHERE exported_on < issue_date) AS exported_on
          FROM sales WHERE is_channel = 1)
    LEFT JOIN listings USING (tax_id, exported_on)""")


def action_plan_progress(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Summarize per seller the outcomes of accounts open in the `since` export (default: the latest)."""
    model = BusinessModel.read(spark, data_dir)
    baseline = model.as_exported_on(
        since or max(get_export_dates(model.tables["portal_history"]), default=None)
    )
    return follow_up.plan_progress(baseline.owned_users, model.placed_users)


ACTION_PLAN_PROGRESS_SQL = with_ctes(
    """
    SELECT seller_id, count(*) AS open_accounts, count(*) FILTER (now = 4) AS converted,
        count(*) FILTER (now BETWEEN was + 1 AND 3) AS advanced, count(*) FILTER (now = was) AS unchanged,
        count(*) FILTER (now < was) AS slipped, count(*) - count(now) AS departed,
        converted / open_accounts AS conversion_rate
    FROM followed WHERE was IS NOT NULL GROUP BY seller_id""",
    last_export=f"""
        SELECT exported_on, {tax_id_sql("cnpj")} AS tax_id, list_position(['MG', 'GO'], uf) AS region,
            count_if(integracao IS NOT DISTINCT FROM 'Sim') AS is_integrated
        FROM portal_history WHERE exported_on = (SELECT max(exported_on) FROM portal_history) GROUP BY ALL""",
    placed=_point_in_time_state_sql(
        "last_export WHERE tax_id IS NOT NULL AND region IS NOT NULL"
    ),
    followed="""
        SELECT cod_vendedor AS seller_id,
            list_position(['Sem cadastro interno', 'Não integrado', 'Integrado sem compra'], state_then)
                AS was,
            (SELECT max(reached) FROM portal_users u WHERE u.tax_id = p.tax_id AND branch_id = region) AS now
        FROM placed p LEFT JOIN cadcli ON cod_cli = holder
        LEFT JOIN vinest ON cod_client = holder AND cod_estabe = region WHERE bloqueado IS DISTINCT FROM 1""",
)


def stranded_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-priority opportunities with a missing, unknown or blocked owner, and suggest a new seller."""
    model = BusinessModel.read(spark, data_dir)
    return follow_up.stranded_opportunities(
        model.owned_users, model.sellers, model.valid_sales
    )


STRANDED_OPPORTUNITIES_SQL = with_ctes(
    "FROM stranded LEFT JOIN last_contacts USING (customer_id) WHERE reason IS NOT NULL",
    stranded="""
        SELECT DISTINCT customer_id, branch_id, seller_id,
            CASE WHEN seller_blocked = 1 THEN 'blocked_seller' WHEN seller_name IS NOT NULL THEN NULL
                 WHEN seller_id IS NOT NULL THEN 'unknown_seller' WHEN branch_id IS NOT NULL THEN 'unassigned'
                 ELSE 'no_branch' END AS reason
        FROM portal_users WHERE is_open AND reached > 1""",
    last_contacts="""
        SELECT DISTINCT ON (customer_id)
            customer_id, seller_id AS suggested_seller_id, issue_date AS last_sold_on
        FROM valid_sales JOIN seller_details USING (seller_id) WHERE seller_blocked IS DISTINCT FROM 1
        ORDER BY dat_emissao DESC, seller_id""",
)


def activation_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve of time from integration to first channel purchase.

    Customers with no channel purchase yet are right-censored.
    """
    model = BusinessModel.read(spark, data_dir)
    history = model.tables["portal_history"]
    return adoption.activation_wait_curve(
        history, model.customers, model.adoption, model.anchor
    )


ACTIVATION_WAIT_CURVE_SQL = with_ctes(
    """
    SELECT wait_days, at_risk, activated, still_waiting,
        1 - product(1 - activated / at_risk) OVER (ORDER BY wait_days) AS activated_share
    FROM (SELECT *, sum(activated + still_waiting) OVER (ORDER BY wait_days DESC)::BIGINT AS at_risk
          FROM waits)""",
    starts="""
        SELECT min(cod_cli) AS customer_id, min(exported_on) AS started
        FROM listings JOIN cadcli ON cgc_cpf = tax_id WHERE is_integrated = 1 GROUP BY tax_id""",
    firsts="SELECT customer_id, min(issue_date) AS bought FROM valid_sales WHERE is_channel = 1 GROUP BY ALL",
    waits="""
        SELECT (coalesce(bought, latest::DATE) - started)::INT AS wait_days, count(bought) AS activated,
            count(*) - count(bought) AS still_waiting
        FROM starts LEFT JOIN firsts USING (customer_id), anchor
        WHERE started > (SELECT min(exported_on) FROM portal_history) AND started <= latest::DATE
            AND (bought IS NULL OR started < bought)
        GROUP BY wait_days""",
)
