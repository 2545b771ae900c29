"""Customer, seller, branch and calendar dimensions.

Incomplete records get default labels and are never dropped, so every dimension reconciles with its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, lit, month

from channelwise import labels
from channelwise.functions.columns import decode, flag, alias_columns, coalesce_label
from channelwise.functions.dates import cycle_label, cycle_month_no, cycle_start_year
from channelwise.model.sales import branch_name
from channelwise.operators.joins import lookup_join
from channelwise.rules import DEFAULT_RULES, Rules


def conform_customers(raw_customers: DataFrame) -> DataFrame:
    """Map the ERP customer table to business column names, leaving city and group as codes."""
    return raw_customers.select(
        *alias_columns(
            customer_id="cod_cli",
            tax_id="cgc_cpf",
            legal_name="raz_social",
            trade_name="nom_fantasia",
            group_id="cod_grpcli",
            city_id="cod_cidade",
            state="cod_estado",
            customer_blocked="bloqueado",
            customer_status=decode(
                "bloqueado", labels.STATUS_NAMES, labels.NOT_INFORMED
            ),
            registered_on="date(dat_cadastro)",
        )
    )


def conform_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Map the ERP seller table to business column names."""
    return raw_sellers.select(
        *alias_columns(
            seller_id="cod_vendedor",
            seller_name="nom_guerra",
            seller_blocked="bloqueado",
            seller_status=decode("bloqueado", labels.STATUS_NAMES, labels.NOT_INFORMED),
            supervisor_id="cod_supervisor",
        )
    )


def conform_assignments(raw_assignments: DataFrame) -> DataFrame:
    """Map the ERP seller assignments per customer and branch to business column names."""
    return raw_assignments.select(
        *alias_columns(
            customer_id="cod_client", branch_id="cod_estabe", seller_id="cod_vendedor"
        )
    )


def with_group(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``customer_group``, the name of the customer's commercial group."""
    group_names = groups.select(
        *alias_columns(group_id="cod_grpcli", customer_group="des_grpcli")
    )
    joined = lookup_join(customers, group_names, ["group_id"], spread_by="customer_id")
    return joined.withColumn(
        "customer_group", coalesce_label("customer_group", labels.NO_GROUP)
    )


def with_city(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city``. City codes are only unique within a state, so the state is part of the join key."""
    city_names = cities.select(
        *alias_columns(city_id="cod_cidade", state="cod_estado", city="des_cidade")
    )
    joined = lookup_join(
        customers, city_names, ["city_id", "state"], spread_by="customer_id"
    )
    return joined.withColumn("city", coalesce_label("city", labels.NOT_INFORMED))


def join_sellers(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add seller columns to a derived DataFrame, where ``seller_id`` may be skewed or null."""
    return lookup_join(df, sellers, ["seller_id"], costly=True)


def dim_customer(
    customers: DataFrame, cities: DataFrame, groups: DataFrame
) -> DataFrame:
    """Build the customer dimension: one row per customer, with group, city and status labels."""
    return with_city(with_group(customers, groups), cities).select(
        "customer_id",
        "tax_id",
        "legal_name",
        "trade_name",
        "customer_group",
        "city",
        "state",
        "customer_blocked",
        "customer_status",
        "registered_on",
    )


def dim_seller(sellers: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per seller, denormalized with the supervisor's name."""
    supervisor_names = supervisors.select(
        *alias_columns(supervisor_id="cod_supervisor", supervisor_name="nom_completo")
    )
    return lookup_join(
        sellers, supervisor_names, ["supervisor_id"], spread_by="seller_id"
    ).select(
        *sellers.columns,
        *alias_columns(
            supervisor_name=coalesce_label("supervisor_name", labels.NO_SUPERVISOR)
        ),
    )


def customer_branch_bridge(
    customers: DataFrame, assignments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the bridge table: one row per customer and branch, with a null ``branch_id`` if unassigned.

    The fan-out is intentional, so use a distinct count when counting customers.
    """
    return customers.join(assignments, "customer_id", "left").select(
        "customer_id",
        "tax_id",
        "branch_id",
        *alias_columns(branch=branch_name("branch_id", rules)),
        "seller_id",
    )


def dim_branch(
    sales: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a conformed dimension of the branches in either fact table, so one filter applies to both."""
    branch_ids = (
        sales.select("branch_id")
        .union(users.select("branch_id"))
        .where("branch_id IS NOT NULL")
    )
    return branch_ids.distinct().withColumn("branch", branch_name("branch_id", rules))


def dim_calendar(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per day of the full years spanned by the sales, with cycle attributes and range flags."""
    date_range = sales.agg(
        *alias_columns(first_sale="min(issue_date)", last_sale="max(issue_date)")
    )
    date_sequence = (
        "sequence(trunc(first_sale, 'year'), make_date(year(last_sale), 12, 31))"
    )
    days = date_range.selectExpr("*", f"explode({date_sequence}) AS calendar_date")
    days = days.withColumn(
        "cycle_start_year", cycle_start_year("calendar_date", rules.cycle_start_month)
    )
    return days.select(
        "calendar_date",
        *alias_columns(year="year(calendar_date)", month="month(calendar_date)"),
        "cycle_start_year",
        *alias_columns(
            cycle_label=cycle_label("cycle_start_year"),
            cycle_month_no=cycle_month_no("calendar_date", rules.cycle_start_month),
            cycle_month=element_at(
                lit(list(labels.MONTH_NAMES)), month("calendar_date")
            ),
            in_data_range=flag("calendar_date BETWEEN first_sale AND last_sale"),
            in_last_12_months=flag(
                "calendar_date BETWEEN add_months(last_sale, -12) + 1 AND last_sale"
            ),
        ),
    )
