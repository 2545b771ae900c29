"""Match portal users to ERP customers and assign each a funnel state, account owner and recommended action.

ERP customer data is first deduplicated to one row per tax id. Portal rows, which contain duplicates and
many null or placeholder tax ids, then go through a single skew-safe lookup join that preserves their
row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from channelwise import labels
from channelwise.functions.columns import decode, first_match, flag, alias_columns
from channelwise.functions.tax_ids import normalize_tax_id
from channelwise.model.dimensions import join_sellers
from channelwise.operators.joins import lookup_join
from channelwise.operators.ranking import first_per_key
from channelwise.rules import DEFAULT_RULES, Rules

# SQL predicates on classified users. A null status is treated as not blocked.
IS_BLOCKED = "customer_blocked <=> 1"
IS_ELIGIBLE = f"customer_id IS NOT NULL AND NOT {IS_BLOCKED}"
IS_BUYING = f"funnel_state = '{labels.INTEGRATED_BUYING}'"
IS_OPEN = f"NOT {IS_BLOCKED} AND NOT {IS_BUYING}"


def branch_of_state(state_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the id of the branch that serves a state, or null for an unmapped state or spelling."""
    return decode(state_col, rules.branch_of_state)


def standardize_users(export: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a normalized tax id, business column names and the portal state's branch to an export."""
    return export.drop("tax_id").select(
        "*",
        *alias_columns(
            tax_id=normalize_tax_id("cnpj"),
            portal_name="nome",
            portal_city="municipio",
            portal_state="uf",
            is_integrated=flag(f"integracao = '{labels.YES}'"),
            branch_id=branch_of_state("uf", rules),
        ),
    )


def match_customers(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customer columns to users on tax id, using the lowest customer id when several match."""
    return lookup_join(
        users, first_per_key(customers, ["tax_id"], ["customer_id"]), ["tax_id"]
    )


def add_branch_owners(
    customers: DataFrame, assignments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``owners``, a map from each regional branch to the customer's assigned seller."""
    map_entries = (
        f"{branch_id:d}, max(if(branch_id = {branch_id:d}, seller_id, NULL))"
        for branch_id in rules.branch_names
    )
    owners = assignments.groupBy("customer_id").agg(
        *alias_columns(owners=f"map({', '.join(map_entries)})")
    )
    return customers.join(owners, "customer_id", "left")


def resolve_owner(users: DataFrame) -> DataFrame:
    """Replace ``owners`` with the ``seller_id`` for the user's branch, or null if there is none."""
    return users.withColumn("seller_id", expr("owners[branch_id]")).drop("owners")


def funnel_state(has_bought_channel: str) -> Column:
    """Return the user's adoption funnel state, determined by the first incomplete step."""
    return first_match(
        {
            labels.UNREGISTERED: "customer_id IS NULL",
            labels.NOT_INTEGRATED: "is_integrated = 0",
            labels.INTEGRATED_BUYING: has_bought_channel,
        },
        labels.INTEGRATED_IDLE,
    )


def add_recommended_action(users: DataFrame) -> DataFrame:
    """Add ``action`` and ``priority``. Blocked status takes precedence, so debtors get no sales calls."""

    def build_recommendation_column(field: str) -> Column:
        blocked_value = getattr(labels.BLOCKED_RECOMMENDATION, field)
        values_by_state = {
            state: getattr(rec, field)
            for state, rec in labels.STATE_RECOMMENDATIONS.items()
        }
        return first_match(
            {blocked_value: IS_BLOCKED}, decode("funnel_state", values_by_state)
        )

    return users.withColumns(
        {
            "action": build_recommendation_column("action"),
            "priority": build_recommendation_column("priority"),
        }
    )


def filter_eligible_users(users: DataFrame) -> DataFrame:
    """Return the users eligible for conversion: registered in the ERP and not blocked."""
    return users.where(IS_ELIGIBLE)


def classify_users(
    users: DataFrame, customers: DataFrame, adoption: DataFrame
) -> DataFrame:
    """Add the matched customer's columns and ``funnel_state`` to each user."""
    matched = match_customers(users, customers.join(adoption, "customer_id", "left"))
    return matched.withColumn("funnel_state", funnel_state("adopted_on IS NOT NULL"))


def fact_opportunities(
    users: DataFrame,
    dim_customer: DataFrame,
    assignments: DataFrame,
    dim_seller: DataFrame,
    activity: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the opportunities fact: one row per portal row, denormalized so sellers need no further lookups."""
    accounts = add_branch_owners(dim_customer, assignments, rules).join(
        activity, "customer_id", "left"
    )
    enriched_users = join_sellers(
        resolve_owner(match_customers(users, accounts)), dim_seller
    ).select(
        "tax_id",
        "portal_name",
        "portal_city",
        "portal_state",
        "is_integrated",
        "branch_id",
        "customer_id",
        "legal_name",
        "customer_group",
        "city",
        "state",
        "customer_blocked",
        "customer_status",
        "seller_id",
        "seller_name",
        "supervisor_id",
        "supervisor_name",
        *alias_columns(
            last_date="date(last_sale_at)",
            last_channel_date="date(last_channel_sale_at)",
            has_bought=flag("last_sale_at IS NOT NULL"),
            has_bought_channel=flag("last_channel_sale_at IS NOT NULL"),
            funnel_state=funnel_state("last_channel_sale_at IS NOT NULL"),
        ),
    )
    return add_recommended_action(enriched_users)
