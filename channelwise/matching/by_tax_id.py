"""Diagnostics for tax id and region joins, which can miss matches silently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from channelwise.functions.columns import first_match, flag, alias_columns
from channelwise.functions.tax_ids import TAX_ID_LENGTH
from channelwise.model.opportunities import (
    branch_of_state,
    match_customers,
    add_branch_owners,
)
from channelwise.operators.joins import union_by_name, lookup_join
from channelwise.rules import DEFAULT_RULES, Rules


def diagnose_tax_id_matches(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each portal row's match result and the number of customers and portal rows sharing its tax id."""
    tax_ids = union_by_name(
        [users.select("tax_id"), customers.select("tax_id", "customer_id")]
    )
    tax_id_counts = tax_ids.groupBy("tax_id").agg(
        *alias_columns(
            erp_matches="count(customer_id)",
            portal_rows="count_if(customer_id IS NULL)",
            customer_id="min(customer_id)",
        )
    )
    users_with_counts = lookup_join(
        users, tax_id_counts.where("portal_rows > 0"), ["tax_id"]
    )
    result_conditions = {
        "no_key": "tax_id IS NULL",
        "too_long": f"length(tax_id) > {TAX_ID_LENGTH}",
        "unknown": "erp_matches = 0",
        "ambiguous": "erp_matches > 1",
    }
    return users_with_counts.fillna(0, ["erp_matches", "portal_rows"]).select(
        "cnpj",
        "tax_id",
        "customer_id",
        "erp_matches",
        "portal_rows",
        *alias_columns(match_result=first_match(result_conditions, "matched")),
    )


def find_unmatched_users(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the portal rows whose tax id is null or matches no customer."""
    return lookup_join(
        users, customers.select("tax_id").distinct(), ["tax_id"], "left_anti"
    )


def find_region_mismatches(
    users: DataFrame,
    customers: DataFrame,
    assignments: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each registered user's state and account owner between the portal and the ERP.

    The owner lookup uses the branch of the portal state, so a wrong state there can leave a user without one.
    """
    matched = match_customers(users, add_branch_owners(customers, assignments, rules))
    registered = matched.where("customer_id IS NOT NULL")
    owners = registered.withColumn(
        "erp_branch_id", branch_of_state("state", rules)
    ).select(
        "customer_id",
        "portal_state",
        *alias_columns(
            erp_state="state",
            seller_id="owners[branch_id]",
            erp_seller_id="owners[erp_branch_id]",
            is_mismatch=flag("NOT portal_state <=> state"),
        ),
    )
    return owners.withColumn(
        "lost_owner", flag("seller_id IS NULL AND erp_seller_id IS NOT NULL")
    )
