"""Assign sellers to customers and attribute invoices to those sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from channelwise.functions.columns import flag, alias_columns
from channelwise.model.opportunities import branch_of_state
from channelwise.operators.joins import lookup_join
from channelwise.operators.ranking import first_per_key
from channelwise.operators.sampling import assign_from_pool
from channelwise.rules import DEFAULT_RULES, Rules


def assign_owners(
    customers: DataFrame,
    sellers: DataFrame,
    assignments: DataFrame,
    seed: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each customer a random unblocked seller from the customer's home branch."""
    branch_sellers = assignments.select("branch_id", "seller_id").distinct()
    eligible_sellers = branch_sellers.join(
        sellers.where("seller_blocked = 0"), "seller_id", "left_semi"
    )
    home_branches = customers.select(
        "customer_id", *alias_columns(branch_id=branch_of_state("state", rules))
    )
    return assign_from_pool(
        home_branches, "customer_id", eligible_sellers, "branch_id", "seller_id", seed
    )


def attribute_invoices(
    movements: DataFrame,
    customers: DataFrame,
    assignments: DataFrame,
    default_seller: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Attribute each movement to its customer's primary assignment, flagging any change of branch or seller.

    The assignment at the home branch takes priority, then the lowest branch ID. If the customer has no
    assignment, the movement falls back to the home branch and the default seller.
    """
    home_branches = customers.select(
        "customer_id", *alias_columns(home_branch=branch_of_state("state", rules))
    )
    candidates = home_branches.join(assignments, "customer_id", "full")
    primary_assignments = first_per_key(
        candidates,
        ["customer_id"],
        [flag("branch_id = home_branch").desc(), "branch_id"],
    )
    attribution_lookup = primary_assignments.select(
        "customer_id",
        *alias_columns(
            first_branch="coalesce(branch_id, home_branch)", first_seller="seller_id"
        ),
    )
    seller_expr = f"coalesce(first_seller, {default_seller:d})"
    return lookup_join(
        movements, attribution_lookup, ["customer_id"], spread_by="invoice_id"
    ).select(
        "invoice_id",
        "customer_id",
        *alias_columns(
            branch_id="first_branch",
            seller_id=seller_expr,
            is_default=flag("first_seller IS NULL"),
            differs=flag(
                f"NOT (first_branch <=> branch_id AND {seller_expr} = seller_id)"
            ),
        ),
    )
