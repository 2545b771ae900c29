"""Action plan follow-up reports: progress since an earlier plan and opportunities without an active owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, lit

from channelwise import labels
from channelwise.functions.columns import first_match, alias_columns
from channelwise.model.dimensions import join_sellers
from channelwise.model.opportunities import IS_BLOCKED
from channelwise.operators.ranking import first_per_key
from channelwise.reports.worklists import high_priority_targets
from channelwise.sources.scratch import checkpoint

_ACCOUNT_KEYS = ["tax_id", "branch_id"]
_BUYING_RANK = len(labels.FUNNEL_STATES)


def plan_progress(previous_users: DataFrame, users: DataFrame) -> DataFrame:
    """Count the current outcomes of an earlier plan's open accounts, per owner in that plan.

    An account is keyed by tax id and branch. Its funnel step is the maximum across its rows.
    """

    def get_account_steps(df: DataFrame, *group_cols: str) -> DataFrame:
        step = array_position(lit(list(labels.FUNNEL_STATES)), col("funnel_state"))
        return (
            df.dropna(subset=_ACCOUNT_KEYS)
            .groupBy(*_ACCOUNT_KEYS, *group_cols)
            .agg(F.max(step).alias("step"))
        )

    previously_open = get_account_steps(
        previous_users.where(f"NOT {IS_BLOCKED}"), "seller_id"
    ).where(f"step < {_BUYING_RANK}")
    progress = previously_open.join(
        get_account_steps(users).withColumnRenamed("step", "step_now"),
        _ACCOUNT_KEYS,
        "left",
    )
    outcomes = progress.groupBy("seller_id").agg(
        *alias_columns(
            open_accounts="count(*)",
            converted=f"count_if(step_now = {_BUYING_RANK})",
            advanced=f"count_if(step_now > step AND step_now < {_BUYING_RANK})",
            unchanged="count_if(step_now = step)",
            slipped="count_if(step_now < step)",
            departed="count_if(step_now IS NULL)",
        )
    )
    return outcomes.withColumn("conversion_rate", expr("converted / open_accounts"))


def stranded_opportunities(
    users: DataFrame, sellers: DataFrame, valid_sales: DataFrame
) -> DataFrame:
    """Return high-priority opportunities without an active owner, with the reason and a suggested seller.

    The suggestion is the registered, unblocked seller who most recently sold to the customer, if any.
    """
    seller_status = sellers.select(
        "seller_id", *alias_columns(can_work="NOT seller_blocked <=> 1")
    )
    reasons = {
        "no_branch": "branch_id IS NULL",
        "unassigned": "seller_id IS NULL",
        "unknown_seller": "can_work IS NULL",
        "blocked_seller": "NOT can_work",
    }
    targets = join_sellers(high_priority_targets(users), seller_status).withColumn(
        "reason", first_match(reasons)
    )
    orphaned = checkpoint(targets.where("reason IS NOT NULL"))

    latest_sales = valid_sales.groupBy("customer_id", "seller_id").agg(
        *alias_columns(last_at="max(issued_at)")
    )
    candidates = join_sellers(
        latest_sales.join(orphaned, "customer_id", "left_semi"), seller_status
    ).where("can_work")
    suggestions = first_per_key(
        candidates, ["customer_id"], [desc("last_at"), "seller_id"]
    ).select(
        "customer_id",
        *alias_columns(suggested_seller_id="seller_id", last_sold_on="date(last_at)"),
    )
    return orphaned.join(suggestions, "customer_id", "left").select(
        "customer_id",
        "branch_id",
        "seller_id",
        "reason",
        "suggested_seller_id",
        "last_sold_on",
    )
