"""Adoption funnel and open opportunity reports for current portal users.

Every portal row counts as a user, including duplicates, so all counts are additive across groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from channelwise import labels
from channelwise.functions.columns import decode, alias_columns
from channelwise.functions.ratios import safe_ratio
from channelwise.model.opportunities import IS_BLOCKED, IS_BUYING, IS_ELIGIBLE, IS_OPEN
from channelwise.operators.ranking import rank_by_count
from channelwise.operators.subtotals import aggregate_levels, explode_records
from channelwise.reports.measures import TEAM_LEVELS
from channelwise.rules import DEFAULT_RULES, Rules

_IS_INTEGRATED = "customer_id IS NOT NULL AND is_integrated = 1"

# SQL predicate for each user count. The first four are funnel stages, each a subset of the previous one.
USER_COUNTS = {
    "users": "true",
    "registered": "customer_id IS NOT NULL",
    "integrated": _IS_INTEGRATED,
    "bought": IS_BUYING,
    "eligible": IS_ELIGIBLE,
    "eligible_integrated": f"{IS_ELIGIBLE} AND {_IS_INTEGRATED}",
    "eligible_bought": f"{IS_ELIGIBLE} AND {IS_BUYING}",
    "blocked_users": IS_BLOCKED,
    "open_users": IS_OPEN,
    "unregistered": f"funnel_state = '{labels.UNREGISTERED}'",
    "not_integrated": f"funnel_state = '{labels.NOT_INTEGRATED}'",
    "integrated_idle": f"funnel_state = '{labels.INTEGRATED_IDLE}'",
    "integrated_buying": IS_BUYING,
}

# (numerator, denominator) for each rate. Reach rates divide by all users, conversion rates by eligible users.
RATES = {
    "registered_of_users": ("registered", "users"),
    "integrated_of_users": ("integrated", "users"),
    "bought_of_users": ("bought", "users"),
    "integrated_of_eligible": ("eligible_integrated", "eligible"),
    "bought_of_eligible": ("eligible_bought", "eligible"),
}

STAGES = {
    "on_portal": "users",
    "registered": "registered",
    "integrated": "integrated",
    "bought": "bought",
}

WORKLOAD_COUNTS = (
    "users",
    "open_users",
    "unregistered",
    "not_integrated",
    "integrated_idle",
    "integrated_buying",
)


def user_count_columns(*names: str) -> list[Column]:
    """Return aggregate expressions for the named user counts."""
    return alias_columns(**{name: f"count_if({USER_COUNTS[name]})" for name in names})


def rate_columns() -> list[Column]:
    """Return expressions that compute every rate from the aggregated user counts."""
    return alias_columns(
        **{
            name: safe_ratio(numerator, denominator)
            for name, (numerator, denominator) in RATES.items()
        }
    )


def adoption_funnel(users: DataFrame) -> DataFrame:
    """Count the users who reach each funnel stage, from portal membership to first channel purchase."""
    count_cols = list(STAGES.values())
    stage_records = (
        {
            "stage_no": lit(stage_no),
            "stage": lit(stage),
            "users": count_col,
            "share_of_users": safe_ratio(count_col, "users"),
            "share_of_previous": (
                safe_ratio(count_col, prev_col) if prev_col else "double(NULL)"
            ),
        }
        for stage_no, (stage, count_col, prev_col) in enumerate(
            zip(STAGES, count_cols, [None, *count_cols]), start=1
        )
    )
    return users.agg(*user_count_columns(*count_cols)).select(
        explode_records(*stage_records)
    )


def funnel_state_counts(users: DataFrame) -> DataFrame:
    """Count users per branch in each of the four mutually exclusive funnel states."""
    counts = users.groupBy("branch_id", "funnel_state").agg(
        *user_count_columns("users", "blocked_users")
    )
    branch_total = F.sum("users").over(Window.partitionBy("branch_id"))
    return counts.withColumn("share_of_branch", col("users") / branch_total)


def explode_branch_selections(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode each row into one row per branch filter ``selection``: its named branch, if any, and the total."""
    selections = array(decode("branch_id", rules.branch_names), lit(labels.TOTAL))
    return df.withColumn("selection", explode(selections)).where(
        "selection IS NOT NULL"
    )


def fill_missing_selections(
    metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a row for every branch filter ``selection``, filling missing metrics with zero."""
    selection_col = explode(lit([*rules.branch_names.values(), labels.TOTAL])).alias(
        "selection"
    )
    selections = metrics.sparkSession.range(1, numPartitions=1).select(selection_col)
    return selections.join(metrics, "selection", "left").fillna(0)


def funnel_rates(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return reach and conversion rates for each named branch and in total."""
    counts = (
        explode_branch_selections(users, rules)
        .groupBy("selection")
        .agg(*user_count_columns(*USER_COUNTS))
    )
    return fill_missing_selections(counts, rules).select(
        "selection", "users", "eligible", *rate_columns()
    )


def count_opportunities_by(
    users: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count users, open opportunities and users in each funnel state per group."""
    return users.groupBy(*group_cols).agg(*user_count_columns(*WORKLOAD_COUNTS))


def opportunities_by_owner(users: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count opportunities per seller, per supervisor and in total. Null keys form their own group."""
    seller_counts = count_opportunities_by(users, ["seller_id"]).join(
        sellers, "seller_id", "left"
    )
    counts = aggregate_levels(
        seller_counts,
        [],
        TEAM_LEVELS,
        alias_columns(**{name: f"sum({name})" for name in WORKLOAD_COUNTS}),
    )
    return counts.select("level", "supervisor_id", "seller_id", *WORKLOAD_COUNTS)


def opportunities_by_city(users: DataFrame) -> DataFrame:
    """Count opportunities per city and rank the cities within each state.

    Uses the city recorded in the portal, which is also available for unregistered users.
    """
    city_counts = count_opportunities_by(users, ["portal_state", "portal_city"])
    return rank_by_count(city_counts, "open_users", ["portal_state"], "city_rank")
