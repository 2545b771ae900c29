"""Export the action plan as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from channelwise.functions.columns import first_match, alias_columns, coalesce_label
from channelwise.reports.worklists import NO_PLAN_FILTER, PlanFilter, action_plan
from channelwise.sources.csv_files import read_csv, write_csv
from channelwise.sources.editions import new_edition

_LEADING_COLUMNS = (
    "supervisor_id",
    "supervisor_name",
    "seller_id",
    "seller_name",
    "position",
    "priority",
    "action",
)


def export_action_plan(
    opportunities: DataFrame,
    target: str,
    plan_filter: PlanFilter = NO_PLAN_FILTER,
    per_seller: bool = False,
) -> DataFrame:
    """Overwrite the exported plan and return it as read back from the CSV files.

    Each supervisor gets a ``team=<code>`` partition, sorted by seller and worklist position. Sellers
    without a supervisor go to ``team=unsupervised``, and users without a seller to ``team=unowned``.

    Args:
        per_seller: also partition by seller. This writes a file per seller, so it is better suited to a
            filtered plan than to the full plan.
    """
    plan = action_plan(opportunities, plan_filter)
    plan = plan.select(
        *_LEADING_COLUMNS,
        *(column for column in plan.columns if column not in _LEADING_COLUMNS),
    )
    team = first_match(
        {"unowned": "seller_id IS NULL"},
        coalesce_label("string(supervisor_id)", "unsupervised"),
    )
    partition_cols = {"team": team}
    if per_seller:
        partition_cols["seller"] = coalesce_label("string(seller_id)", "none")
    # The plan is already range-partitioned by team: each task writes few files, and large teams span many tasks.
    sorted_plan = plan.select(
        "*", *alias_columns(**partition_cols)
    ).sortWithinPartitions(*partition_cols, "seller_id", "position")
    with new_edition(plan.sparkSession, target) as version_path:
        write_csv(sorted_plan, version_path, split_by=list(partition_cols))
    return read_csv(plan.sparkSession, target, plan.schema)
