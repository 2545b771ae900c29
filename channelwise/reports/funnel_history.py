"""Funnel trends, state transitions and projections from the portal's monthly exports.

``listings`` arguments come from ``model.accounts.assign_funnel_states``. They have one row per export and
tax id, so tax id skew in joins and windows is bounded by the number of exports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, element_at, first, lit

from channelwise import labels
from channelwise.functions.columns import (
    decode,
    first_match,
    alias_columns,
    coalesce_label,
)
from channelwise.functions.money import cents_to_decimal
from channelwise.model.accounts import date_array
from channelwise.model.opportunities import IS_BLOCKED, IS_BUYING
from channelwise.model.sales import Sales
from channelwise.operators.joins import lookup_join
from channelwise.operators.subtotals import explode_records
from channelwise.sources.tables import create_small_table


def funnel_trend(listings: DataFrame) -> DataFrame:
    """Return funnel stage counts and open opportunities as of each export date."""
    bought_expr = f"if({IS_BUYING}, integrated_rows, 0)"
    counts = listings.groupBy("exported_on").agg(
        *alias_columns(
            users="sum(listed_rows)",
            registered="sum(if(customer_id IS NULL, 0, listed_rows))",
            integrated="sum(if(customer_id IS NULL, 0, integrated_rows))",
            bought=f"sum({bought_expr})",
            open_users=f"sum(if({IS_BLOCKED}, 0, listed_rows - {bought_expr}))",
        )
    )
    return counts.select(
        "*",
        *alias_columns(
            integrated_share="integrated / users",
            open_change="open_users - lag(open_users) OVER (ORDER BY exported_on)",
        ),
    )


def funnel_transitions(listings: DataFrame, export_dates: Sequence[date]) -> DataFrame:
    """Count accounts per funnel state transition between consecutive exports."""
    dates_col = date_array(export_dates)
    accounts = listings.where("tax_id IS NOT NULL").select(
        "tax_id",
        "funnel_state",
        *alias_columns(
            export_no=array_position(dates_col, col("exported_on")).cast("int")
        ),
    )
    account_window = Window.partitionBy("tax_id").orderBy("export_no")
    adjacent_states = accounts.withColumns(
        {
            "state_before": first("funnel_state").over(
                account_window.rangeBetween(-1, -1)
            ),
            "state_after": first("funnel_state").over(
                account_window.rangeBetween(1, 1)
            ),
        }
    )
    entry_record = {
        "export_no": "export_no",
        "from_state": coalesce_label("state_before", labels.ABSENT),
        "to_state": "funnel_state",
    }
    exit_record = {
        "export_no": "if(state_after IS NULL, export_no + 1, NULL)",
        "from_state": "funnel_state",
        "to_state": lit(labels.ABSENT),
    }
    transitions = adjacent_states.select(
        explode_records(entry_record, exit_record)
    ).where(f"export_no BETWEEN 2 AND {len(export_dates)}")
    exported_on = element_at(dates_col, col("export_no")).alias("exported_on")
    return transitions.groupBy(exported_on, "from_state", "to_state").agg(
        *alias_columns(accounts="count(*)")
    )


def funnel_projection(
    transitions: DataFrame, export_dates: Sequence[date], months: int = 12
) -> DataFrame:
    """Project monthly account counts per state with a Markov chain, using observed transition and inflow rates.

    Spark aggregates the history to at most 25 state pairs, so the matrix is cheap to iterate on the driver.
    """
    schema = "months_ahead int, funnel_state string, accounts double"
    if len(export_dates) < 2:
        return create_small_table(transitions.sparkSession, [], schema)

    states = [*labels.FUNNEL_STATES, labels.ABSENT]
    totals = transitions.groupBy("from_state", "to_state").agg(
        *alias_columns(
            moved="sum(accounts)",
            latest=f"sum(if(exported_on = DATE '{export_dates[-1]}', accounts, 0))",
        )
    )
    transition_counts = np.zeros((len(states), len(states)))
    latest_counts = np.zeros(len(states))
    for row in totals.collect():
        transition_counts[states.index(row.from_state), states.index(row.to_state)] = (
            row.moved
        )
        latest_counts[states.index(row.to_state)] += row.latest

    row_sums = transition_counts[:-1].sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts[:-1, :-1],
        row_sums,
        out=np.eye(len(states) - 1),
        where=row_sums > 0,
    )
    inflow = transition_counts[-1, :-1] / (len(export_dates) - 1)

    state_counts, rows = latest_counts[:-1], []
    for month in range(months + 1):
        rows += [
            (month, state, float(count))
            for state, count in zip(labels.FUNNEL_STATES, state_counts)
        ]
        state_counts = inflow + state_counts @ transition_matrix
    return create_small_table(transitions.sparkSession, rows, schema)


def channel_sales_by_integration(
    sales: Sales, listings: DataFrame, export_dates: Sequence[date]
) -> DataFrame:
    """Return each channel sale with its customer's integration status in the last export before the sale date.

    The export date is looked up in the short ``export_dates`` list, which turns the as-of join into an equi-join.
    """
    last_export = array_max(
        F.filter(
            date_array(export_dates),
            lambda export_date: export_date < col("issue_date"),
        )
    )
    channel_sales = sales.where("by_channel").rows.select(
        "invoice_id",
        "customer_id",
        "tax_id",
        "issue_date",
        "cents",
        *alias_columns(exported_on=last_export),
    )
    integration_flags = listings.select("tax_id", "exported_on", "is_integrated")
    status = first_match(
        {"no_export": "exported_on IS NULL"},
        decode("is_integrated", {1: "integrated", 0: "not_integrated"}, "absent"),
    )
    return lookup_join(
        channel_sales,
        integration_flags,
        ["tax_id", "exported_on"],
        spread_by="invoice_id",
        costly=True,
    ).select(
        "invoice_id",
        "customer_id",
        "issue_date",
        *alias_columns(amount=cents_to_decimal("cents")),
        "exported_on",
        *alias_columns(status=status),
    )
