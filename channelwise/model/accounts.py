"""Portal account history across the monthly exports. An account is a distinct normalized tax id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from channelwise.functions.columns import flag, alias_columns
from channelwise.model.opportunities import standardize_users, funnel_state


def get_export_dates(history: DataFrame) -> list[date]:
    """Return the export dates in ascending order. There is at most one export per calendar day."""
    return sorted(
        row.exported_on for row in history.select("exported_on").distinct().collect()
    )


def date_array(dates: Sequence[date]) -> Column:
    """Return the dates as an array literal."""
    return expr(
        "CAST(array({}) AS array<date>)".format(
            ", ".join(f"DATE '{day}'" for day in dates)
        )
    )


def deduplicate_account_listings(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per export and tax id, including the null tax id.

    ``listed_rows`` counts the source rows and ``integrated_rows`` the integrated ones; ``is_integrated`` is 1 if any is.
    """
    return (
        standardize_users(history)
        .groupBy("exported_on", "tax_id")
        .agg(
            *alias_columns(
                is_integrated="max(is_integrated)",
                listed_rows="count(*)",
                integrated_rows="sum(is_integrated)",
            )
        )
    )


def summarize_account_history(history: DataFrame) -> DataFrame:
    """Return each account's first seen, last seen and first integrated dates, and latest integration status.

    These derive from four min/max dates, which are unaffected by duplicate, late or split exports,
    so ``history`` may also be a streaming DataFrame.
    """
    integrated_on = "if(is_integrated = 1, exported_on, NULL)"
    aggregates = alias_columns(
        first_seen="min(exported_on)",
        last_seen="max(exported_on)",
        is_integrated=flag(f"max({integrated_on}) = max(exported_on)"),
        first_integrated=f"min({integrated_on})",
    )
    return (
        standardize_users(history)
        .where("tax_id IS NOT NULL")
        .groupBy("tax_id")
        .agg(*aggregates)
    )


def build_tax_id_ownership_history(customers: DataFrame) -> DataFrame:
    """Map each tax id to a customer for each validity interval ``[held_from, held_until)``.

    The lowest customer id registered so far takes precedence. A tax id has at most one row per calendar day.
    """
    daily_customers = customers.groupBy("tax_id", "registered_on").agg(
        *alias_columns(lowest="min(struct(customer_id, customer_blocked))")
    )
    window = Window.partitionBy("tax_id").orderBy("registered_on")
    return daily_customers.select(
        *alias_columns(
            held_tax_id="tax_id",
            held_from="registered_on",
            held_until=lead("registered_on").over(window),
            holder=F.min("lowest").over(window),
        )
    ).select("held_tax_id", "held_from", "held_until", "holder.*")


def assign_funnel_states(
    listings: DataFrame, customers: DataFrame, adoption: DataFrame
) -> DataFrame:
    """Add each listing's customer and ``funnel_state`` as of its export date, using a point-in-time join."""
    ownership = build_tax_id_ownership_history(customers).join(
        adoption, "customer_id", "left"
    )
    valid_at_export = (
        "held_from <= exported_on AND (held_until IS NULL OR exported_on < held_until)"
    )
    return listings.join(
        ownership, expr(f"tax_id = held_tax_id AND {valid_at_export}"), "left"
    ).select(
        *listings.columns,
        "customer_id",
        "customer_blocked",
        *alias_columns(funnel_state=funnel_state("adopted_on <= exported_on")),
    )
