"""SCD Type 2 history of when each portal account was listed and whether it was integrated.

Closed periods are immutable and their table is append-only. A merge reads and rewrites only the open periods,
so its cost scales with the size of an export rather than the length of the history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, try_element_at

from channelwise.functions.columns import alias_columns
from channelwise.model.accounts import (
    deduplicate_account_listings,
    date_array,
    get_export_dates,
)
from channelwise.session import run_concurrently
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store

OPEN_PERIODS_TABLE = "open_periods"
CLOSED_PERIODS_TABLE = "closed_periods"


def merge_exports(exports: DataFrame, target: str) -> Store:
    """Merge any exports that are not yet in the history, in date order.

    Merging several at once is equivalent to merging them one by one. An unmerged export older than the last
    merged one is rejected because it would change closed periods; in that case, rebuild into a new folder.
    """
    store = Store(exports.sparkSession, target)
    merged_dates = [
        date.fromisoformat(day) for day in store.progress.get("exports", [])
    ]
    new_dates = [day for day in get_export_dates(exports) if day not in merged_dates]
    if not new_dates and OPEN_PERIODS_TABLE in store:
        return store
    if merged_dates and new_dates[0] < merged_dates[-1]:
        raise ValueError(
            f"the export of {new_dates[0]} is older than the last merged one, of {merged_dates[-1]}"
        )

    listings = deduplicate_account_listings(
        exports.where(col("exported_on").isin(new_dates))
    ).where("tax_id IS NOT NULL")
    periods = checkpoint(
        _update_periods(store.get(OPEN_PERIODS_TABLE), listings, new_dates)
    )
    run_concurrently(
        store.spark,
        lambda: store.append(
            CLOSED_PERIODS_TABLE, periods.where("valid_to IS NOT NULL")
        ),
        lambda: store.replace(OPEN_PERIODS_TABLE, periods.where("valid_to IS NULL")),
    )
    store.commit(exports=[day.isoformat() for day in merged_dates + new_dates])
    return store


def read_integration_periods(store: Store) -> DataFrame:
    """Return the full history. ``valid_to`` is the first export date after a period, or null if it is open."""
    return store[CLOSED_PERIODS_TABLE].union(store[OPEN_PERIODS_TABLE])


def _update_periods(
    open_periods: DataFrame | None, listings: DataFrame, dates: list[date]
) -> DataFrame:
    """Extend, close and open periods. Existing open periods are treated as export 0, preceding the new exports."""
    export_dates = date_array(dates)
    export_no = array_position(export_dates, col("exported_on"))
    observations = listings.select(
        "tax_id",
        "is_integrated",
        *alias_columns(valid_from="exported_on", exports="1", export_no=export_no),
    )
    if open_periods is not None:
        observations = observations.unionByName(
            open_periods.drop("valid_to").withColumn("export_no", lit(0))
        )

    # Gaps and islands: export_no - row_number() is constant across consecutive exports with the same flag.
    island_id = "export_no - row_number() OVER (PARTITION BY tax_id, is_integrated ORDER BY export_no)"
    islands = observations.withColumn("run", expr(island_id)).groupBy(
        "tax_id", "is_integrated", "run"
    )
    return islands.agg(
        *alias_columns(
            valid_from="min(valid_from)",
            valid_to=try_element_at(export_dates, expr("int(max(export_no)) + 1")),
            exports="int(sum(exports))",
        )
    ).select("tax_id", "valid_from", "valid_to", "is_integrated", "exports")
