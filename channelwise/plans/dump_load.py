"""Load a raw dump, writing valid lines to typed tables and quarantining the rest."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from channelwise.functions.columns import alias_columns
from channelwise.operators.joins import union_by_name
from channelwise.plans.erp_reload import LoadRefused
from channelwise.sources.erp_dump import (
    parse_valid_records,
    drop_header_lines,
    add_rejection_reason,
)
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.store import Store
from channelwise.sources.tables import Tables

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"


def load_dump(
    lines: DataFrame, output_path: str, table_names: Iterable[str] | None = None
) -> Store:
    """Overwrite the typed tables and the quarantine table with the contents of this dump.

    Typed rows keep their ``_line_id``. Quarantined lines keep their file, line number, text and rejection reason.

    Args:
        table_names: load only the lines of these tables. By default, all lines are loaded.
    """
    if table_names is None:
        table_names = list(ERP_TABLES)
    else:
        table_names = list(table_names)
        lines = lines.where(col("erp_table").isin(table_names))

    store = Store(lines.sparkSession, output_path)
    loaded = _get_loaded_lines(
        store.replace_all(
            {name: parse_valid_records(lines, name) for name in table_names}
        )
    )
    rejected = drop_header_lines(lines).join(
        loaded.select("line_id"), "line_id", "left_anti"
    )
    quarantine = store.replace(QUARANTINE_TABLE, add_rejection_reason(rejected))

    lines_by_status = {
        "read": drop_header_lines(lines),
        "loaded": loaded,
        "quarantined": quarantine,
    }
    status_flags = union_by_name(
        df.select(lit(1).alias(status)) for status, df in lines_by_status.items()
    )
    counts = (
        status_flags.agg(
            *alias_columns(**{status: f"count({status})" for status in lines_by_status})
        )
        .first()
        .asDict()
    )
    if counts["loaded"] + counts["quarantined"] != counts["read"]:
        raise LoadRefused(
            f"lines were lost or doubled, so line ids are probably not unique: {counts}"
        )

    store.commit(lines=counts, loaded_tables=table_names)
    log.info("loaded a dump into %s: %s", output_path, counts)
    return store


def get_line_outcomes(store: Store) -> DataFrame:
    """Return the outcome of every line in the latest load: ``loaded``, or the reason it was quarantined."""
    loaded = _get_loaded_lines(
        {name: store[name] for name in store.progress["loaded_tables"]}
    )
    return loaded.union(
        store[QUARANTINE_TABLE].select("line_id", "erp_table", "reason")
    )


def _get_loaded_lines(tables: Tables) -> DataFrame:
    return union_by_name(
        df.selectExpr(
            "_line_id AS line_id", f"'{name}' AS erp_table", "'loaded' AS outcome"
        )
        for name, df in tables.items()
    )
