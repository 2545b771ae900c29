"""Full reload of the seven ERP tables from CSV files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession

from channelwise.audits.constraints import count_table_violations
from channelwise.audits.registers import count_table_rows
from channelwise.session import run_per_table
from channelwise.sources.csv_files import UnclosedQuoteError
from channelwise.sources.erp_csv import read_control_file, read_erp_table
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.store import Store

log = logging.getLogger(__name__)


class LoadRefused(Exception):
    """Raised when new data fails validation. The previously loaded tables are left unchanged."""


def reload_erp(spark: SparkSession, source: str, target: str) -> Store:
    """Atomically replace all seven stored tables with the files in ``source``.

    A malformed row fails the read. An unclosed quote, a not-null, length, range or key constraint violation,
    or a row count that does not match the export's control file raises ``LoadRefused``.
    """
    store = Store(spark, target)
    try:
        loaded = store.replace_all(
            run_per_table(spark, partial(read_erp_table, spark, source), ERP_TABLES)
        )
    except UnclosedQuoteError as error:
        raise LoadRefused(str(error)) from error

    errors = [
        f"{row.erp_table}.{row.column_name}: {row.violations} rows break {row.rule}"
        for row in count_table_violations(loaded).where("violations > 0").collect()
    ]
    row_counts = dict(count_table_rows(loaded).collect())
    for name, count in row_counts.items():
        expected_count = read_control_file(spark, source, name).get("rows", count)
        if expected_count != count:
            errors.append(
                f"{name}: {expected_count} rows were exported but {count} were read"
            )
    if errors:
        raise LoadRefused("; ".join(errors))

    store.commit(rows=row_counts)
    log.info("reloaded %s into %s", row_counts, target)
    return store
