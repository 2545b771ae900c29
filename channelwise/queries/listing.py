"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from channelwise.queries import (
    base_preparation,
    data_checks,
    file_exchange,
    funnel_reports,
    identities,
    period_reports,
    predictions,
    sales_reports,
    star_tables,
    updates,
)

_QUERY_MODULES = (
    star_tables,
    sales_reports,
    period_reports,
    funnel_reports,
    data_checks,
    identities,
    predictions,
    file_exchange,
    updates,
    base_preparation,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
