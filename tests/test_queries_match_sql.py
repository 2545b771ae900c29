"""Compare each query that has a fixed result with its reference SQL on sample, edge-case and empty data."""

import math
import sys
from functools import partial

import pytest

from channelwise.queries.listing import discover_queries
from channelwise.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, in_background, run_sql, write_tables

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]
QUERIES_WITHOUT_SQL = [
    name for name, statement in SQL_STATEMENTS.items() if not statement
]

# Unique key columns for queries without reference SQL. Unlisted queries default to ``customer_id``.
KEYS_FOR_QUERIES_WITHOUT_SQL = {
    "approx_buyer_counts": ["month", "branch", "channel"],
    "approx_ticket_quantiles": ["cycle_start_year", "branch_id", "channel"],
    "channel_revenue_uplift": ["adoption_cycle"],
    "defect_injection": ["defect", "record_id"],
    "learned_customer_linkage": ["cnpj", "nome", "municipio", "uf"],
    "report_page_tables": ["table_name"],
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, shuffling_spark, folders):
    """Yield futures of each selected case's columns, rows and executed plan.

    The edge-case dataset exercises the code paths used for large data.
    """
    sessions = {
        "sample": spark,
        "awkward": shuffling_spark,
        "empty": spark.newSession(),
    }

    def run_query(data, name):
        result_df = QUERIES[name](sessions[data], folders[data])
        return (
            result_df.columns,
            result_df.collect(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with in_background(
        {(case["data"], case["name"]): partial(run_query, **case) for case in cases}
    ) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    columns, rows, plan = results[data, name].result()
    expected = run_sql(folders[data], SQL_STATEMENTS[name])

    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert rows or data == "empty"
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(results, name, data):
    columns, rows, _ = results[data, name].result()
    assert columns
    assert all(row.asDict().get("row_count") == 0 for row in rows)


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if name != "portal_folder_load"]
)
def test_query_without_sql_returns_unique_keys_and_finite_values(results, name, data):
    _, rows, _ = results[data, name].result()
    keys = {
        tuple(
            row[column]
            for column in KEYS_FOR_QUERIES_WITHOUT_SQL.get(name, ["customer_id"])
        )
        for row in rows
    }
    assert 0 < len(rows) == len(keys)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
