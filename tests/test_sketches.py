"""Compare approximate distinct counts and quantiles with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from channelwise.queries.sales_reports import (
    approx_buyer_counts,
    approx_ticket_quantiles,
)
from channelwise.queries.sql_terms import with_ctes
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request, test_data, awkward_dir):
    return str(test_data / "sf0.1") if request.param == "large" else awkward_dir


def test_approx_buyer_counts_use_stored_sketches_and_are_within_tolerance(
    spark, folder, tmp_path
):
    cube_sql = with_ctes("""
        SELECT coalesce(strftime(month, '%Y-%m'), 'Total'), coalesce(branch, 'Total'),
            coalesce(channel, 'Total'), count(*), count(DISTINCT customer_id)
        FROM sales GROUP BY CUBE (month, branch, channel)""")
    exact_counts = {row[:3]: row[3:] for row in run_sql(folder, cube_sql).fetchall()}
    result_df = approx_buyer_counts(spark, folder, str(tmp_path))
    estimates = {row[:3]: row[3:] for row in result_df.collect()}

    assert all(str(tmp_path) in path for path in result_df.inputFiles())
    assert estimates.keys() == exact_counts.keys()
    for key, (invoice_count, buyer_count) in exact_counts.items():
        assert estimates[key] == (
            invoice_count,
            pytest.approx(buyer_count, rel=0.03, abs=1),
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    amounts_sql = "SELECT cycle_start_year, branch_id, channel, list_sort(list(amount)) FROM sales GROUP BY ALL"
    amounts_by_group = {
        row[:3]: row[3] for row in run_sql(folder, with_ctes(amounts_sql)).fetchall()
    }
    rows = approx_ticket_quantiles(spark, folder).collect()

    assert sorted(row[:3] for row in rows) == sorted(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row[:3]]
        assert (row.invoices, row.min_ticket, row.max_ticket) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank = bisect_left(amounts, value)
            upper_rank = bisect_right(amounts, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(amounts) <= quantile + 0.001
                and upper_rank / len(amounts) >= quantile - 0.001
            )
