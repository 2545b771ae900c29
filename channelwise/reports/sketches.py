"""Approximate buyer counts and ticket quantiles from bounded-size sketches, for non-additive measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format, percentile_approx

from channelwise import labels
from channelwise.functions.columns import alias_columns
from channelwise.functions.dates import cycle_start_year, month_start
from channelwise.functions.money import cents_to_decimal
from channelwise.model.sales import Sales, branch_name, channel_name
from channelwise.rules import DEFAULT_RULES, Rules

SKETCH_KEYS = ["month", "branch", "channel"]

# 2 ** 15 HyperLogLog buckets: at most 32 KB per sketch, and a standard error of 0.6%.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(sales: Sales, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the invoice count and a mergeable HyperLogLog sketch of buyers per month, branch and channel."""
    keys = alias_columns(
        month=month_start("issue_date"),
        branch=branch_name("branch_id", rules),
        channel=channel_name(rules),
    )
    agg_exprs = alias_columns(
        invoices="count(*)", buyers=f"hll_sketch_agg(customer_id, {SKETCH_BITS})"
    )
    return (
        sales.rows.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("month", date_format("month", "yyyy-MM"))
    )


def approx_buyer_counts(sketches: DataFrame) -> DataFrame:
    """Cube invoice counts and estimated distinct buyers over the sketch keys, without rescanning sales."""
    estimate = "hll_sketch_estimate(hll_union_agg(buyers))"
    counts = sketches.cube(*SKETCH_KEYS).agg(
        *alias_columns(invoices="sum(invoices)", approx_buyers=estimate)
    )
    return counts.fillna(labels.TOTAL, SKETCH_KEYS)


def ticket_quantiles(sales: Sales, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the min, max and approximate quantiles of ticket size per cycle, branch and channel."""
    cycle = cycle_start_year("issue_date", rules.cycle_start_month).alias(
        "cycle_start_year"
    )
    ticket_stats = sales.rows.groupBy(cycle, "branch_id", "by_channel").agg(
        *alias_columns(
            invoices="count(*)",
            lowest="min(cents)",
            highest="max(cents)",
            quantiles=percentile_approx(
                "cents", list(QUANTILES.values()), QUANTILE_ACCURACY
            ),
        )
    )
    return ticket_stats.select(
        "cycle_start_year",
        "branch_id",
        *alias_columns(channel=channel_name(rules)),
        "invoices",
        *alias_columns(
            min_ticket=cents_to_decimal("lowest"),
            max_ticket=cents_to_decimal("highest"),
        ),
        *alias_columns(
            **{
                name: cents_to_decimal(f"quantiles[{index}]")
                for index, name in enumerate(QUANTILES)
            }
        ),
    )
