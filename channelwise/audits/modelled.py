"""Audits of the modelled tables: grain, placeholder labels and reconciliation against the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from channelwise import labels
from channelwise.audits.movements import MOVEMENT_CONDITIONS
from channelwise.functions.columns import alias_columns
from channelwise.functions.dates import months_before
from channelwise.functions.money import cents_to_decimal
from channelwise.model.business import BusinessModel
from channelwise.model.sales import Sales, layout_name
from channelwise.operators.joins import union_by_name
from channelwise.operators.subtotals import explode_records
from channelwise.reports.measures import aggregate_by_buyer, roll_up
from channelwise.sources.scratch import checkpoint_all


def audit_bridge_grain(bridge_df: DataFrame) -> DataFrame:
    """Return one row comparing the bridge table's row count with its distinct customer count."""
    per_customer_df = bridge_df.groupBy("customer_id").agg(
        *alias_columns(
            own_rows="count(*)", without_branch="count_if(branch_id IS NULL)"
        )
    )
    return per_customer_df.agg(
        *alias_columns(
            bridge_rows="coalesce(sum(own_rows), 0)",
            customers="count(*)",
            excess="coalesce(sum(own_rows - 1), 0)",
            unassigned="coalesce(sum(without_branch), 0)",
        )
    )


def audit_placeholder_labels(
    dim_customer: DataFrame, dim_seller: DataFrame, sales: Sales
) -> DataFrame:
    """Return one row counting the records that have a placeholder label or a blocked status."""
    no_layout_df = sales.where(layout_name() == labels.NO_LAYOUT).per_customer(
        no_layout="count(*)"
    )
    return count_placeholder_labels(dim_customer, dim_seller, no_layout_df)


def count_placeholder_labels(
    dim_customer: DataFrame, dim_seller: DataFrame, sales_counts_df: DataFrame
) -> DataFrame:
    """Like ``audit_placeholder_labels``, but with sales lacking a layout pre-aggregated in ``no_layout``."""

    def count_label(column: str, label: str) -> Column:
        return count_if(col(column) == label)

    counts_df = union_by_name(
        [
            dim_customer.agg(
                *alias_columns(
                    no_group=count_label("customer_group", labels.NO_GROUP),
                    unknown_city=count_label("city", labels.NOT_INFORMED),
                    unknown_status=count_label("customer_status", labels.NOT_INFORMED),
                    blocked=count_label("customer_status", labels.STATUS_NAMES[1]),
                )
            ),
            dim_seller.agg(
                *alias_columns(
                    no_supervisor=count_label("supervisor_name", labels.NO_SUPERVISOR)
                )
            ),
            sales_counts_df.agg(
                *alias_columns(no_layout="coalesce(sum(no_layout), 0)")
            ),
        ]
    )
    return counts_df.agg(
        *alias_columns(**{column: f"sum({column})" for column in counts_df.columns})
    )


def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return a table's row count, distinct customers and sellers, and revenue; null where a column is absent."""

    def build_metric_sql(column: str, agg_template: str, data_type: str) -> str:
        return f"CAST({agg_template.format(column) if column in df.columns else 'NULL'} AS {data_type})"

    return df.agg(
        *alias_columns(
            table_name=lit(table_name),
            row_count="count(*)",
            customers=build_metric_sql("customer_id", "count(DISTINCT {})", "bigint"),
            sellers=build_metric_sql("seller_id", "count(DISTINCT {})", "bigint"),
            revenue=build_metric_sql("amount", "coalesce(sum({}), 0)", "decimal(18,2)"),
        )
    )


def reconcile(model: BusinessModel) -> DataFrame:
    """Compare expected and actual metrics; a dropped or duplicated row fails a check.

    The two revenue checks can also fall short for legitimate reasons: sales by sellers missing from the master
    data, and channel sales with no matching portal user. Actual revenue never exceeds expected revenue.
    """
    totals_df, user_counts_df = checkpoint_all(
        aggregate_by_buyer(Sales.of_fact(model.fact_sales), "branch_id", "seller_id"),
        model.fact_opportunities.groupBy("customer_id", "branch_id").agg(
            *alias_columns(users="count(*)")
        ),
    )
    seller_totals_df = roll_up(totals_df, ["seller_id"]).join(
        model.dim_seller, "seller_id", "left_semi"
    )
    portal_totals_df = roll_up(totals_df, ["customer_id", "branch_id"]).join(
        user_counts_df, ["customer_id", "branch_id"], "left_semi"
    )
    customer_checks = dict.fromkeys(
        ("dim_customer", "last_purchase", "customer_branch_bridge"), "count(*)"
    )
    revenue = cents_to_decimal("sum(cents)")
    channel_revenue = cents_to_decimal("sum(channel_cents)")

    metrics_df = union_by_name(
        [
            _aggregate_check_metrics(
                model.tables["cadcli"], "expected", **customer_checks
            ),
            _aggregate_check_metrics(
                model.dim_customer, "actual", dim_customer="count(*)"
            ),
            _aggregate_check_metrics(
                model.last_purchase, "actual", last_purchase="count(*)"
            ),
            _aggregate_check_metrics(
                model.customer_branch_bridge,
                "actual",
                customer_branch_bridge="count(DISTINCT customer_id)",
            ),
            _aggregate_check_metrics(
                model.tables["cadven"], "expected", dim_seller="count(*)"
            ),
            _aggregate_check_metrics(model.dim_seller, "actual", dim_seller="count(*)"),
            _aggregate_check_metrics(
                model.tables["portal_export"], "expected", fact_opportunities="count(*)"
            ),
            _aggregate_check_metrics(
                user_counts_df, "actual", fact_opportunities="sum(users)"
            ),
            _aggregate_check_metrics(
                _count_expected_sales(model), "expected", fact_sales="sum(left_over)"
            ),
            _aggregate_check_metrics(totals_df, "actual", fact_sales="sum(invoices)"),
            _aggregate_check_metrics(
                totals_df,
                "expected",
                revenue_by_seller=revenue,
                portal_base_channel_revenue=channel_revenue,
            ),
            _aggregate_check_metrics(
                seller_totals_df, "actual", revenue_by_seller=revenue
            ),
            _aggregate_check_metrics(
                portal_totals_df, "actual", portal_base_channel_revenue=channel_revenue
            ),
        ]
    )
    aggs = {
        side: f"CAST(coalesce(max({side}), 0) AS decimal(18,2))"
        for side in ("expected", "actual")
    }
    return (
        metrics_df.groupBy("check_name")
        .agg(*alias_columns(**aggs))
        .withColumn("ok", expr("expected = actual"))
    )


def _count_expected_sales(model: BusinessModel) -> DataFrame:
    """Count each registered customer's movements, minus those that meet a discard condition.

    Subtracting instead of reusing the fact table's filters keeps the check independent.
    """
    is_invalid = expr(
        " OR ".join(
            MOVEMENT_CONDITIONS[reason]
            for reason in ("undated", "cancelled", "non_sale")
        )
    )
    is_before_window = col("issued_at") < months_before(
        model.anchor, model.rules.window_months
    )
    flagged_df = model.movements.withColumn("discarded", is_invalid | is_before_window)
    counts_df = flagged_df.groupBy("customer_id").agg(
        *alias_columns(left_over="count(*) - count_if(discarded)")
    )
    return counts_df.join(model.customers, "customer_id", "left_semi")


def _aggregate_check_metrics(
    rows: DataFrame, side: str, **checks: str | Column
) -> DataFrame:
    records = (
        {"check_name": lit(name), side: f"CAST({name} AS decimal(18,2))"}
        for name in checks
    )
    return rows.agg(*alias_columns(**checks)).select(explode_records(*records))
