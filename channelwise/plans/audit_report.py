"""Combine the eight audit blocks into one report with a row per metric."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from channelwise import labels
from channelwise.audits import modelled, movements, registers
from channelwise.functions.columns import alias_columns
from channelwise.functions.dates import months_before
from channelwise.model.business import BusinessModel
from channelwise.model.purchases import (
    aggregate_customer_activity,
    classify_purchase_status,
)
from channelwise.model.sales import layout_name
from channelwise.operators.joins import union_by_name
from channelwise.operators.subtotals import explode_records
from channelwise.reports.measures import ADDITIVE_METRICS
from channelwise.reports.periods import rolling_year_period, summarize_years
from channelwise.sources.scratch import checkpoint, checkpoint_all
from channelwise.sources.store import Store

REPORT_TABLE = "audit_report"

# Rolling-year periods of the sales fact, and the per-sale expressions summed for each period's metrics.
_PERIODS = {"this_year": labels.CURRENT_YEAR, "last_year": labels.PREVIOUS_YEAR}
_AUDIT_METRICS = {**ADDITIVE_METRICS, "no_layout": "int(lacks_layout)"}


class MovementTotals(NamedTuple):
    """Movement aggregates required by the audit. ``per_customer`` includes the model's ``activity``."""

    per_type: DataFrame
    per_customer: DataFrame


def compute_movement_totals(model: BusinessModel) -> MovementTotals:
    """Aggregate movements by type and by customer, and checkpoint the results for reuse."""
    per_type = movements.count_movements_by_type(model.movements)
    return MovementTotals(
        *checkpoint_all(per_type, _aggregate_by_customer_period(model))
    )


def compute_audit_metrics(
    model: BusinessModel, totals: MovementTotals | None = None
) -> DataFrame:
    """Return the metrics of all audit blocks in long format: ``block``, ``item``, ``metric`` and ``value``.

    Args:
        totals: the result of ``compute_movement_totals`` for this model, if already available.
    """
    type_counts, activity = totals or compute_movement_totals(model)
    customer_statuses = checkpoint(_classify_customers(model, activity))
    period_sales = _unpivot_period_sales(customer_statuses)
    yearly_summary = summarize_years(period_sales)
    placeholder_counts = modelled.count_placeholder_labels(
        model.dim_customer, model.dim_seller, period_sales
    )
    fact_row_count = period_sales.selectExpr(
        "'fact_sales'", "coalesce(sum(invoices), 0)"
    )
    row_counts = registers.count_erp_rows(model.tables, type_counts).union(
        fact_row_count
    )
    return union_by_name(
        [
            _unpivot_block(1, row_counts.toDF("name", "rows"), item="name"),
            _unpivot_block(2, movements.audit_discarded_movements(type_counts)),
            _unpivot_block(
                2,
                type_counts.selectExpr("movement_type", "total AS rows"),
                item="movement_type",
            ),
            _unpivot_block(3, movements.measure_last_purchase_filter_impact(activity)),
            _unpivot_block(4, movements.count_purchase_statuses(customer_statuses)),
            _unpivot_block(5, yearly_summary, item="period"),
            _unpivot_block(
                6, modelled.audit_bridge_grain(model.customer_branch_bridge)
            ),
            _unpivot_block(7, placeholder_counts),
            _unpivot_block(
                8,
                movements.audit_purchases_by_status(customer_statuses),
                item="customer_status",
            ),
        ]
    )


def write_audit_report(
    model: BusinessModel,
    output_path: str,
    measured_on: date,
    totals: MovementTotals | None = None,
) -> DataFrame:
    """Run all audit blocks against one anchor date and write the report with the anchor and measurement dates."""
    metadata_cols = {"measured_on": lit(measured_on), "anchor": model.anchor}
    metrics = compute_audit_metrics(model, totals).withColumns(metadata_cols)
    store = Store(metrics.sparkSession, output_path)
    report = store.replace(REPORT_TABLE, metrics.hint("rebalance"))
    store.commit(measured_on=measured_on.isoformat())
    return report


def _aggregate_by_customer_period(model: BusinessModel) -> DataFrame:
    """Return one row per customer ID with its activity and a column for each period and sales metric."""
    window_start = months_before(model.anchor, model.rules.window_months)
    in_fact = col("is_sale") & (col("issued_at") >= window_start)
    in_period = {
        year: in_fact & (rolling_year_period(model.anchor) == label)
        for year, label in _PERIODS.items()
    }
    flagged = model.movements.select(
        "*", *alias_columns(**in_period, lacks_layout=layout_name() == labels.NO_LAYOUT)
    )
    sums = {
        f"{year}_{name}": f"sum({expr}) FILTER (WHERE {year})"
        for year in _PERIODS
        for name, expr in _AUDIT_METRICS.items()
    }
    return aggregate_customer_activity(flagged, **sums)


def _classify_customers(model: BusinessModel, per_customer: DataFrame) -> DataFrame:
    """Return each customer record with its purchase status and totals; ``entry`` numbers rows that share an ID."""
    classified = classify_purchase_status(
        model.customers, per_customer, model.anchor, model.rules
    )
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("customer_id")
    )
    return classified.select(
        *per_customer.columns, "customer_status", "situation", row_number.alias("entry")
    )


def _unpivot_period_sales(customer_statuses: DataFrame) -> DataFrame:
    """Unpivot metrics to one row per registered customer ID and ``period`` with sales. Duplicate IDs count once."""
    periods = (
        {"period": lit(label), **{name: f"{year}_{name}" for name in _AUDIT_METRICS}}
        for year, label in _PERIODS.items()
    )
    return (
        customer_statuses.where("entry = 1")
        .select(explode_records(*periods))
        .where("invoices > 0")
    )


def _unpivot_block(
    block_number: int, df: DataFrame, item: str | None = None
) -> DataFrame:
    metrics = [column for column in df.columns if column != item]
    stack_args = ", ".join(
        f"'{metric}', CAST(`{metric}` AS decimal(18,2))" for metric in metrics
    )
    item_expr = item or "'all'"
    return df.selectExpr(
        f"{block_number} AS block",
        f"{item_expr} AS item",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    )
