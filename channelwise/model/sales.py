"""Derive sales from invoice movements.

The ERP stores returns, free goods, transfers and cancelled invoices in the same table as sales. This module
is the single source of truth for which movements are sales and which sales came through the channel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from channelwise import labels
from channelwise.functions.columns import (
    decode,
    first_match,
    alias_columns,
    coalesce_label,
)
from channelwise.functions.money import (
    decimal_to_cents,
    cents_to_decimal,
    round_to_cents,
)
from channelwise.operators.joins import lookup_join
from channelwise.rules import DEFAULT_RULES, Rules

SALE_TYPE = "V"


def standardize_movements(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Map ERP movements to business column names. Amounts are rounded to cents per row, before aggregation."""
    return invoices.select(
        *keep,
        *alias_columns(
            invoice_id="num_nota",
            issued_at="dat_emissao",
            issue_date="date(dat_emissao)",
            customer_id="cod_cliente",
            branch_id="cod_estabe",
            seller_id="cod_vendedor",
            order_layout="des_layoutpde",
            movement_type="tip_saida",
            is_cancelled="dat_cancelamento IS NOT NULL",
            is_sale=f"dat_emissao IS NOT NULL AND tip_saida = '{SALE_TYPE}' AND dat_cancelamento IS NULL",
            by_channel=col("des_layoutpde").eqNullSafe(rules.channel_layout),
            raw_amount="vlr_totalnota",
            cents=round_to_cents("vlr_totalnota"),
        ),
    )


def valid_sales(movements: DataFrame) -> DataFrame:
    """Filter movements to sales that have an issue date and are not cancelled."""
    return movements.where("is_sale")


def get_latest_issue_time(movements: DataFrame) -> datetime | None:
    """Return the latest issue time across all movement types, used as the reference for time windows.

    Using event time instead of wall-clock time keeps reports from going empty when data loads stop.
    """
    return movements.selectExpr("max(issued_at)").first()[0]


def filter_trailing_window(movements: DataFrame, start: Column) -> DataFrame:
    """Return movements issued at or after ``start``, comparing full timestamps. There is no upper bound."""
    return movements.where(col("issued_at") >= start)


@dataclass(frozen=True)
class Sales:
    """Valid sales, restricted to registered customers.

    When customer-level metrics are sufficient, ``per_customer`` aggregates before joining to the customer
    table. This avoids shuffling individual sales, so large customers do not cause skew.

    Attributes:
        customers: the customer table, or ``None`` if ``candidates`` is already filtered against it.
        hot_customers: the hot ``customer_id`` keys in ``candidates``, if known.
    """

    candidates: DataFrame
    customers: DataFrame | None = None
    hot_customers: set[int] | None = None

    @classmethod
    def of_fact(cls, fact: DataFrame) -> Sales:
        """Create an instance from a published or stored sales fact table."""
        return cls(
            fact.select(
                "*",
                *alias_columns(
                    cents=decimal_to_cents("amount"), by_channel="is_channel = 1"
                ),
            )
        )

    def where(self, condition: str | Column) -> Sales:
        """Filter the sales by a condition."""
        return Sales(self.candidates.where(condition), self.customers)

    def with_column(self, name: str, value: Column) -> Sales:
        """Return the sales with an additional column to group by."""
        return Sales(self.candidates.withColumn(name, value), self.customers)

    @cached_property
    def rows(self) -> DataFrame:
        """One row per sale, with its customer's tax id."""
        if self.customers is None:
            return self.candidates
        customer_tax_ids = self.customers.select("customer_id", "tax_id")
        return lookup_join(
            self.candidates,
            customer_tax_ids,
            ["customer_id"],
            "inner",
            spread_by="invoice_id",
            hot=self.hot_customers,
        )

    def per_customer(
        self, *group_cols: str | Column, **aggregates: str | Column
    ) -> DataFrame:
        """Compute the named aggregates, grouped by ``customer_id`` and ``group_cols``."""
        totals = self.candidates.groupBy("customer_id", *group_cols).agg(
            *alias_columns(**aggregates)
        )
        return (
            totals
            if self.customers is None
            else totals.join(self.customers, "customer_id", "left_semi")
        )

    def outline(self) -> DataFrame:
        """Return two rows per ``branch_id`` with sales: its earliest and latest ``issue_date``."""
        customer_ranges = self.per_customer(
            "branch_id", earliest="min(issue_date)", latest="max(issue_date)"
        )
        branch_ranges = customer_ranges.groupBy("branch_id").agg(
            *alias_columns(ends="array(min(earliest), max(latest))")
        )
        return branch_ranges.selectExpr("branch_id", "explode(ends) AS issue_date")


def branch_name(branch_id_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a branch id to its name."""
    return decode(branch_id_col, rules.branch_names, labels.NO_BRANCH)


def channel_name(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the name of a sale's channel."""
    return first_match({rules.channel_label: "by_channel"}, labels.OTHER_CHANNELS)


def layout_name() -> Column:
    """Return the name of a sale's order layout."""
    return coalesce_label("order_layout", labels.NO_LAYOUT)


def fact_sales(sales: Sales, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the sales fact in its published schema: one row per invoice, with codes mapped to labels."""
    return sales.rows.select(
        "invoice_id",
        "issue_date",
        "customer_id",
        "tax_id",
        "branch_id",
        *alias_columns(
            branch=branch_name("branch_id", rules),
            order_layout=layout_name(),
            channel=channel_name(rules),
            is_channel="int(by_channel)",
            amount=cents_to_decimal("cents"),
        ),
        "seller_id",
    )
