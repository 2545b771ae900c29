"""Entry point for all model tables derived from one set of source tables."""

from __future__ import annotations

from collections import ChainMap
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from channelwise.functions.dates import timestamp_ntz_literal, months_before
from channelwise.model import dimensions, opportunities, purchases, sales
from channelwise.model.sales import Sales
from channelwise.operators.joins import is_broadcastable, profile_join_keys
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources.catalog import open_tables, load_session_rules
from channelwise.sources.tables import Tables

VIEW_NAMES = (
    "fact_sales",
    "dim_customer",
    "dim_seller",
    "customer_branch_bridge",
    "last_purchase",
)


class BusinessModel:
    """Builds the model from the source tables. Each table is a query plan, created lazily on first access.

    Creating a plan may trigger a small Spark job to compute the as-of timestamp or detect hot join keys.

    Args:
        tables: source tables keyed by ERP name; only the ones that are accessed must be present.
        as_of: reference timestamp for trailing windows; defaults to the time of the latest movement.
    """

    def __init__(
        self,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
        as_of: datetime | None = None,
    ) -> None:
        self.tables = tables
        self.rules = rules
        self._as_of = as_of
        self._latest: datetime | None = None
        self._hot_customers: set[int] | None = None
        self._known_activity: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> BusinessModel:
        """Create a model from the tables in a directory, using the session's rules."""
        return cls(open_tables(spark, directory), load_session_rules(spark))

    def with_tables(self, **tables: DataFrame) -> BusinessModel:
        """Return a new model with the given source tables overridden."""
        return BusinessModel(ChainMap(tables, self.tables), self.rules, self._as_of)

    def as_exported_on(self, export_date: date | None) -> BusinessModel:
        """Return a point-in-time model: an export's users, with customers and movements up to its date.

        The ERP keeps no history of statuses and assignments, so their current values are used.
        """
        cutoff = lit(export_date).cast("date")
        return self.with_tables(
            portal_export=self.tables["portal_history"].where(
                col("exported_on") == cutoff
            ),
            cadcli=self.tables["cadcli"].where(
                col("dat_cadastro").cast("date") <= cutoff
            ),
            movnfs=self.tables["movnfs"].where(
                col("dat_emissao").cast("date") <= cutoff
            ),
        )

    def survey_movements(self) -> None:
        """Find hot customer keys and the latest issue time in one pass, if customers are too large to broadcast."""
        if self._hot_customers is None and not is_broadcastable(
            self.customers.select("customer_id", "tax_id")
        ):
            self._hot_customers, self._latest = profile_join_keys(
                self.movements, ["customer_id"], "max(issued_at)"
            )

    def reuse_activity(self, activity: DataFrame) -> None:
        """Use a precomputed ``activity`` for the opportunities fact to avoid an extra scan."""
        self._known_activity = activity

    def publish_views(self) -> None:
        """Register the five business tables as temporary SQL views.

        The views are not materialized, and the sales view recomputes its window start on every query.
        """
        as_of_col = (
            timestamp_ntz_literal(self._as_of) if self._as_of else F.max("issued_at")
        )
        window_start = self.movements.agg(
            months_before(as_of_col, self.rules.window_months)
        ).scalar()
        sales.fact_sales(
            self._sales_since(window_start), self.rules
        ).createOrReplaceTempView("fact_sales")
        for name in VIEW_NAMES[1:]:
            getattr(self, name).createOrReplaceTempView(name)

    @cached_property
    def as_of(self) -> datetime | None:
        """The reference timestamp for trailing windows; ``None`` only if unset and no movement has a date."""
        return (
            self._as_of or self._latest or sales.get_latest_issue_time(self.movements)
        )

    @cached_property
    def anchor(self) -> Column:
        """``as_of`` as a literal shared by all tables, which lets scans skip older files."""
        return timestamp_ntz_literal(self.as_of)

    @cached_property
    def movements(self) -> DataFrame:
        """All invoice movements, including non-sales."""
        return sales.standardize_movements(self.tables["movnfs"], self.rules)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master data."""
        return dimensions.conform_customers(self.tables["cadcli"])

    @cached_property
    def sellers(self) -> DataFrame:
        """The seller master data."""
        return dimensions.conform_sellers(self.tables["cadven"])

    @cached_property
    def assignments(self) -> DataFrame:
        """The assigned seller per customer and branch."""
        return dimensions.conform_assignments(self.tables["vinest"])

    @cached_property
    def users(self) -> DataFrame:
        """The standardized rows of the current portal export."""
        return opportunities.standardize_users(self.tables["portal_export"], self.rules)

    @cached_property
    def valid_sales(self) -> DataFrame:
        """All-time valid sales, including those to unregistered customers."""
        return sales.valid_sales(self.movements)

    @cached_property
    def sales_history(self) -> Sales:
        """All-time valid sales to registered customers."""
        return Sales(self.valid_sales, self.customers)

    @cached_property
    def sales(self) -> Sales:
        """Valid sales to registered customers in the trailing window; the input to the sales fact."""
        return self._sales_since(months_before(self.anchor, self.rules.window_months))

    @cached_property
    def activity(self) -> DataFrame:
        """The latest movement, sale and channel sale timestamps per customer id."""
        return purchases.aggregate_customer_activity(self.movements)

    @cached_property
    def adoption(self) -> DataFrame:
        """The first channel purchase date per customer id."""
        return purchases.get_adoption_dates(self.valid_sales)

    @cached_property
    def situations(self) -> DataFrame:
        """All customers with their purchase status: active, lapsed or never."""
        return purchases.classify_purchase_status(
            self.customers, self.activity, self.anchor, self.rules
        )

    @cached_property
    def placed_users(self) -> DataFrame:
        """Portal users with their matched customer and funnel state, which is sufficient for funnel counts."""
        return opportunities.classify_users(self.users, self.customers, self.adoption)

    @cached_property
    def owned_users(self) -> DataFrame:
        """``placed_users`` with the ``seller_id`` of each user's account owner."""
        customers_with_owners = opportunities.add_branch_owners(
            self.customers, self.assignments, self.rules
        )
        return opportunities.resolve_owner(
            opportunities.classify_users(
                self.users, customers_with_owners, self.adoption
            )
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The sales fact table."""
        self.survey_movements()
        return sales.fact_sales(
            replace(self.sales, hot_customers=self._hot_customers), self.rules
        )

    @cached_property
    def fact_opportunities(self) -> DataFrame:
        """The opportunities fact table."""
        activity = self._known_activity
        if activity is None:
            activity = purchases.aggregate_customer_activity(self.valid_sales)
        return opportunities.fact_opportunities(
            self.users,
            self.dim_customer,
            self.assignments,
            self.dim_seller,
            activity,
            self.rules,
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The customer dimension."""
        return dimensions.dim_customer(
            self.customers, self.tables["cadcid"], self.tables["cadgrp"]
        )

    @cached_property
    def dim_seller(self) -> DataFrame:
        """The seller dimension."""
        return dimensions.dim_seller(self.sellers, self.tables["cadsup"])

    @cached_property
    def dim_calendar(self) -> DataFrame:
        """The calendar dimension."""
        return dimensions.dim_calendar(self.sales.outline(), self.rules)

    @cached_property
    def dim_branch(self) -> DataFrame:
        """The branch dimension."""
        return dimensions.dim_branch(self.sales.outline(), self.users, self.rules)

    @cached_property
    def customer_branch_bridge(self) -> DataFrame:
        """The bridge table linking customers to their branches and sellers."""
        return dimensions.customer_branch_bridge(
            self.customers, self.assignments, self.rules
        )

    @cached_property
    def last_purchase(self) -> DataFrame:
        """Each customer's latest sale, overall and through the channel."""
        return purchases.last_purchase(
            self.customers, purchases.get_latest_sales(self.valid_sales), self.rules
        )

    def _sales_since(self, start: Column) -> Sales:
        return Sales(
            sales.filter_trailing_window(self.valid_sales, start), self.customers
        )
