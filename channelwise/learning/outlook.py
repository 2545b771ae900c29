"""Propensity models for channel adoption and churn within one year.

Both models train with a cutoff one year in the past: features use only data up to the cutoff, and labels come
from the period after it. The blocked flag is never a feature, as it is often set after the outcome and would
leak the label.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff

from channelwise.functions.columns import flag, alias_columns
from channelwise.functions.dates import year_before
from channelwise.learning.scorecard import Scorecard, cross_fit, quality
from channelwise.model.accounts import summarize_account_history
from channelwise.model.business import BusinessModel
from channelwise.operators.joins import lookup_join
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store

SCORECARD = "scorecard"
QUALITY = "held_out_quality"

_LOOKBACK_DAYS = (30, 90, 180, 365)

# Purchase behaviour features, as expressions over the columns of ``_aggregate_customer_behaviour``.
_BEHAVIOUR_FEATURES = {
    **{f"sales_last_{days}_days": f"ln(1 + sales_{days})" for days in _LOOKBACK_DAYS},
    "sales_ever": "ln(1 + sales)",
    "silence": "ln(1 + quiet_days)",
    "orders_missed": "least(quiet_days * movements / (known_days + 30), 6)",
    "time_as_buyer": "ln(1 + known_days)",
    "time_registered": "ln(1 + greatest(registered_days, 0))",
    "ticket_size": "ln(1 + greatest(try_divide(sold_cents, 100 * sales), 0))",
    "non_sale_share": "1 - try_divide(sales, movements)",
}
_CATEGORICAL_FEATURES = ("group_id", "state")


@dataclass(frozen=True)
class PropensityTask:
    """A one-year prediction task, defined by its example builder, label and numeric features."""

    examples: Callable[[BusinessModel, Column], DataFrame]
    label: str
    features: tuple[str, ...]

    def train(self, model: BusinessModel, output_path: str) -> DataFrame:
        """Fit and save a scorecard with its held-out metrics; return each example's label and held-out score."""
        examples = checkpoint(self.examples(model, year_before(model.anchor)))
        scorecard, scored = cross_fit(
            examples, "customer_id", self.label, self.features, _CATEGORICAL_FEATURES
        )
        store = Store(examples.sparkSession, output_path)
        store.replace_all(
            {
                SCORECARD: scorecard.to_table(store.spark),
                QUALITY: quality(scored, self.label),
            }
        )
        store.commit(label=self.label)
        return scored.select("customer_id", self.label, "score")

    def score_present(self, model: BusinessModel, store: Store) -> DataFrame:
        """Score each currently eligible customer with the saved scorecard."""
        if store.progress.get("label") != self.label:
            raise ValueError(f"{store.folder} holds no model of who has {self.label}")
        current_examples = self.examples(model, model.anchor.cast("date"))
        return (
            Scorecard.from_table(store[SCORECARD])
            .score(current_examples)
            .select("customer_id", "score")
        )


def _aggregate_customer_behaviour(
    movements: DataFrame, customers: DataFrame, cutoff: Column
) -> DataFrame:
    """Compute each registered customer's features up to the cutoff and sales after it, in one aggregation."""
    with_age = movements.where("issued_at IS NOT NULL").withColumn(
        "age", datediff(cutoff, "issue_date")
    )
    lookback_counts = {
        f"sales_{days}": f"count_if(is_sale AND age >= 0 AND age < {days})"
        for days in _LOOKBACK_DAYS
    }
    totals = with_age.groupBy("customer_id").agg(
        *alias_columns(
            **lookback_counts,
            sales="count_if(is_sale AND age >= 0)",
            sold_cents="sum(if(is_sale AND age >= 0, cents, 0))",
            channel_sales="count_if(is_sale AND by_channel AND age >= 0)",
            movements="count_if(age >= 0)",
            quiet_days="min(if(age >= 0, age, NULL))",
            known_days="greatest(max(age), 0)",
            last_sale_on="max(if(is_sale AND age >= 0, issue_date, NULL))",
            later_sales="count_if(is_sale AND age < 0)",
            later_channel_sales="count_if(is_sale AND by_channel AND age < 0)",
        )
    )
    with_tenure = customers.withColumn(
        "registered_days", datediff(cutoff, "registered_on")
    )
    return with_tenure.join(totals, "customer_id").select(
        "*", *alias_columns(**_BEHAVIOUR_FEATURES)
    )


def _build_adoption_examples(model: BusinessModel, cutoff: Column) -> DataFrame:
    account_history = summarize_account_history(
        model.tables["portal_history"].where(col("exported_on") <= cutoff)
    )
    portal_status = account_history.selectExpr(
        "tax_id", "1 AS listed", "is_integrated AS integrated"
    )
    customers = lookup_join(
        model.customers, portal_status, ["tax_id"], spread_by="customer_id"
    )
    buyers = _aggregate_customer_behaviour(model.movements, customers, cutoff).where(
        "sales > 0 AND channel_sales = 0"
    )
    adopted = flag("later_channel_sales > 0").alias("adopted")
    return buyers.select(
        "customer_id",
        adopted,
        *_BEHAVIOUR_FEATURES,
        "listed",
        "integrated",
        *_CATEGORICAL_FEATURES,
    )


def _build_churn_examples(model: BusinessModel, cutoff: Column) -> DataFrame:
    buyers = _aggregate_customer_behaviour(model.movements, model.customers, cutoff)
    active_buyers = buyers.where(col("last_sale_on") > year_before(cutoff))
    return active_buyers.select(
        "customer_id",
        flag("later_sales = 0").alias("stopped"),
        *_BEHAVIOUR_FEATURES,
        *_CATEGORICAL_FEATURES,
    )


# Predicts whether a buyer who has never used the channel will adopt it.
ADOPTION = PropensityTask(
    _build_adoption_examples, "adopted", (*_BEHAVIOUR_FEATURES, "listed", "integrated")
)

# Predicts whether a buyer active in the past year will make no purchases in the next.
CHURN = PropensityTask(_build_churn_examples, "stopped", tuple(_BEHAVIOUR_FEATURES))
