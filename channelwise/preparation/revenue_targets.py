"""Scale invoice amounts to revenue targets, which also masks the real amounts in a demo dataset."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from channelwise.functions.columns import first_match, alias_columns
from channelwise.operators.calibration import scale_to_targets
from channelwise.reports.periods import fixed_year_starts


@dataclass(frozen=True)
class RevenueTargets:
    """Targets for current-year revenue, its ratio to the previous year, and the channel share in each year."""

    revenue: float
    growth: float
    channel_share: float
    previous_channel_share: float

    def targets(self) -> dict[str, float]:
        """Return the revenue target per period and channel flag, with keys such as ``current/1``."""
        previous_revenue = self.revenue / self.growth
        return {
            "current/1": self.revenue * self.channel_share,
            "current/0": self.revenue * (1 - self.channel_share),
            "previous/1": previous_revenue * self.previous_channel_share,
            "previous/0": previous_revenue * (1 - self.previous_channel_share),
        }


def calibrate_revenue(
    movements: DataFrame, revenue_targets: RevenueTargets, as_of: date
) -> DataFrame:
    """Scale valid sales in two 365-day periods to their targets, and other rows to the previous period's mean."""
    current_start, previous_start = fixed_year_starts(as_of)
    period_conditions = {
        period: col("is_sale") & (col("issued_at") >= start)
        for period, start in (("current", current_start), ("previous", previous_start))
    }
    with_period = movements.select(
        "*",
        *alias_columns(
            period=first_match(period_conditions, "rest"), is_channel="int(by_channel)"
        ),
    )
    with_group = with_period.withColumn(
        "target_group", expr("concat(period, '/', is_channel)")
    )
    scaled_amount = scale_to_targets(
        with_group,
        "raw_amount",
        "target_group",
        revenue_targets.targets(),
        ["previous/0", "previous/1"],
    )
    return with_group.select(
        "invoice_id", "period", "is_channel", scaled_amount.alias("calibrated_amount")
    )
