"""Member features derived from retail purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import TIMESTAMP_NTZ, days, full_days_between
from holdfast.functions.windows import SnapshotWindows
from holdfast.operators.cleaning import has_member_id
from holdfast.settings import ActivityRules

SPEND_FEATURES = (
    "retail_spend_recent",
    "retail_spend_prior",
    "retail_spend_last_90d",
    "lifetime_retail_spend",
    "retail_spend_delta",
    "retail_spend_ratio",
    "recent_spend_share",
    "days_since_last_purchase",
)


def with_spend_features(
    members: DataFrame, purchases: DataFrame, snapshot_date: date, rules: ActivityRules
) -> DataFrame:
    """Add exact spend per window (net of refunds), its weekly trend and recency from deduplicated purchases."""
    windows = SnapshotWindows.on(snapshot_date, rules)
    purchased_at = F.col("purchased_at")
    amount = F.col("amount")
    as_of = windows.snapshot_as_of
    window_filters = {
        "retail_spend_recent": windows.is_recent(purchased_at),
        "retail_spend_prior": windows.is_prior(purchased_at),
        "retail_spend_last_90d": purchased_at >= as_of - days(90),
        "lifetime_retail_spend": F.lit(True),
    }
    spending = (
        purchases.select(
            "purchase_id", "member_id", purchased_at.cast(TIMESTAMP_NTZ), amount
        )
        .filter(has_member_id() & amount.isNotNull() & windows.counts(purchased_at))
        .distinct()
        .groupBy("member_id")
        .agg(
            *(
                F.sum(F.when(in_window, amount)).alias(name)
                for name, in_window in window_filters.items()
            ),
            full_days_between(F.max(F.when(amount > 0, purchased_at)), as_of).alias(
                "days_since_last_purchase"
            ),
        )
    )
    recent, prior, lifetime = (
        F.col(name).cast("double")
        for name in (
            "retail_spend_recent",
            "retail_spend_prior",
            "lifetime_retail_spend",
        )
    )
    recent_rate = recent / rules.recent_weeks
    prior_rate = prior / rules.prior_weeks
    return (
        members.join(spending, "member_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0)).cast("decimal(20,2)")
                for name in window_filters
            }
        )
        .withColumns(
            {
                "retail_spend_delta": recent_rate - prior_rate,
                "retail_spend_ratio": F.when(prior > 0, recent_rate / prior_rate),
                "recent_spend_share": F.when(lifetime > 0, recent / lifetime),
            }
        )
    )
