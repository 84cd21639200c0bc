"""Jobs that compute additional member features and alternative churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import engagement, labels, retail
from holdfast.operators.features import MODEL_INPUTS
from holdfast.plans.inputs import Day, Inputs, as_date
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.store import Store


def attendance_window_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute trailing-window counts, first-month attendance, weekly rates and six-week consistency per member."""
    inputs = Inputs(spark, data_dir, settings)
    day = inputs.snapshot_date(as_of)
    activity = engagement.trailing_activity(inputs.checkins, day, settings.activity)
    return engagement.with_first_month(activity, inputs.checkins, day).select(
        "member_id", *engagement.WINDOW_FEATURES
    )


def attendance_trend_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each member's attendance trend relative to their own history."""
    inputs = Inputs(spark, data_dir, settings)
    activity = engagement.trailing_activity(
        inputs.checkins, inputs.snapshot_date(as_of), settings.activity
    )
    return engagement.with_trends(activity, settings.activity).select(
        "member_id", *engagement.TREND_FEATURES
    )


def retail_spend_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute retail spend per window, spend trend and purchase recency for each member in the snapshot."""
    inputs = Inputs(spark, data_dir, settings)
    day = inputs.snapshot_date(as_of)
    members = (
        engagement.filter_checkins_as_of(inputs.checkins, day)
        .select("member_id")
        .distinct()
    )
    spend_df = retail.with_spend_features(
        members, inputs.table("retail_purchases"), day, settings.activity
    )
    return spend_df.select("member_id", *retail.SPEND_FEATURES)


def attendance_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each member's longest and current streak of consecutive weeks with a visit."""
    inputs = Inputs(spark, data_dir, settings)
    return engagement.weekly_streaks(inputs.checkins, inputs.snapshot_date(as_of))


def engagement_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each member's gaps between visits, and flag an absence that exceeds all previous gaps."""
    inputs = Inputs(spark, data_dir, settings)
    return engagement.visit_gaps(
        inputs.checkins, inputs.snapshot_date(as_of), settings.inactivity_days
    )


def class_type_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write check-in counts by member and class type in both long and pivoted formats."""
    inputs = Inputs(spark, data_dir, settings)
    results = Store(spark, store)
    day = inputs.snapshot_date(as_of)
    class_mix = results.put_as(
        "class_mix", engagement.class_mix(inputs.checkins, day), day
    )
    results.put_as("class_counts", engagement.pivot_class_counts(class_mix), day)
    return class_mix


def forward_churn_labels(
    spark: SparkSession, data_dir: str, *, on: Day = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label members active as of ``on`` by whether they churned within the lookahead window.

    ``on`` defaults to the latest weekly snapshot date with a complete lookahead window.
    """
    training_df = Inputs(spark, data_dir, settings).training(
        as_date(on) or settings.settled_date
    )
    candidates = labels.with_forward_label(
        training_df, settings.lookahead_days, settings.min_recent_checkins
    )
    return candidates.select("member_id", *MODEL_INPUTS, "will_churn", "leave_date")


def inactivity_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute inactivity-based churn labels and compare them with the membership-based labels."""
    inputs = Inputs(spark, data_dir, settings)
    labelled_df = labels.with_inactivity_label(
        inputs.training(inputs.snapshot_date(as_of)), settings.inactivity_days
    )
    return labelled_df.select(
        "member_id",
        "days_since_last_checkin",
        "inactive",
        "churned",
        "agreement",
        "on_roster",
    )


def pending_cancellations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List members whose cancellation has not yet taken effect and who could still be retained."""
    inputs = Inputs(spark, data_dir, settings)
    return labels.get_pending_cancellations(
        inputs.training(inputs.snapshot_date(as_of)), settings.lookahead_days
    ).select(
        *(
            "member_id",
            "plan_norm",
            "plan_cancel_date",
            "days_until_cancel",
            "within_lookahead",
        ),
        *("days_since_last_checkin", "attend_recent_28"),
    )
