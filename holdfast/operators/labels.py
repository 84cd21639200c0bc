"""Churn labels for feature snapshots, derived only from membership dates and never from the status text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import flag, ratio_or_zero
from holdfast.functions.plan_names import is_staff
from holdfast.functions.times import days, full_days_between

ROSTER_MODE = "membership-status"
NO_ROSTER_MODE = "no-membership-data"

# Each class needs at least one training row and one holdout row.
MIN_CLASS_ROWS = 2


class LabelCounts(NamedTuple):
    """Total and positive row counts of a labelled dataset."""

    rows: int
    positives: int

    @property
    def positive_rate(self) -> float:
        return self.positives / self.rows if self.rows else 0.0

    @property
    def smaller_class(self) -> int:
        return min(self.positives, self.rows - self.positives)

    @property
    def trainable(self) -> bool:
        return self.smaller_class >= MIN_CLASS_ROWS


def churn_flag_at(as_of: Column) -> Column:
    """Return 1 if the membership has ended: ``as_of`` is on or after its cancel date, or strictly after its end date."""
    return flag((F.col("plan_cancel_date") <= as_of) | (F.col("plan_end_date") < as_of))


def leave_date() -> Column:
    """Return the earlier of the cancel and end dates, or null for an open-ended membership."""
    return F.least("plan_cancel_date", "plan_end_date")


def exclude_staff(members: DataFrame) -> DataFrame:
    """Drop coaches and other staff, who attend but are not customers."""
    return members.filter(~is_staff(F.col("plan_norm")))


def with_churn_label(features: DataFrame) -> DataFrame:
    """Label members who had already churned as of the snapshot. For a forecasting target, use ``with_forward_label``."""
    is_churned = F.col("churned") == 1
    return features.withColumn(
        "churned", churn_flag_at(F.col("snapshot_as_of"))
    ).withColumns(
        {
            "churn_event_date": F.when(
                is_churned, F.coalesce("plan_cancel_date", "plan_end_date")
            ),
            "churn_event_type": F.when(is_churned, "membership").otherwise("none"),
        }
    )


def build_training_set(features: DataFrame) -> DataFrame:
    """Exclude staff from the snapshot and add churn labels."""
    return with_churn_label(exclude_staff(features))


def with_forward_label(
    training_set: DataFrame, lookahead_days: int, min_recent_checkins: int
) -> DataFrame:
    """Filter to active members and label whether they churn within ``lookahead_days``."""
    will_churn = churn_flag_at(F.col("snapshot_as_of") + days(lookahead_days))
    active = training_set.filter(
        (F.col("churned") == 0) & (F.col("attend_recent_28") >= min_recent_checkins)
    )
    return active.withColumns(
        {"will_churn": will_churn, "leave_date": F.when(will_churn == 1, leave_date())}
    )


def with_inactivity_label(training_set: DataFrame, inactivity_days: int) -> DataFrame:
    """Add an ``inactive`` label and its ``agreement`` with the membership-based churn label."""
    is_inactive = F.col("days_since_last_checkin") >= inactivity_days
    is_churned = F.col("churned") == 1
    agreement = (
        F.when(is_inactive & is_churned, "both")
        .when(is_inactive, "silent")
        .when(is_churned, "attending_after_churn")
        .otherwise("neither")
    )
    return training_set.withColumns(
        {"inactive": flag(is_inactive), "agreement": agreement}
    )


def get_pending_cancellations(
    training_set: DataFrame, lookahead_days: int
) -> DataFrame:
    """Return members whose cancellation has not yet taken effect, with the number of days remaining."""
    as_of = F.col("snapshot_as_of")
    cancel_date = F.col("plan_cancel_date")
    return training_set.filter(
        (F.col("churned") == 0) & (cancel_date > as_of)
    ).withColumns(
        {
            "days_until_cancel": full_days_between(as_of, cancel_date),
            "within_lookahead": cancel_date <= as_of + days(lookahead_days),
        }
    )


def count_labels(df: DataFrame, label_col: str = "churned") -> LabelCounts:
    """Count total and positive rows."""
    return LabelCounts(*df.agg(F.count("*"), F.count_if(F.col(label_col) == 1)).first())


def validate_labels(training_set: DataFrame) -> LabelCounts:
    """Return the label counts, raising unless every label is 0 or 1 and ``member_id`` is unique."""
    label = F.col("churned")
    row_count, member_count, valid_count, positive_count = training_set.agg(
        F.count("*"),
        F.count_distinct("member_id"),
        F.count_if(label.isin(0, 1)),
        F.count_if(label == 1),
    ).first()
    if valid_count != row_count:
        raise ValueError(
            f"The training set has {row_count - valid_count} labels that are neither 0 nor 1."
        )
    if member_count != row_count:
        raise ValueError(
            f"The training set has {row_count} rows for {member_count} members."
        )
    return LabelCounts(row_count, positive_count)


def summarise_snapshots(training_set: DataFrame, label_mode: str) -> DataFrame:
    """Return a one-row summary of labelled snapshots: sizes, positive rate and whether a model can be trained."""
    per_date = training_set.groupBy("snapshot_as_of").agg(
        F.count("*").alias("size"), F.sum("churned").alias("left")
    )
    agg_exprs = {
        "snapshots": F.count("*"),
        "min_candidates": F.min("size"),
        "median_candidates": F.floor(F.median("size")),
        "max_candidates": F.max("size"),
        "candidates": F.sum("size"),
        "positives": F.sum("left"),
    }
    minority_count = F.least("positives", F.col("candidates") - F.col("positives"))
    return per_date.agg(
        *(F.coalesce(expr, F.lit(0)).alias(name) for name, expr in agg_exprs.items())
    ).select(
        F.lit(label_mode).alias("label_mode"),
        "*",
        ratio_or_zero("positives", "candidates").alias("positive_rate"),
        (minority_count >= MIN_CLASS_ROWS).alias("trainable"),
    )
