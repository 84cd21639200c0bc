"""Churn analysis: breakdowns by segment, turnover, survival curves and pre-churn attendance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.bands import (
    RECENCY_BANDS,
    FIRST_MONTH_CHECKIN_BANDS,
    band_label,
)
from holdfast.functions.times import (
    days,
    just_before,
    midnight,
    month_label,
    month_number,
    full_days_between,
)
from holdfast.operators.cohorts import cohort_members
from holdfast.operators.engagement import enrich_checkins, in_first_month
from holdfast.operators.labels import leave_date, build_training_set, exclude_staff
from holdfast.runtime import materialize

SIXTH_MONTH_DAYS = (150, 180)


def _churn_counts() -> list[Column]:
    return [F.count("*").alias("members"), F.sum("churned").alias("churned_members")]


def member_origin(acquisition_date: date) -> Column:
    """Classify members by whether they joined before or after the business was acquired."""
    is_legacy = F.col("member_since") < midnight(acquisition_date)
    return (
        F.when(is_legacy, "legacy")
        .when(~is_legacy, "post_acquisition")
        .otherwise("unknown")
    )


def churn_by_origin(training_df: DataFrame, acquisition_date: date) -> DataFrame:
    """Aggregate churn, attendance and tenure by ``member_origin`` and plan class."""
    return training_df.groupBy(
        member_origin(acquisition_date).alias("member_origin"), "plan_norm"
    ).agg(
        *_churn_counts(),
        F.avg("churned").alias("churn_rate"),
        F.avg("attend_recent_28").alias("mean_attend_recent_28"),
        # An exact median keeps one counter per distinct value, which is safe as tenure in days has low cardinality.
        F.median("tenure_days").alias("median_tenure_days"),
    )


def churn_by_segment(training_df: DataFrame) -> DataFrame:
    """Compute the churn rate and its lift over the overall rate by tenure, plan and recency.

    Every subtotal is included and labelled ``ALL``.
    """
    segment_cols = ["tenure_bucket", "plan_norm", "recency_band"]
    banded_df = training_df.withColumn(
        "recency_band", band_label(F.col("days_since_last_checkin"), RECENCY_BANDS)
    )
    counts_df = materialize(banded_df.groupBy(*segment_cols).agg(*_churn_counts()))
    churn_rate = F.sum("churned_members") / F.sum("members")
    return (
        counts_df.cube(*segment_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("members", "churned_members")),
            churn_rate.alias("churn_rate"),
        )
        .na.fill("ALL", segment_cols)
        .withColumn(
            "lift", F.try_divide("churn_rate", counts_df.agg(churn_rate).scalar())
        )
    )


def monthly_turnover(
    roster_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return opening members, joiners, leavers, closing members and churn rate per month and plan class."""
    month = F.col("month")
    join_month = F.col("cohort")
    leave_month = F.col("leaves")
    leave_month_expr = F.when(
        leave_date().isNotNull(), month_number(F.greatest(leave_date(), "member_since"))
    )
    is_opening_member = (join_month < month) & (
        leave_month.isNull() | (leave_month >= month)
    )

    def count_members(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        cohort_members(exclude_staff(roster_df))
        .groupBy("plan_norm", "cohort", leave_month_expr.alias("leaves"))
        .count()
        .withColumn(
            "month",
            F.explode(
                F.sequence(month_number(start_date), month_number(end_date), F.lit(1))
            ),
        )
        .groupBy("month", "plan_norm")
        .agg(
            count_members(is_opening_member).alias("opening_members"),
            count_members(join_month == month).alias("joiners"),
            count_members(leave_month == month).alias("leavers"),
            count_members(
                (join_month <= month) & (leave_month.isNull() | (leave_month > month))
            ).alias("closing_members"),
            F.try_divide(
                count_members(is_opening_member & (leave_month == month)),
                count_members(is_opening_member),
            ).alias("churn_rate"),
        )
        .withColumn("month", month_label(month))
    )


def survival_curves(training_df: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of membership duration per plan class, censoring retained members at the snapshot.

    Members are pre-aggregated by duration, so each window partition has one row per distinct duration in days.
    """
    as_of = F.col("snapshot_as_of")
    end_ts = F.when(F.col("churned") == 1, leave_date()).otherwise(as_of)
    duration = F.greatest(full_days_between(F.col("member_since"), end_ts), F.lit(0))
    plan_window = Window.partitionBy("plan_norm")
    return (
        training_df.filter(F.col("member_since") <= as_of)
        .groupBy("plan_norm", duration.alias("duration_days"))
        .agg(F.count("*").alias("at_risk"), F.sum("churned").alias("events"))
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(plan_window.orderBy(F.desc("duration_days"))),
        )
        .filter("events > 0")
        .withColumn(
            "survival",
            F.product(1 - F.col("events") / F.col("at_risk")).over(
                plan_window.orderBy("duration_days")
            ),
        )
    )


def attendance_before_churn(
    features_df: DataFrame, checkins_df: DataFrame, as_of_date: date, num_weeks: int
) -> DataFrame:
    """Return the weekly attendance of churned members over the ``num_weeks`` before they left, per plan class."""
    features_df = materialize(features_df)
    churned_df = (
        build_training_set(features_df)
        .filter("churned = 1")
        .withColumn("left_at", leave_date())
    )
    left_at = F.col("left_at")
    checkin_ts = F.col("class_ts")

    def weeks_before_churn(ts: Column) -> Column:
        return F.floor(full_days_between(ts, just_before(left_at)) / 7) + 1

    weeks_as_member = F.sequence(
        F.lit(1), F.least(weeks_before_churn(F.col("first_seen")), F.lit(num_weeks))
    )
    member_counts_df = (
        churned_df.filter(F.col("first_seen") < left_at)
        .select("plan_norm", F.explode(weeks_as_member).alias("weeks_before"))
        .groupBy("plan_norm", "weeks_before")
        .agg(F.count("*").alias("members"))
    )
    attendance_df = (
        enrich_checkins(
            checkins_df,
            as_of_date,
            churned_df.select("member_id", "plan_norm", "left_at"),
            features_df,
        )
        .filter((checkin_ts < left_at) & (checkin_ts >= left_at - days(7 * num_weeks)))
        .groupBy("plan_norm", weeks_before_churn(checkin_ts).alias("weeks_before"))
        .agg(
            F.count_distinct("member_id").alias("active_members"),
            F.count("*").alias("checkins"),
        )
    )
    weekly_df = member_counts_df.join(
        attendance_df, ["plan_norm", "weeks_before"], "left"
    ).na.fill(0)
    return weekly_df.withColumn(
        "checkins_per_member", F.col("checkins") / F.col("members")
    )


def retention_by_first_month(
    features_df: DataFrame, checkins_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the number and share of members attending in their sixth month, by plan class and first-month attendance."""
    features_df = materialize(features_df)
    start_day, end_day = SIXTH_MONTH_DAYS
    eligible_df = build_training_set(features_df).filter(
        F.col("tenure_days") >= end_day
    )
    checkin_ts = F.col("class_ts")
    first_seen = F.col("first_seen")
    in_sixth_month = (checkin_ts >= first_seen + days(start_day)) & (
        checkin_ts < first_seen + days(end_day)
    )
    return (
        enrich_checkins(
            checkins_df,
            as_of_date,
            eligible_df.select("member_id", "plan_norm", "churned", "first_seen"),
            features_df,
        )
        .filter(in_first_month() | in_sixth_month)
        .groupBy("member_id", "plan_norm", "churned")
        .agg(
            F.count_if(in_first_month()).alias("early"),
            F.bool_or(in_sixth_month).alias("retained"),
        )
        .groupBy(
            "plan_norm",
            band_label(F.col("early"), FIRST_MONTH_CHECKIN_BANDS).alias(
                "first_month_band"
            ),
        )
        .agg(
            F.count("*").alias("members"),
            F.count_if("retained").alias("retained_members"),
            F.sum("churned").alias("churned_members"),
        )
        .withColumn("retention_rate", F.col("retained_members") / F.col("members"))
    )
