"""Aggregate reporting jobs for retention, turnover, membership plans and model features."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import (
    attrition,
    audience,
    cohorts,
    diagnostics,
    membership_history,
)
from holdfast.operators.labels import exclude_staff
from holdfast.plans.inputs import Day, Inputs
from holdfast.settings import DEFAULTS, Settings


def retention_curve_by_plan(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all cohorts into one retention curve per plan class, using only complete months of check-ins."""
    profiles = Inputs(spark, data_dir, settings).profiles(
        settings.last_full_month + timedelta(days=1)
    )
    return cohorts.retention_curves(
        profiles, settings.history_start, settings.last_full_month
    )


def monthly_member_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Break down the monthly change in active members into new, continuing, returning and lapsed."""
    inputs = Inputs(spark, data_dir, settings)
    return audience.monthly_flows(inputs.checkins, inputs.snapshot_date(as_of))


def monthly_churn_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute opening, new and churned member counts and the churn rate per month and plan class."""
    roster = Inputs(spark, data_dir, settings).roster
    return attrition.monthly_turnover(
        roster, settings.history_start, settings.snapshot_cap
    )


def rolling_active_members(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact daily counts of distinct active members over trailing 1, 7, 28 and 84-day windows."""
    return audience.rolling_active(
        Inputs(spark, data_dir, settings).checkins,
        settings.history_start,
        settings.today,
    )


def return_rate_by_absence(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the return rate by weeks of inactivity, to help decide when to contact members."""
    inputs = Inputs(spark, data_dir, settings)
    return audience.return_rates(
        inputs.checkins, inputs.snapshot_date(as_of), settings.lookahead_days
    )


def engagement_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 12,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast how many current members will be idle, light, regular or heavy users in the coming months."""
    checkins = Inputs(spark, data_dir, settings).checkins
    transitions = audience.count_usage_transitions(
        checkins, settings.history_start, settings.last_full_month
    )
    return audience.project_usage(transitions, months)


def churn_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute member counts and churn rates by tenure, plan and recency, including all subtotals."""
    inputs = Inputs(spark, data_dir, settings)
    return attrition.churn_by_segment(inputs.training(inputs.snapshot_date(as_of)))


def acquisition_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare churn and attendance between members who joined before and after the business was acquired."""
    inputs = Inputs(spark, data_dir, settings)
    return attrition.churn_by_origin(
        inputs.training(inputs.snapshot_date(as_of)), settings.acquired_on
    )


def membership_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate membership survival curves per plan class, treating retained members as right-censored."""
    inputs = Inputs(spark, data_dir, settings)
    return attrition.survival_curves(inputs.training(inputs.snapshot_date(as_of)))


def pre_churn_attendance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    weeks: int = 12,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the attendance trend over the weeks before members churn."""
    inputs = Inputs(spark, data_dir, settings)
    snapshot_date = inputs.snapshot_date(as_of)
    return attrition.attendance_before_churn(
        inputs.features(snapshot_date), inputs.checkins, snapshot_date, weeks
    )


def onboarding_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of members still attending in their sixth month, by attendance in their first 30 days."""
    inputs = Inputs(spark, data_dir, settings)
    snapshot_date = inputs.snapshot_date(as_of)
    return attrition.retention_by_first_month(
        inputs.features(snapshot_date), inputs.checkins, snapshot_date
    )


def plan_transitions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count upgrades, downgrades and renewals between plan classes in the membership history."""
    inputs = Inputs(spark, data_dir, settings)
    return membership_history.count_plan_transitions(
        inputs.memberships, inputs.checkins
    )


def checkins_by_plan_in_force(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count check-ins by the plan active on the check-in date, including those not covered by any plan."""
    inputs = Inputs(spark, data_dir, settings)
    return membership_history.count_checkins_by_active_plan(
        inputs.memberships, inputs.checkins
    )


def feature_churn_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each numeric feature between churned and retained members, without fitting a model."""
    inputs = Inputs(spark, data_dir, settings)
    return diagnostics.label_correlations(inputs.training(inputs.snapshot_date(as_of)))


def feature_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the weekly drift of each numeric feature against the quarter's first snapshot."""
    baseline_date, *comparison_dates = dates = settings.weekly_dates()
    snapshots = exclude_staff(Inputs(spark, data_dir, settings).snapshots(dates))
    return diagnostics.distribution_drift(snapshots, baseline_date, comparison_dates)
