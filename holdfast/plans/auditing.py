"""Data quality audit jobs that report issues affecting features and labels, for manual correction at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import audits
from holdfast.plans.inputs import Day, Inputs
from holdfast.settings import DEFAULTS, Settings


def member_id_repairs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a roster ID for each mistyped ID in the check-in log, which otherwise counts as a separate visitor."""
    inputs = Inputs(spark, data_dir, settings)
    return audits.find_mismatched_ids(inputs.checkins, inputs.memberships)


def roster_status_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List members whose status conflicts with their membership dates, as their churn label may be wrong."""
    inputs = Inputs(spark, data_dir, settings)
    return audits.find_status_conflicts(inputs.training(inputs.snapshot_date(as_of)))


def repeat_scan_report(
    spark: SparkSession,
    data_dir: str,
    *,
    within_minutes: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report how much duplicate rows and repeat scans inflate monthly attendance counts."""
    return audits.count_duplicate_scans(
        Inputs(spark, data_dir, settings).checkins, within_minutes
    )
