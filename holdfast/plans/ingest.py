"""Jobs that clean the raw tables and report data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import quality
from holdfast.operators.cleaning import rejected_checkins
from holdfast.plans.inputs import Inputs
from holdfast.runtime import run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog
from holdfast.sources.store import Store


def attendance_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the typed, cleaned check-ins, sorted by member and time."""
    return Store(spark, store).put(
        catalog.CHECKINS, Inputs(spark, data_dir, settings).checkins
    )


def roster_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the roster: each member's most current membership, with its plan class and join date."""
    return Store(spark, store).put(
        catalog.ROSTER, Inputs(spark, data_dir, settings).roster
    )


def ingest_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count raw rows by outcome (dropped, repaired, superseded or kept), and write the rejected rows."""
    inputs = Inputs(spark, data_dir, settings)
    results = Store(spark, store)
    attendance = inputs.table("attendance")
    memberships = inputs.raw_memberships
    outcome_counts, *_ = run_concurrently(
        spark,
        lambda: quality.count_row_outcomes(attendance, memberships, settings),
        lambda: results.put_as(
            "rejected_checkins", rejected_checkins(attendance, settings)
        ),
        lambda: results.put_as(
            "rejected_memberships", quality.rejected_memberships(memberships)
        ),
    )
    return outcome_counts


def plan_classes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each distinct plan name with its normalized class, to validate the rules against real data."""
    plans = quality.build_plan_catalogue(
        Inputs(spark, data_dir, settings).table("memberships")
    )
    return plans.select("plan", "plan_norm", "membership_rows")


def plan_classes_keyword(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each distinct plan name with its keyword-based class and whether the standard rules agree."""
    plans = quality.build_plan_catalogue(
        Inputs(spark, data_dir, settings).table("memberships")
    )
    return plans.select(
        "plan", "keyword_class", "plan_norm", "agrees", "membership_rows"
    )
