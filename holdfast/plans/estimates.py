"""Jobs that compute approximate aggregates with bounded error using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import sketches
from holdfast.operators.scores import deduplicate_finite_scores
from holdfast.plans.inputs import Day, Inputs
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog
from holdfast.sources.store import Store


def approx_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a distinct-member sketch per cohort and month, then estimate monthly and quarterly retention."""
    inputs = Inputs(spark, data_dir, settings)
    day = inputs.snapshot_date(as_of)
    sketch_df = Store(spark, store).put(
        catalog.COHORT_SKETCHES, sketches.cohort_sketches(inputs.profiles(day)), day
    )
    return sketches.estimate_retention(sketch_df)


def approx_rolling_active_members(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a distinct-member sketch per day, then estimate rolling 7, 28 and 84-day active member counts."""
    checkins = Inputs(spark, data_dir, settings).checkins
    sketch_df = Store(spark, store).put(
        catalog.DAILY_SKETCHES, sketches.daily_sketches(checkins)
    )
    return sketches.estimate_active(sketch_df, settings.history_start, settings.today)


def approx_top_share_cutoff(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the top-share score cutoff for each scoring date without ranking members."""
    scores = deduplicate_finite_scores(
        Inputs(spark, data_dir, settings).table("external_scores")
    )
    return sketches.estimate_cutoffs(scores, settings.top_share)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute approximate percentiles of the numeric features for each plan class."""
    inputs = Inputs(spark, data_dir, settings)
    return sketches.estimate_percentiles(
        inputs.features(inputs.snapshot_date(as_of)), percentiles
    )


def approx_heavy_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.01,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find heavy-hitter accounts with at least ``share`` of a quarter's check-ins, which may be shared or misused."""
    return sketches.estimate_heavy_hitters(
        Inputs(spark, data_dir, settings).checkins, share
    )
