"""Jobs that evaluate and report on risk scores from an external model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml.calibration import fit_isotonic_calibration
from holdfast.operators import evaluation, scores
from holdfast.operators.bootstrap import average_precision_interval
from holdfast.plans.inputs import Inputs
from holdfast.runtime import distinct_dates
from holdfast.settings import DEFAULTS, Settings

SCORE_DATE_KEY = ("scored_on",)


def average_precision(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact, non-interpolated average precision against churn labels for each scoring date."""
    metrics = evaluation.evaluate(
        _load_labelled_scores(spark, data_dir, settings),
        SCORE_DATE_KEY,
        settings.top_share,
    )
    return metrics.select("scored_on", "members", "positives", "pr_auc")


def top_share_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall for the highest-risk ``top_share`` of members on each scoring date."""
    return evaluation.evaluate(
        _load_labelled_scores(spark, data_dir, settings),
        SCORE_DATE_KEY,
        settings.top_share,
    ).select(
        "scored_on",
        "members",
        "top_k",
        "cutoff",
        "flagged",
        "hits",
        "precision_at_top_share",
        "recall_at_top_share",
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and false positive rate at every threshold, to help choose an outreach cutoff."""
    return evaluation.curve_rates(
        evaluation.threshold_curve(
            _load_labelled_scores(spark, data_dir, settings), SCORE_DATE_KEY
        ),
        SCORE_DATE_KEY,
    )


def score_decile_lift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and actual churn by score decile for each scoring date."""
    return evaluation.decile_lift(
        _load_labelled_scores(spark, data_dir, settings), SCORE_DATE_KEY
    )


def bootstrap_pr_auc_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 200,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each date's average precision, to distinguish real changes from noise."""
    curve = evaluation.threshold_curve(
        _load_labelled_scores(spark, data_dir, settings), SCORE_DATE_KEY
    )
    point_estimates = evaluation.ranking_metrics(
        curve, SCORE_DATE_KEY, settings.top_share
    ).select("scored_on", "members", "pr_auc")
    return point_estimates.join(
        average_precision_interval(curve, "scored_on", resamples, settings.seed),
        "scored_on",
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate external scores to observed churn rates with isotonic regression, preserving their order."""
    return fit_isotonic_calibration(_load_labelled_scores(spark, data_dir, settings))


def risk_tiers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add display text and a risk tier to each external score, and flag each date's highest-risk ``top_share``."""
    return scores.assign_risk_tiers(
        Inputs(spark, data_dir, settings).table("external_scores"), settings.top_share
    )


def risk_tier_migration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count member transitions between risk tiers across consecutive scoring dates."""
    external_scores = Inputs(spark, data_dir, settings).table("external_scores")
    return scores.count_tier_transitions(
        external_scores, distinct_dates(external_scores, "scored_on")
    )


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    inputs = Inputs(spark, data_dir, settings)
    return scores.labelled_scores(inputs.table("external_scores"), inputs.roster)
