"""Churn model jobs: feature preprocessing, training, scoring and explainability."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal
from holdfast.ml import boosting, explanations, splits, trials
from holdfast.ml.encoding import Encoder
from holdfast.operators.features import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS
from holdfast.operators.labels import count_labels, exclude_staff
from holdfast.operators.model_records import aggregate_feature_importances
from holdfast.operators.outreach import NAME_COLUMNS, with_member_name
from holdfast.plans.inputs import Day, Inputs, as_date
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog
from holdfast.sources.models import CHURN_MODEL, load_churn_model, save_model
from holdfast.sources.store import Store

log = logging.getLogger(__name__)


class TrainingRun(NamedTuple):
    """A training run's snapshot date, dataset with a ``split`` column, trial result (if any) and stored metadata."""

    day: date
    rows: DataFrame
    outcome: trials.TrialResult | None
    metadata: DataFrame

    @property
    def model(self) -> PipelineModel | None:
        return self.outcome.model if self.outcome else None


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create a deterministic train/holdout split, stratified by churn label."""
    inputs = Inputs(spark, data_dir, settings)
    labelled_df = inputs.training(inputs.snapshot_date(as_of)).select(
        "member_id", "churned"
    )
    return splits.with_split(
        labelled_df, "churned", settings.holdout_share, settings.seed
    )


def standardize_numeric(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    fit_on: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Standardize numeric features using the means and standard deviations of the earlier ``fit_on`` training set."""
    fit_df, current_df = _build_fit_and_transform_inputs(
        Inputs(spark, data_dir, settings), fit_on, as_of
    )
    z_scores = Encoder(numeric=NUMERIC_INPUTS).fit(exclude_staff(fit_df)).z_scores()
    return exclude_staff(current_df).select(
        "member_id", *(col.alias(f"z_{name}") for name, col in z_scores.items())
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    fit_on: Day = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """One-hot encode every member's tenure bucket and plan class using categories from the ``fit_on`` training set."""
    fit_df, current_df = _build_fit_and_transform_inputs(
        Inputs(spark, data_dir, settings), fit_on, as_of
    )
    indicators = (
        Encoder(categorical=CATEGORICAL_INPUTS).fit(exclude_staff(fit_df)).slots()
    )
    active_names = F.array(
        *(F.when(is_set, name) for name, is_set in indicators.items())
    ).cast("array<string>")
    return current_df.select(
        "member_id",
        F.array(*indicators.values()).cast("array<int>").alias("encoded"),
        F.array_compact(active_names).alias("active_slots"),
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the gradient-boosted churn model, evaluate it on a holdout set, and save the model and its metadata.

    The label is historical churn, so the metrics measure descriptive fit only. For forecast performance, see
    ``forward_churn_backtest``.
    """
    return train_from_raw(
        Inputs(spark, data_dir, settings), as_of, Store(spark, store)
    ).metadata


def score_members(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the churn model, then write the saved model's churn probability for each non-staff member."""
    results = Store(spark, store)
    run = train_from_raw(Inputs(spark, data_dir, settings), as_of, results)
    scored_df = boosting.with_score(run.rows, load_churn_model(results, run.day))
    return results.put(catalog.MEMBER_SCORES, scored_df, run.day)


def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the churn model and write each feature's importance as its share of the total split gain."""
    results = Store(spark, store)
    run = train_from_raw(Inputs(spark, data_dir, settings), as_of, results)
    return store_importance(results, run.model, run.day)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    repeats: int = 5,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the churn model and measure the drop in holdout PR AUC when each feature is permuted."""
    run = train_from_raw(Inputs(spark, data_dir, settings), as_of, Store(spark, store))
    holdout_df = splits.part(run.rows, splits.HOLDOUT).filter(
        F.lit(run.model is not None)
    )
    baseline = run.outcome.pr_auc if run.outcome else 0.0
    return explanations.compute_permutation_importance(
        run.model, holdout_df, baseline, repeats, settings.seed
    )


def member_risk_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    count: int = 3,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the churn model and write each member's top risk factors relative to a typical retained member.

    ``contribution`` is in points of churn probability, and ``reason`` is a human-readable explanation for staff.
    """
    results = Store(spark, store)
    run = train_from_raw(
        Inputs(spark, data_dir, settings), as_of, results, also=NAME_COLUMNS
    )
    baseline = explanations.compute_typical_member(
        splits.part(run.rows, splits.TRAIN).filter("churned = 0")
    )
    attributions = explanations.compute_feature_attributions(
        run.model, run.rows.filter(F.lit(run.model is not None)), baseline
    )
    names = with_member_name(run.rows).select("member_id", "member_name")
    reasons = names.join(
        explanations.top_reasons(attributions, baseline, count), "member_id"
    )
    return results.put_as("risk_reasons", reasons, run.day)


def train_from_raw(
    inputs: Inputs, as_of: Day, store: Store, also: Sequence[str] = ()
) -> TrainingRun:
    """Build the training set from the raw tables and pass it to ``train``."""
    day = inputs.snapshot_date(as_of)
    return train(store, inputs.training(day), day, inputs.settings, also)


def train(
    store: Store,
    training_df: DataFrame,
    day: date,
    settings: Settings,
    also: Sequence[str] = (),
) -> TrainingRun:
    """Fit and evaluate the churn model, and save it with its metadata.

    If a class is too small to split, the training set is written for inspection and the run has no model. The run's
    ``rows`` contain only the columns required for fitting, plus those in ``also``.
    """
    selected_df = training_df.select("member_id", "churned", *MODEL_INPUTS, *also)
    split_df = splits.with_split(
        selected_df, "churned", settings.holdout_share, settings.seed
    )
    counts, result = count_labels(split_df), None
    if counts.trainable:
        trial = trials.build_holdout_trial(
            split_df, boosting.build_default_encoder(), settings.boosting
        )
        model = trial.fit("churned", settings.seed)
        (result,), _ = run_concurrently(
            store.spark,
            lambda: trials.evaluate_trials(
                [trial], [model], "churned", settings.top_share
            ),
            lambda: save_model(store, CHURN_MODEL, model, day),
        )
    else:
        log.warning(
            "No model for %s: %d of %d members churned.",
            day,
            counts.positives,
            counts.rows,
        )
        store.put(catalog.TRAINING, training_df, day)

    holdout_stats = (
        (result.test_rows, *result.metrics) if result else (None, *trials.NO_METRICS)
    )
    record = (
        day,
        boosting.MODEL_TYPE,
        counts.rows,
        counts.positive_rate,
        *holdout_stats,
    )
    return TrainingRun(
        day, split_df, result, store.put_record(catalog.MODEL_METADATA, record, day)
    )


def store_importance(store: Store, model: PipelineModel | None, day: date) -> DataFrame:
    """Write the model's feature importances, or an empty table if there is no model."""
    return store.put(
        catalog.IMPORTANCE,
        aggregate_feature_importances(
            boosting.build_archive_entry(store.spark, model, day)
        ),
        day,
    )


def _build_fit_and_transform_inputs(
    inputs: Inputs, fit_on: Day, as_of: Day
) -> list[DataFrame]:
    """Return all members' features for the fit date and the snapshot date, using one pass over the check-in log."""
    dates = (
        as_date(fit_on) or inputs.settings.settled_date,
        inputs.snapshot_date(as_of),
    )
    snapshots = materialize(
        inputs.snapshots(sorted(set(dates))).select(
            "snapshot_date", "member_id", *MODEL_INPUTS
        )
    )
    return [
        snapshots.filter(F.col("snapshot_date") == date_literal(day)) for day in dates
    ]
