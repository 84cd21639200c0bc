"""Jobs that compare alternative hyperparameters, features, labels and model types with the default churn model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal, month_label, month_number
from holdfast.ml import boosting, linear, segments, splits, trials
from holdfast.ml.encoding import Encoder
from holdfast.operators import engagement, labels, retail
from holdfast.operators.attrition import member_origin
from holdfast.operators.features import (
    CATEGORICAL_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    with_membership,
)
from holdfast.plans.inputs import Day, Inputs
from holdfast.plans.snapshots import point_in_time_training_panel
from holdfast.runtime import materialize, create_small_df
from holdfast.settings import DEFAULTS, Boosting, Settings
from holdfast.sources import catalog
from holdfast.sources.models import TUNED_MODEL, WIDE_MODEL, save_model
from holdfast.sources.store import Store

# In order: default hyperparameters, smaller trees with fewer rows per leaf, and a lower learning rate.
TUNING_CANDIDATES = (
    Boosting(learning_rate=0.1, max_rounds=100, max_leaves=31, min_leaf_rows=20),
    Boosting(learning_rate=0.08, max_rounds=250, max_leaves=15, min_leaf_rows=5),
    Boosting(learning_rate=0.05, max_rounds=350, max_leaves=31, min_leaf_rows=20),
)

WIDE_NUMERIC = (
    *NUMERIC_INPUTS,
    *engagement.WINDOW_FEATURES,
    *engagement.TREND_FEATURES,
    *retail.SPEND_FEATURES,
)
WIDE_CATEGORICAL = (*CATEGORICAL_INPUTS, "cohort_month", "member_origin")


def cross_validated_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    candidates: Sequence[Boosting] = TUNING_CANDIDATES,
    folds: int = 3,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune hyperparameters by cross-validated average precision, then refit, evaluate and save the best model.

    The holdout set is used once, to evaluate the best model, and never affects model selection.
    """
    schema = f"""candidate bigint, {catalog.BOOSTING_COLUMNS}, fold_scores array<double>,
        cv_average_precision double, is_best boolean, holdout_pr_auc double"""
    inputs = Inputs(spark, data_dir, settings)
    results = Store(spark, store)
    encoder = boosting.build_default_encoder()
    day = inputs.snapshot_date(as_of)
    labelled_df = inputs.training(day).select("member_id", "churned", *MODEL_INPUTS)
    split_df = materialize(
        splits.with_split(labelled_df, "churned", settings.holdout_share, settings.seed)
    )
    train_df = splits.part(split_df, splits.TRAIN)
    if labels.count_labels(train_df).smaller_class < folds * labels.MIN_CLASS_ROWS:
        return create_small_df(spark, [], schema)

    fold_scores = trials.cross_validate(
        train_df, "churned", encoder, candidates, folds, settings
    )
    mean_scores = [fmean(scores) for scores in fold_scores]
    best_idx = mean_scores.index(max(mean_scores))
    (best_result,) = trials.run_trials(
        [trials.build_holdout_trial(split_df, encoder, candidates[best_idx])],
        "churned",
        settings,
    )

    param_values = [
        (cfg.learning_rate, cfg.max_rounds, cfg.max_leaves, cfg.min_leaf_rows)
        for cfg in candidates
    ]
    save_model(results, TUNED_MODEL, best_result.model, day)
    metadata = (
        day,
        boosting.MODEL_TYPE,
        param_values[best_idx],
        mean_scores[best_idx],
        *best_result.metrics,
    )
    results.put_record(catalog.TUNED_METADATA, metadata, day)
    report = [
        (
            i + 1,
            *param_values[i],
            scores,
            mean_scores[i],
            i == best_idx,
            best_result.pr_auc if i == best_idx else None,
        )
        for i, scores in enumerate(fold_scores)
    ]
    return create_small_df(spark, report, schema)


def wide_feature_model(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate whether trend, spend and origin features improve the churn forecast, and save the wide model."""
    schema = f"feature_set string, n_features bigint, n_samples bigint, positive_rate double, {catalog.METRIC_COLUMNS}"
    results = Store(spark, store)
    day = settings.settled_date
    candidates = build_wide_candidates(Inputs(spark, data_dir, settings))
    split_df = materialize(
        splits.with_split(
            candidates, "will_churn", settings.holdout_share, settings.seed
        )
    )
    counts = labels.count_labels(split_df, "will_churn")
    if not counts.trainable:
        return create_small_df(spark, [], schema)

    encoders = {
        "basic": boosting.build_default_encoder(),
        "wide": Encoder(WIDE_NUMERIC, WIDE_CATEGORICAL),
    }
    holdout_trials = [
        trials.build_holdout_trial(split_df, encoder, settings.boosting)
        for encoder in encoders.values()
    ]
    trial_results = dict(
        zip(
            encoders,
            trials.run_trials(holdout_trials, "will_churn", settings),
            strict=True,
        )
    )

    wide_result = trial_results["wide"]
    save_model(results, WIDE_MODEL, wide_result.model, day)
    metadata = (
        day,
        boosting.MODEL_TYPE,
        WIDE_NUMERIC,
        WIDE_CATEGORICAL,
        *wide_result.metrics,
    )
    results.put_record(catalog.WIDE_METADATA, metadata, day)
    report = [
        (
            name,
            len(encoder.inputs),
            counts.rows,
            counts.positive_rate,
            *trial_results[name].metrics,
        )
        for name, encoder in encoders.items()
    ]
    return create_small_df(spark, report, schema)


def forward_churn_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    test_dates: int = 3,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a walk-forward backtest over the last ``test_dates`` panel dates.

    To avoid label leakage, each model trains only on snapshots whose lookahead window ended by its test date.
    """
    panel = point_in_time_training_panel(
        spark, data_dir, store=store, settings=settings
    )
    date_col = F.col("snapshot_date")
    date_counts = (
        panel.groupBy(date_col)
        .agg(F.count("*").alias("rows"), F.sum("will_churn").alias("positives"))
        .collect()
    )

    def sum_label_counts(count_rows: list) -> labels.LabelCounts:
        return labels.LabelCounts(
            sum(row.rows for row in count_rows),
            sum(row.positives for row in count_rows),
        )

    stats_by_date, trials_by_date = {}, {}
    for day in settings.panel_dates()[-test_dates:]:
        train_end = day - timedelta(settings.lookahead_days)
        train_counts = sum_label_counts(
            [row for row in date_counts if row.snapshot_date <= train_end]
        )
        test_counts = sum_label_counts(
            [row for row in date_counts if row.snapshot_date == day]
        )
        stats_by_date[day] = (
            train_counts.rows,
            test_counts.rows,
            test_counts.positive_rate,
        )
        if train_counts.trainable and test_counts.rows:
            split_dfs = panel.filter(date_col <= date_literal(train_end)), panel.filter(
                date_col == date_literal(day)
            )
            trials_by_date[day] = trials.Trial(
                *split_dfs, boosting.build_default_encoder(), settings.boosting
            )

    trial_results = trials.run_trials(
        list(trials_by_date.values()), "will_churn", settings
    )
    metrics = {
        day: result.metrics
        for day, result in zip(trials_by_date, trial_results, strict=True)
    }
    report = [
        (day, *stats, *metrics.get(day, trials.NO_METRICS))
        for day, stats in stats_by_date.items()
    ]
    schema = f"test_date date, train_rows bigint, test_rows bigint, positive_rate double, {catalog.METRIC_COLUMNS}"
    return create_small_df(spark, report, schema)


def logistic_churn_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    penalty: float = 0.005,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a logistic regression whose coefficients show the direction and strength of each churn factor."""
    inputs = Inputs(spark, data_dir, settings)
    return linear.churn_coefficients(
        inputs.training(inputs.snapshot_date(as_of)), penalty
    )


def member_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    count: int = 5,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster members by recency, frequency and tenure, and write each segment's size, feature means and churn rate."""
    inputs = Inputs(spark, data_dir, settings)
    day = inputs.snapshot_date(as_of)
    members = materialize(
        inputs.training(day).select("member_id", "churned", *NUMERIC_INPUTS)
    )
    segmented_df = segments.with_segment(members, count, settings.seed)
    Store(spark, store).put_as(
        "segment_profiles", segments.describe_segments(segmented_df), day
    )
    return segmented_df.select("member_id", "churned", "segment", "distance")


def build_wide_candidates(inputs: Inputs) -> DataFrame:
    """Build the training set as of ``settled_date``, with forward churn labels and both basic and wide features."""
    settings = inputs.settings
    day = settings.settled_date
    rules = settings.activity
    member_since = F.col("member_since")
    trailing_df = engagement.trailing_activity(inputs.checkins, day, rules)
    activity = engagement.with_first_month(trailing_df, inputs.checkins, day)
    training_df = labels.build_training_set(
        with_membership(engagement.with_trends(activity, rules), inputs.memberships)
    )
    candidates = labels.with_forward_label(
        training_df, settings.lookahead_days, settings.min_recent_checkins
    )
    return (
        retail.with_spend_features(
            candidates, inputs.table("retail_purchases"), day, rules
        )
        .withColumn(
            "cohort_month",
            F.when(member_since.isNotNull(), month_label(month_number(member_since))),
        )
        .withColumn("member_origin", member_origin(settings.acquired_on))
        .select("member_id", "will_churn", *WIDE_NUMERIC, *WIDE_CATEGORICAL)
    )
