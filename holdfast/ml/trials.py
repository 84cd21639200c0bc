"""Comparing models: several fits side by side, all measured in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ml import boosting, splits
from holdfast.ml.encoding import Encoder
from holdfast.operators.evaluation import METRICS, evaluate
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import Boosting, Settings

NO_METRICS = (None,) * len(METRICS)


class Trial(NamedTuple):
    """One model to fit on ``train`` and measure on ``test``, which must have rows."""

    train: DataFrame
    test: DataFrame
    encoder: Encoder
    settings: Boosting

    def fit(self, label: str, seed: int) -> PipelineModel:
        return boosting.fit(self.train, label, self.encoder, self.settings, seed)


class TrialResult(NamedTuple):
    """A fitted model and how it ranked its test rows."""

    model: PipelineModel
    test_rows: int
    pr_auc: float
    precision_at_top_share: float
    recall_at_top_share: float

    @property
    def metrics(self) -> tuple[float, float, float]:
        return self.pr_auc, self.precision_at_top_share, self.recall_at_top_share


def build_holdout_trial(
    split_rows: DataFrame, encoder: Encoder, settings: Boosting
) -> Trial:
    """Train on one side of a split and test on the other."""
    return Trial(
        splits.part(split_rows, splits.TRAIN),
        splits.part(split_rows, splits.HOLDOUT),
        encoder,
        settings,
    )


def evaluate_trials(
    trials: Sequence[Trial],
    models: Sequence[PipelineModel],
    label: str,
    top_share: float,
) -> list[TrialResult]:
    """Measure each trial's model on its test rows."""
    scored = (
        boosting.with_score(trial.test, model).select(
            F.lit(number).alias("trial"), "score", label
        )
        for number, (trial, model) in enumerate(zip(trials, models, strict=True))
    )
    measured = evaluate(
        reduce(DataFrame.unionByName, scored), ["trial"], top_share, label
    )
    rows = sorted(measured.select("trial", "members", *METRICS).collect())
    return [
        TrialResult(model, *row[1:]) for model, row in zip(models, rows, strict=True)
    ]


def run_trials(
    trials: Sequence[Trial], label: str, settings: Settings
) -> list[TrialResult]:
    """Fit and measure every trial. A single fit waits on many short jobs, so the fits run concurrently."""
    if not trials:
        return []
    fits = (partial(trial.fit, label, settings.seed) for trial in trials)
    models = run_concurrently(
        trials[0].train.sparkSession, *fits, at_once=settings.parallel_fits
    )
    return evaluate_trials(trials, models, label, settings.top_share)


def cross_validate(
    train: DataFrame,
    label: str,
    encoder: Encoder,
    candidates: Sequence[Boosting],
    folds: int,
    settings: Settings,
) -> list[list[float]]:
    """For each candidate, the average precision of each stratified fold under a model of the other folds."""
    folded = materialize(splits.with_fold(train, label, folds, settings.seed))
    trials = [
        Trial(
            folded.filter(F.col("fold") != fold),
            folded.filter(F.col("fold") == fold),
            encoder,
            candidate,
        )
        for candidate in candidates
        for fold in range(folds)
    ]
    scores = [outcome.pr_auc for outcome in run_trials(trials, label, settings)]
    return [scores[start : start + folds] for start in range(0, len(scores), folds)]
