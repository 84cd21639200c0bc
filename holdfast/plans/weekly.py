"""Resumable weekly pipeline from raw exports to the contact list.

Each stage reads its upstream outputs from the store, writes its own under the snapshot date, then creates an empty
marker file ``run_log/snapshot_date=<date>/<stage>.<attempt>``. No other state is persisted between attempts.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal
from holdfast.operators import features, labels
from holdfast.operators.cohorts import cohort_matrix
from holdfast.operators.roster import build_current_roster
from holdfast.plans import contacts, modelling, snapshots
from holdfast.plans.inputs import Day, Inputs
from holdfast.runtime import materialize
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog, files
from holdfast.sources.models import load_churn_model
from holdfast.sources.store import Store, Table

log = logging.getLogger(__name__)

RUN_LOG = "run_log"

# Maps each stage to its output table, in execution order.
STAGES = {
    "attendance_ingest": catalog.CHECKINS,
    "roster_ingest": catalog.ROSTER,
    "feature_snapshot": catalog.FEATURES,
    "cohort_retention": catalog.COHORTS,
    "training_set": catalog.TRAINING,
    "train_and_evaluate": catalog.MODEL_METADATA,
    "model_feature_importance": catalog.IMPORTANCE,
    "outreach_list": catalog.OUTREACH,
}


def weekly_retention_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    stop_after: str | None = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the weekly pipeline, skipping completed stages, and return each stage's row count and attempt number.

    ``stop_after`` names the last stage to run. A later run on the same store resumes from the next stage.
    """
    attempt = WeeklyAttempt(
        Inputs(spark, data_dir, settings), Store(spark, store), as_of
    )
    attempt.run(stop_after)
    return attempt.summary()


class WeeklyAttempt:
    """A single pipeline attempt for one snapshot date, with one method per entry in ``STAGES``."""

    def __init__(self, inputs: Inputs, store: Store, as_of: Day = None):
        self.inputs = inputs
        self.settings = inputs.settings
        self.store = store
        self.day: date = inputs.snapshot_date(as_of)

    def finished(self) -> dict[str, int]:
        """Map completed stages to the attempt that ran them, stopping at the first stage that needs to run.

        A stage needs to run if its output is incomplete or older than the previous stage's output.
        """
        entries = self._run_log()
        completed = {}
        upstream_attempt = 1
        for stage, table in STAGES.items():
            attempt = max(
                (number for name, number in entries if name == stage), default=0
            )
            if attempt < upstream_attempt or not self.store.has(table, self.day):
                break
            completed[stage] = upstream_attempt = attempt
        return completed

    def run(self, stop_after: str | None = None) -> None:
        """Run the pending stages in order, up to and including ``stop_after``."""
        stage_names = list(STAGES)
        run_log_dir = self.store.path(RUN_LOG, self.day)
        completed = self.finished()
        attempt = max((number for _, number in self._run_log()), default=0) + 1
        for stage in stage_names[
            len(completed) : stage_names.index(stop_after or stage_names[-1]) + 1
        ]:
            log.info("Attempt %d for %s: %s", attempt, self.day, stage)
            getattr(self, stage)()
            files.touch(self.store.spark, f"{run_log_dir}/{stage}.{attempt}")

    def summary(self) -> DataFrame:
        """Return one row per completed stage, with the row count of its stored output."""
        counts = (
            self._stored(STAGES[stage]).agg(
                F.lit(stage).alias("stage"),
                date_literal(self.day).alias("snapshot_date"),
                F.count("*").alias("row_count"),
                F.lit(attempt).cast("long").alias("attempt"),
            )
            for stage, attempt in self.finished().items()
        )
        return reduce(DataFrame.unionByName, counts)

    def attendance_ingest(self) -> None:
        self.store.put(catalog.CHECKINS, self.inputs.checkins, self.day)

    def roster_ingest(self) -> None:
        earliest_checkins = self._totals.select(
            "member_id", F.col("first_seen").alias("class_ts")
        )
        self.store.put(
            catalog.ROSTER,
            build_current_roster(self.inputs.memberships, earliest_checkins),
            self.day,
        )

    def feature_snapshot(self) -> None:
        snapshots.store_features(
            self.store, features.select_snapshot(self._profiles), self.day
        )

    def cohort_retention(self) -> None:
        self.store.put(catalog.COHORTS, cohort_matrix(self._profiles), self.day)

    def training_set(self) -> None:
        training = labels.build_training_set(self._stored(catalog.FEATURES))
        snapshots.store_training_set(
            self.store, training, self.day, self.inputs.label_mode
        )

    def train_and_evaluate(self) -> None:
        modelling.train(
            self.store, self._stored(catalog.TRAINING), self.day, self.settings
        )

    def model_feature_importance(self) -> None:
        modelling.store_importance(self.store, self._model, self.day)

    def outreach_list(self) -> None:
        contacts.store_outreach(
            self.store,
            self._model,
            self._stored(catalog.TRAINING),
            self.day,
            self.settings,
        )

    def _run_log(self) -> list[tuple[str, int]]:
        marker_names = files.children(
            self.store.spark, self.store.path(RUN_LOG, self.day)
        )
        return [
            (stage, int(attempt))
            for stage, _, attempt in (name.partition(".") for name in marker_names)
        ]

    def _stored(self, table: Table) -> DataFrame:
        return self.store.get(table, self.day)

    @cached_property
    def _totals(self) -> DataFrame:
        """Per-member check-in aggregates, computed in one scan and reused for missing join dates and for profiles."""
        return materialize(
            features.member_totals(
                self._stored(catalog.CHECKINS), self.day, self.settings.activity
            )
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        checkins = self._stored(catalog.CHECKINS)
        roster = self._stored(catalog.ROSTER)
        return materialize(
            features.member_profiles(
                checkins, roster, self.day, self.settings.activity, self._totals
            )
        )

    @cached_property
    def _model(self) -> PipelineModel | None:
        return load_churn_model(self.store, self.day)
