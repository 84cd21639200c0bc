"""Jobs that build, write and read date-partitioned snapshots of member features and labels."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal
from holdfast.operators import features, labels, panels
from holdfast.operators.cohorts import cohort_matrix
from holdfast.plans.inputs import Day, Inputs, as_date
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import DEFAULTS, Settings, dates_between
from holdfast.sources import catalog
from holdfast.sources.store import DatedResult, Store

log = logging.getLogger(__name__)

LATEST = "latest"


def feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write member features (recency, frequency, tenure and plan) and the cohort matrix for the snapshot date."""
    inputs = Inputs(spark, data_dir, settings)
    snapshot_date = inputs.snapshot_date(as_of)
    return _store_features_and_cohorts(
        Store(spark, store), inputs.profiles(snapshot_date), snapshot_date
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the share of each join-month cohort that attended in each calendar month."""
    inputs = Inputs(spark, data_dir, settings)
    snapshot_date = inputs.snapshot_date(as_of)
    return Store(spark, store).put(
        catalog.COHORTS, cohort_matrix(inputs.profiles(snapshot_date)), snapshot_date
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the churn-labelled snapshot, excluding staff, along with that date's features and cohort matrix."""
    inputs = Inputs(spark, data_dir, settings)
    result_store = Store(spark, store)
    snapshot_date = inputs.snapshot_date(as_of)
    snapshot = _store_features_and_cohorts(
        result_store, inputs.profiles(snapshot_date), snapshot_date
    )
    return store_training_set(
        result_store,
        labels.build_training_set(snapshot),
        snapshot_date,
        inputs.label_mode,
    )


def training_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: int = 12,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise recent weekly training sets: row count, positive count and whether a model can be fitted."""
    inputs = Inputs(spark, data_dir, settings)
    training = labels.build_training_set(inputs.snapshots(settings.weekly_dates(weeks)))
    return labels.summarise_snapshots(training, inputs.label_mode)


def stored_snapshots(
    spark: SparkSession, store: str, *, requests: Sequence[str] = (LATEST,)
) -> DataFrame:
    """Return the main features of the requested snapshots, reading only from the store.

    Each request is ``latest`` or a date. A date that is not stored falls back to the latest snapshot.
    """
    result_store = Store(spark, store)

    def read_snapshot(request: str) -> DataFrame:
        snapshot = serve_features(
            result_store, None if request == LATEST else as_date(request)
        )
        return snapshot.rows.select(
            F.lit(request).alias("request"),
            "member_id",
            date_literal(snapshot.day).alias("snapshot_date"),
            *(
                "last_checkin",
                "days_since_last_checkin",
                "attend_recent_28",
                "lifetime_attend",
            ),
            *("class_type_share_endurance", "plan_norm", "last_name"),
        )

    return reduce(DataFrame.unionByName, map(read_snapshot, requests))


def weekly_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: Day = None,
    last: Day = None,
    rebuild: bool = False,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill labelled weekly snapshots from ``first`` to ``last`` (a quarter by default) in one check-in scan.

    Complete partitions are skipped unless ``rebuild`` is set, so a restart only builds the missing ones.
    """
    inputs = Inputs(spark, data_dir, settings)
    result_store = Store(spark, store)
    default_dates = settings.weekly_dates()
    dates = dates_between(
        as_date(first) or default_dates[0], as_date(last) or default_dates[-1], 7
    )
    if pending_dates := [
        day
        for day in dates
        if rebuild or not result_store.has(catalog.WEEKLY_SNAPSHOTS, day)
    ]:
        labelled = labels.with_churn_label(inputs.snapshots(pending_dates))
        result_store.put_dates(
            catalog.WEEKLY_SNAPSHOTS, labelled, expected=pending_dates
        )
    return result_store.get_dates(catalog.WEEKLY_SNAPSHOTS, dates)


def point_in_time_training_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a year of snapshots with forward-looking labels, each using only the check-ins ingested by its date."""
    inputs = Inputs(spark, data_dir, settings)
    dates = settings.panel_dates()
    snapshots = panels.build_point_in_time_snapshots(
        inputs.checkins, inputs.memberships, dates, settings.activity
    )
    training = labels.build_training_set(snapshots)
    labelled = labels.with_forward_label(
        training, settings.lookahead_days, settings.min_recent_checkins
    )
    return Store(spark, store).put_dates(
        catalog.TRAINING_PANEL, labelled, expected=dates
    )


def late_checkin_restatement(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find members whose past weekly snapshot values would change on a rerun due to late-arriving check-ins."""
    return panels.compute_restatements(
        Inputs(spark, data_dir, settings).checkins,
        settings.weekly_dates(),
        settings.activity,
    )


def store_features(store: Store, snapshot: DataFrame, snapshot_date: date) -> DataFrame:
    """Validate a materialized snapshot, then write it as Parquet and as human-readable CSV."""
    features.validate_snapshot(snapshot)
    writes = (
        partial(store.put, table, snapshot, snapshot_date)
        for table in (catalog.FEATURES, catalog.FEATURES_CSV)
    )
    return run_concurrently(store.spark, *writes)[0]


def store_training_set(
    store: Store, training: DataFrame, snapshot_date: date, label_mode: str
) -> DataFrame:
    """Validate and write a training set, and log and store its label summary."""
    counts = labels.validate_labels(training)
    log.info(
        "Labelled %d members for %s: mode %s, positive rate %.3f",
        counts.rows,
        snapshot_date,
        label_mode,
        counts.positive_rate,
    )
    stored_training, _ = run_concurrently(
        store.spark,
        lambda: store.put(catalog.TRAINING, training, snapshot_date),
        lambda: store.put_record(
            catalog.LABEL_REPORT,
            (label_mode, counts.rows, counts.positive_rate),
            snapshot_date,
        ),
    )
    return stored_training


def serve_features(store: Store, requested_date: date | None = None) -> DatedResult:
    """Read the snapshot for ``requested_date``, falling back to the latest. Uses CSV only if no Parquet exists."""
    snapshot = store.serve(
        catalog.FEATURES, catalog.FEATURES_CSV, wanted=requested_date
    )
    if snapshot is None:
        raise FileNotFoundError(
            f"No feature snapshot is stored in {store.root}. Run feature_snapshot first."
        )
    return snapshot


def _store_features_and_cohorts(
    store: Store, profiles: DataFrame, snapshot_date: date
) -> DataFrame:
    profiles = materialize(profiles)
    snapshot, _ = run_concurrently(
        store.spark,
        lambda: store_features(
            store, features.select_snapshot(profiles), snapshot_date
        ),
        lambda: store.put(catalog.COHORTS, cohort_matrix(profiles), snapshot_date),
    )
    return snapshot
