"""Jobs that incrementally update a stored result from the historical data in a data directory.

When rerun against the same store, a job resumes where it stopped and processes only new rows. The store can also be
updated from live data using the classes in ``holdfast.streaming``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.roster import first_checkins
from holdfast.plans.inputs import Day, Inputs, as_date
from holdfast.plans.modelling import train_from_raw
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog, raw
from holdfast.sources.deliveries import Feed, split_into_loads
from holdfast.sources.models import load_churn_model
from holdfast.sources.store import Store
from holdfast.streaming import alerts, counts, ingest, members, merges
from holdfast.streaming.runner import replay


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load: Day = None,
    batches: int = 3,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load check-ins received before ``first_load``, merge the rest in batches, and report whose features changed.

    For a new store, ``first_load`` defaults to two weeks before the snapshot cap.
    """
    inputs = Inputs(spark, data_dir, settings)
    result_store = Store(spark, store)
    snapshot_cap = settings.snapshot_cap
    loads = split_into_loads(
        result_store,
        _attendance(inputs),
        as_date(first_load) or snapshot_cap - timedelta(weeks=2),
        batches,
    )
    if not result_store.has(merges.REFRESHED_FEATURES, loads.first_date):
        initial_refresh = merges.FeatureRefresh(
            result_store, loads.first_date, settings
        )
        initial_refresh.merge(loads.first, 0)
        initial_refresh.publish(loads.first_date)

    refresh = merges.FeatureRefresh(result_store, snapshot_cap, settings)
    for batch_id, batch_df in enumerate(loads.later, 1):
        refresh.merge(batch_df, batch_id)
    return refresh.publish(snapshot_cap, since_batch=0)


def roster_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load: Day = None,
    batches: int = 3,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load roster rows received before ``first_load``, upsert the rest in batches, and report new or updated members.

    For a new store, ``first_load`` defaults to the start of the quarter containing the snapshot cap.
    """
    inputs = Inputs(spark, data_dir, settings)
    result_store = Store(spark, store)
    snapshot_cap = settings.snapshot_cap
    quarter_start = date(
        snapshot_cap.year, snapshot_cap.month - (snapshot_cap.month - 1) % 3, 1
    )
    loads = split_into_loads(
        result_store,
        _build_memberships_feed(inputs),
        as_date(first_load) or quarter_start,
        batches,
    )
    roster_merge = merges.RosterMerge(
        result_store, materialize(first_checkins(inputs.checkins)), settings
    )
    if not result_store.has(merges.MERGED_ROSTER, loads.first_date):
        roster_merge.merge(loads.first, 0)
        roster_merge.publish(loads.first_date)
    for batch_id, batch_df in enumerate(loads.later, 1):
        roster_merge.merge(batch_df, batch_id)
    return roster_merge.publish(since_batch=0)


def stream_checkin_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream check-ins into clean and quarantine tables exactly once, and count the rows received each day."""
    return replay(
        ingest.CheckinIngest(Store(spark, store), settings),
        _attendance(Inputs(spark, data_dir, settings)),
    )


def stream_roster_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert streamed membership records into the roster, keeping one row per member."""
    inputs = Inputs(spark, data_dir, settings)
    job = ingest.RosterStream(
        Store(spark, store), materialize(first_checkins(inputs.checkins)), settings
    )
    return replay(job, _build_memberships_feed(inputs))


def stream_member_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each member's recency, frequency and tenure as of the snapshot cap from the check-in stream."""
    job = members.MemberFeatures(Store(spark, store), settings.snapshot_cap, settings)
    return replay(job, _attendance(Inputs(spark, data_dir, settings)))


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the churn model once, then rescore members whenever streamed check-ins change their features."""
    inputs = Inputs(spark, data_dir, settings)
    result_store = Store(spark, store)
    snapshot_date = inputs.snapshot_date()
    table_builders = {
        catalog.MODEL_METADATA: lambda: train_from_raw(
            inputs, snapshot_date, result_store
        ),
        catalog.ROSTER: lambda: result_store.put(
            catalog.ROSTER, inputs.roster, snapshot_date
        ),
    }
    run_concurrently(
        spark,
        *(
            build
            for table, build in table_builders.items()
            if not result_store.has(table, snapshot_date)
        ),
    )
    job = members.ChurnScoring(
        result_store,
        snapshot_date,
        load_churn_model(result_store, snapshot_date),
        result_store.get(catalog.ROSTER, snapshot_date),
        settings,
    )
    return replay(job, _attendance(inputs))


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each member's latest score and risk tier from the score stream, and flag members whose tier increased."""
    return replay(
        members.LatestRisk(Store(spark, store)),
        _build_scores_feed(Inputs(spark, data_dir, settings)),
    )


def stream_daily_attendance(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count visits per day and class type from the stream, and quarantine rows that arrive more than a week late."""
    return replay(
        counts.DailyAttendance(Store(spark, store), settings),
        _attendance(Inputs(spark, data_dir, settings)),
    )


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the cohort retention matrix for the current roster from the check-in stream."""
    inputs = Inputs(spark, data_dir, settings)
    roster_df = materialize(inputs.roster.select("member_id", "member_since"))
    return replay(
        counts.CohortRetention(Store(spark, store), roster_df, settings),
        _attendance(inputs),
    )


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise an alert for each long absence, close it when the member returns, and correct it for late-arriving data."""
    job = alerts.InactivityAlerts(Store(spark, store), settings.snapshot_cap, settings)
    return replay(job, _attendance(Inputs(spark, data_dir, settings)))


def stream_at_risk_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join the score and check-in streams to alert staff when a member at very high risk returns."""
    inputs = Inputs(spark, data_dir, settings)
    return replay(
        alerts.AtRiskReturns(Store(spark, store), settings),
        _build_scores_feed(inputs),
        _attendance(inputs),
    )


def _build_feed(
    inputs: Inputs, name: str, df: DataFrame, arrival: str = "received_at"
) -> Feed:
    return Feed(
        name, df, arrival, raw.find_landing_dir(inputs.spark, inputs.folder, name)
    )


def _attendance(inputs: Inputs) -> Feed:
    return _build_feed(inputs, "attendance", inputs.table("attendance"))


def _build_memberships_feed(inputs: Inputs) -> Feed:
    return _build_feed(inputs, "memberships", inputs.raw_memberships)


def _build_scores_feed(inputs: Inputs) -> Feed:
    return _build_feed(
        inputs, "external_scores", inputs.table("external_scores"), arrival="scored_on"
    )
