"""Jobs that build and backtest outreach contact lists."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_tier
from holdfast.functions.times import date_literal
from holdfast.ml.boosting import with_score
from holdfast.operators import labels, outreach, panels
from holdfast.operators.features import MODEL_INPUTS
from holdfast.operators.scores import (
    compute_top_share_cutoffs,
    deduplicate_finite_scores,
)
from holdfast.plans.inputs import Day, Inputs, as_date
from holdfast.plans.modelling import train_from_raw
from holdfast.runtime import distinct_dates, materialize
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog
from holdfast.sources.models import (
    CHURN_MODEL,
    latest_model_date,
    load_churn_model,
    load_model,
)
from holdfast.sources.store import Store

log = logging.getLogger(__name__)


def outreach_list(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the churn model, then write a contact list of lapsing members ranked by churn score."""
    results = Store(spark, store)
    run = train_from_raw(
        Inputs(spark, data_dir, settings), as_of, results, also=outreach.NAME_COLUMNS
    )
    return store_outreach(
        results, load_churn_model(results, run.day), run.rows, run.day, settings
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    model_date: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score all non-staff members with a saved model, without retraining, and write the scores and contact list.

    Uses the model for ``model_date``, which must exist if specified. Defaults to the latest model on or before the
    snapshot date; if there is none, logs a warning, writes nothing and returns an empty DataFrame.
    """
    inputs = Inputs(spark, data_dir, settings)
    results = Store(spark, store)
    day = inputs.snapshot_date(as_of)
    if trained_on := as_date(model_date) or latest_model_date(results, day):
        scores = _store_scores_and_list(
            results, trained_on, inputs.training(day), day, settings
        )
    else:
        log.warning(
            "%s holds no model dated %s or earlier. Run train_and_evaluate first.",
            results.root,
            day,
        )
        scores = results.empty(catalog.CHURN_SCORES)
    return scores.select(
        *scores.columns[:2],
        date_literal(day).alias("snapshot_date"),
        *scores.columns[2:],
    )


def outreach_from_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a contact list for each scoring date in the external scores table."""
    inputs = Inputs(spark, data_dir, settings)
    raw_scores = inputs.table("external_scores")
    dates = distinct_dates(raw_scores, "scored_on")
    candidates = _get_scored_candidates(inputs.snapshots(dates), raw_scores, settings)
    contact_lists = outreach.build_contact_lists(
        candidates, ["scored_on"], settings.outreach.size
    )
    return Store(spark, store).put_dates(
        catalog.OUTREACH_FROM_SCORES, contact_lists, "scored_on", expected=dates
    )


def outreach_rotation(
    spark: SparkSession,
    data_dir: str,
    *,
    first: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a contact list per scoring date with a per-member cooldown, and write the lists to the contact log.

    If ``first`` is set, only dates on or after it are recomputed. Earlier log entries still count toward the cooldown.
    """
    inputs = Inputs(spark, data_dir, settings)
    results = Store(spark, store)
    policy = settings.outreach
    raw_scores = inputs.table("external_scores")
    dates = [
        day
        for day in distinct_dates(raw_scores, "scored_on")
        if day >= (as_date(first) or day)
    ]
    candidates = _get_scored_candidates(inputs.snapshots(dates), raw_scores, settings)
    contacts = outreach.select_contacts_with_cooldown(
        candidates, _load_recent_contacts(results, dates, policy.rest_days), policy
    )
    return results.put_dates(catalog.CONTACT_LOG, contacts, "scored_on", expected=dates)


def outreach_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest contact lists by comparing the churn and return rates of listed and unlisted eligible members."""
    inputs = Inputs(spark, data_dir, settings)
    lookahead = settings.lookahead_days
    raw_scores = inputs.table("external_scores")
    dates = [
        day
        for day in distinct_dates(raw_scores, "scored_on")
        if day <= settings.today - timedelta(lookahead)
    ]
    visits_by_slice = materialize(
        panels.aggregate_visits_by_slice(
            inputs.checkins, dates, settings.activity, lookahead_days=lookahead
        )
    )
    snapshots = panels.build_snapshot_panel(
        visits_by_slice, inputs.memberships, dates, settings.activity
    )
    candidates = materialize(_get_scored_candidates(snapshots, raw_scores, settings))
    visitors = panels.get_lookahead_visitors(visits_by_slice, dates, lookahead)
    return outreach.backtest(candidates, visitors, settings.outreach.size, lookahead)


def store_outreach(
    store: Store,
    model: PipelineModel | None,
    training_df: DataFrame,
    day: date,
    settings: Settings,
) -> DataFrame:
    """Score a training set's eligible members and write the contact list, which is empty if there is no model."""
    scored_df = with_score(
        outreach.eligible(training_df, settings.outreach), model
    ).filter(F.lit(model is not None))
    return store.put(
        catalog.OUTREACH, _build_contact_list(scored_df, day, settings), day
    )


def _build_contact_list(
    candidates: DataFrame, day: date, settings: Settings
) -> DataFrame:
    dated_candidates = candidates.withColumn("scored_on", date_literal(day))
    return outreach.build_contact_lists(
        dated_candidates, ["scored_on"], settings.outreach.size
    )


def _store_scores_and_list(
    store: Store,
    trained_on: date,
    training_df: DataFrame,
    day: date,
    settings: Settings,
) -> DataFrame:
    members = training_df.select(
        "member_id", "churned", *MODEL_INPUTS, *outreach.NAME_COLUMNS
    )
    scored_df = with_score(members, load_model(store, CHURN_MODEL, trained_on))
    scored_df = materialize(scored_df.withColumn("scored_on", date_literal(day)))
    contact_list = materialize(
        _build_contact_list(
            outreach.eligible(scored_df, settings.outreach), day, settings
        )
    )
    positions = contact_list.select(
        "member_id", F.col("position").alias("outreach_position")
    )
    enriched_df = (
        scored_df.join(
            F.broadcast(compute_top_share_cutoffs(scored_df, settings.top_share)),
            "scored_on",
        )  # Single row
        .join(
            F.broadcast(positions), "member_id", "left"
        )  # Bounded by the contact list size
        .withColumns(
            {
                "model_date": date_literal(trained_on),
                "risk_tier": risk_tier(F.col("score")),
                "in_top_share": F.col("score") >= F.col("cutoff"),
            }
        )
    )
    scores = store.put(catalog.CHURN_SCORES, enriched_df, day)
    store.put(catalog.OUTREACH, contact_list, day)
    return scores


def _get_scored_candidates(
    snapshots: DataFrame, raw_scores: DataFrame, settings: Settings
) -> DataFrame:
    members = outreach.eligible(labels.build_training_set(snapshots), settings.outreach)
    dated_candidates = members.withColumnRenamed("snapshot_date", "scored_on")
    return dated_candidates.join(
        deduplicate_finite_scores(raw_scores), ["member_id", "scored_on"]
    )


def _load_recent_contacts(
    store: Store, dates: Sequence[date], cooldown_days: int
) -> DataFrame:
    log_dates = [
        day
        for day in store.dates(catalog.CONTACT_LOG)
        if dates and 0 < (dates[0] - day).days < cooldown_days
    ]
    return store.get_dates(catalog.CONTACT_LOG, log_dates).withColumnRenamed(
        "snapshot_date", "scored_on"
    )
