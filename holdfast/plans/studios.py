"""Jobs that process CSV uploads from independent studios. Data errors are isolated to the folder they occur in."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_tier
from holdfast.ml import boosting, splits, trials
from holdfast.operators import labels, outreach, uploads
from holdfast.operators.cleaning import clean_checkins, clean_memberships
from holdfast.operators.features import MODEL_INPUTS
from holdfast.operators.roster import build_current_roster
from holdfast.plans.inputs import Inputs
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog
from holdfast.sources.headers import ATTENDANCE, MEMBERS
from holdfast.sources.models import STUDIO_MODEL, save_model
from holdfast.sources.store import Store

log = logging.getLogger(__name__)

UNLABELLED = "unlabelled"


def export_header_map(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each canonical field to its source column in every uploaded file."""
    files = _read_export_files(spark, data_dir, settings)
    return uploads.build_header_map(files, ATTENDANCE).unionByName(
        uploads.build_header_map(files, MEMBERS)
    )


def export_folder_check(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each folder's validation status and failure reason, and write rejected folders with their headers."""
    files = _read_export_files(spark, data_dir, settings)
    folders = _validate_folders(Store(spark, store), files, _checkins(files, settings))
    return folders.select("folder_id", "verdict", "missing_columns", "has_roster")


def export_attendance_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load cleaned check-ins from all folders into one table, and record files missing a required column."""
    files = _read_export_files(spark, data_dir, settings)
    result_store = Store(spark, store)
    checkins, _ = run_concurrently(
        spark,
        lambda: result_store.put(catalog.STUDIO_CHECKINS, _checkins(files, settings)),
        lambda: result_store.put(
            catalog.REJECTED_ATTENDANCE_FILES,
            uploads.find_invalid_files(files, ATTENDANCE),
        ),
    )
    return checkins


def export_roster_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load cleaned rosters from all folders into one table, and record files missing an ID column."""
    files = _read_export_files(spark, data_dir, settings)
    result_store = Store(spark, store)
    rosters = build_current_roster(
        _parse_memberships(files, settings),
        _checkins(files, settings),
        uploads.FOLDER_MEMBER_KEY,
    )
    stored_rosters, _ = run_concurrently(
        spark,
        lambda: result_store.put(catalog.STUDIO_ROSTERS, rosters),
        lambda: result_store.put(
            catalog.REJECTED_ROSTER_FILES, uploads.find_invalid_files(files, MEMBERS)
        ),
    )
    return stored_rosters


def export_training_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write labelled features for every valid folder, each with its own snapshot date and optional roster."""
    result_store = Store(spark, store)
    return result_store.put(
        catalog.STUDIO_TRAINING,
        _build_training_sets(
            result_store, _read_export_files(spark, data_dir, settings), settings
        ),
    )


def export_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and evaluate a shared churn model, then write every studio's scores and contact list.

    The train/test split is grouped by studio, so the metrics measure performance on unseen studios. Studios without a
    roster have no labels: they are scored but excluded from training and evaluation.
    """
    result_store = Store(spark, store)
    key_columns = list(uploads.FOLDER_MEMBER_KEY)
    training = _build_training_sets(
        result_store, _read_export_files(spark, data_dir, settings), settings
    )
    members = materialize(
        training.select(
            *key_columns, "label_mode", "churned", *MODEL_INPUTS, *outreach.NAME_COLUMNS
        )
    )
    has_labels = F.col("label_mode") == labels.ROSTER_MODE
    labelled = splits.with_group_split(
        members.filter(has_labels), "folder_id", settings.holdout_share, settings.seed
    )
    model = _train_shared_model(result_store, labelled, settings)

    all_members = labelled.unionByName(
        members.filter(~has_labels).withColumn("split", F.lit(UNLABELLED))
    )
    scored = materialize(boosting.with_score(all_members, model))
    candidates = outreach.eligible(scored, settings.outreach).filter(
        F.col("score").isNotNull()
    )
    contact_lists = outreach.build_contact_lists(
        candidates, ["folder_id"], settings.outreach.size
    )
    positions = result_store.put(catalog.STUDIO_OUTREACH, contact_lists).select(
        *key_columns, F.col("position").alias("outreach_position")
    )
    enriched_scores = scored.join(positions, key_columns, "left").withColumn(
        "risk_tier", risk_tier(F.col("score"))
    )
    return result_store.put(catalog.STUDIO_SCORES, enriched_scores)


def _train_shared_model(
    store: Store, labelled: DataFrame, settings: Settings
) -> PipelineModel | None:
    """Fit, evaluate and save the model. Return ``None`` if either class has too few training examples."""
    examples = labelled.withColumn(
        "member_id", F.concat_ws("/", *uploads.FOLDER_MEMBER_KEY)
    )
    trial = trials.build_holdout_trial(
        examples, boosting.build_default_encoder(), settings.boosting
    )
    counts = labels.count_labels(trial.train)
    test_count = trial.test.count()
    snapshot_date = settings.snapshot_cap
    model, metrics = None, trials.NO_METRICS
    if counts.trainable:
        model = trial.fit("churned", settings.seed)
        save_model(store, STUDIO_MODEL, model, snapshot_date)
        if test_count:
            metrics = trials.evaluate_trials(
                [trial], [model], "churned", settings.top_share
            )[0].metrics
    else:
        log.warning(
            "No shared model: %d of the %d members to train on churned.",
            counts.positives,
            counts.rows,
        )
    store.put_record(
        catalog.STUDIO_METADATA,
        (snapshot_date, boosting.MODEL_TYPE, counts.rows, test_count, *metrics),
        snapshot_date,
    )
    return model


def _build_training_sets(
    store: Store, files: DataFrame, settings: Settings
) -> DataFrame:
    checkins = store.put(catalog.STUDIO_CHECKINS, _checkins(files, settings))
    folders = _validate_folders(store, files, checkins)
    memberships = _parse_memberships(files, settings)
    return uploads.build_training_sets(
        folders, checkins, memberships, settings.snapshot_cap, settings.activity
    )


def _read_export_files(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Inputs(spark, data_dir, settings).table("export_files")


def _checkins(files: DataFrame, settings: Settings) -> DataFrame:
    return clean_checkins(
        uploads.parse_records(files, ATTENDANCE, settings.csv_null_tokens).drop(
            "file_position"
        ),
        settings,
    )


def _parse_memberships(files: DataFrame, settings: Settings) -> DataFrame:
    return clean_memberships(
        uploads.parse_records(files, MEMBERS, settings.csv_null_tokens), settings
    )


def _validate_folders(store: Store, files: DataFrame, checkins: DataFrame) -> DataFrame:
    folders = materialize(uploads.validate_folders(files, checkins))
    store.put(catalog.REJECTED_FOLDERS, folders.filter(F.col("verdict") != uploads.OK))
    return folders
