"""Jobs that process archived model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import model_records
from holdfast.plans.inputs import Inputs
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog
from holdfast.sources.store import Store


def run_metadata_read(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the JSON metadata of past model runs into a metric history and flag the latest run.

    If ``store`` is set, also persist the files there for ``stored_report``.
    """
    runs = Inputs(spark, data_dir, settings).table("run_metadata")
    return model_records.parse_metric_history(
        Store(spark, store).put(catalog.RUN_FILES, runs) if store else runs
    )


def feature_slot_map(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each archived model's encoded input slots to their names and source features."""
    slots = model_records.map_slots_to_features(
        Inputs(spark, data_dir, settings).table("model_archive")
    )
    return slots.select("trained_on", "slot_index", "slot_name", "feature")


def importance_by_feature(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate each archived model's slot weights by feature and store the result by training date."""
    importances = model_records.aggregate_feature_importances(
        Inputs(spark, data_dir, settings).table("model_archive")
    )
    return Store(spark, store).put_dates(
        catalog.ARCHIVED_IMPORTANCE, importances, dated_by="trained_on"
    )


def top_drivers(
    spark: SparkSession, data_dir: str, *, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top churn drivers for each weekly report. Dates without a model fall back to the latest model."""
    importances = model_records.aggregate_feature_importances(
        Inputs(spark, data_dir, settings).table("model_archive")
    )
    return model_records.get_top_features(importances, settings.weekly_dates(), count)
