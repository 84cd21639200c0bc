"""Save and load fitted pipelines in a store, keyed by snapshot date."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel

from holdfast.sources import drafts
from holdfast.sources.catalog import MODEL_METADATA
from holdfast.sources.store import Store

CHURN_MODEL = "churn_model"
TUNED_MODEL = "tuned_model"
WIDE_MODEL = "wide_model"
STUDIO_MODEL = "studio_model"


def save_model(store: Store, name: str, model: PipelineModel, day: date) -> None:
    """Save the full pipeline (preprocessing and trees), replacing any existing model for ``day``."""
    with drafts.replacing(store.spark, store.path(name, day)) as staging_path:
        model.save(staging_path)


def load_model(store: Store, name: str, day: date) -> PipelineModel:
    """Load the committed model for ``day``."""
    if model_path := drafts.find_published_path(store.spark, store.path(name, day)):
        return PipelineModel.load(model_path)
    raise FileNotFoundError(f"No complete model is stored in {store.path(name, day)}.")


def load_churn_model(store: Store, day: date) -> PipelineModel | None:
    """Load the model from the last training run for ``day``, or return ``None`` if it had too little data to fit."""
    return load_model(store, CHURN_MODEL, day) if _was_fitted(store, day) else None


def latest_model_date(store: Store, max_date: date) -> date | None:
    """Return the latest date on or before ``max_date`` whose training run saved a churn model."""
    run_dates = (
        day for day in reversed(store.dates(MODEL_METADATA)) if day <= max_date
    )
    return next((day for day in run_dates if _was_fitted(store, day)), None)


def _was_fitted(store: Store, day: date) -> bool:
    return store.get(MODEL_METADATA, day).first().holdout_size is not None
