"""Metrics for the retention report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECTIONS = {"tenure": "tenure_bucket", "plan": "plan_norm"}
HEADLINE_METRICS = ("pr_auc", "precision_at_top_share")


def count_members_by_section(features: DataFrame) -> DataFrame:
    """Count members, including staff, per tenure bucket and per plan class as ``section``, ``label`` and ``value``."""
    labels = (
        F.coalesce(column, F.lit("Unknown")).alias(section)
        for section, column in SECTIONS.items()
    )
    unpivoted = features.select(*labels).unpivot([], list(SECTIONS), "section", "label")
    return unpivoted.groupBy("section", "label").agg(
        F.count("*").cast("double").alias("value")
    )


def build_headline_metrics(training_set: DataFrame, model_run: DataFrame) -> DataFrame:
    """Return the positive rate and one model run's metrics as report rows. An empty input yields null values."""
    positive_rate = training_set.agg(
        F.lit("positive_rate").alias("label"), F.avg("churned").alias("value")
    )
    metrics = model_run.agg(*(F.max(name).alias(name) for name in HEADLINE_METRICS))
    kpis = positive_rate.unionByName(
        metrics.unpivot([], HEADLINE_METRICS, "label", "value")
    )
    return kpis.select(F.lit("kpi").alias("section"), "label", "value")
