"""Build the retention report from stored results."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal
from holdfast.operators import labels, reporting
from holdfast.operators.model_records import parse_metric_history
from holdfast.plans.inputs import Day, Inputs
from holdfast.plans.snapshots import serve_features, store_features, store_training_set
from holdfast.runtime import run_concurrently, materialize, new_scratch_path
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import catalog
from holdfast.sources.store import DatedResult, Store, Table

log = logging.getLogger(__name__)

TOP_FEATURE_COUNT = 5


class Report(NamedTuple):
    """The data and source dates for each report panel. A panel is empty if its job has not run."""

    snapshot_date: date
    figures: DataFrame
    cohorts: DatedResult
    outreach: DatedResult
    churn_factors: DatedResult


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = None,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the snapshot and training set, then return the latest stored headline metrics, tenure and plan mix."""
    inputs = Inputs(spark, data_dir, settings)
    result_store = Store(spark, store)
    snapshot_date = inputs.snapshot_date(as_of)
    snapshot = materialize(inputs.features(snapshot_date))
    run_concurrently(
        spark,
        lambda: store_features(result_store, snapshot, snapshot_date),
        lambda: store_training_set(
            result_store,
            labels.build_training_set(snapshot),
            snapshot_date,
            inputs.label_mode,
        ),
    )
    report = read_report(result_store, inputs.optional_table("run_metadata"))
    return report.figures.select(
        "section",
        "label",
        "value",
        date_literal(report.snapshot_date).alias("snapshot_date"),
    )


def stored_report(
    spark: SparkSession, store: str, *, export: str | None = None
) -> DataFrame:
    """Return the full report from stored results, one row per section and label, and export its contact list.

    Does not read raw data or modify the store. ``export`` is a new directory for the contact list CSV and defaults to
    a path in the cluster's shared scratch space.
    """
    report = read_report(Store(spark, store))
    export = export or new_scratch_path(spark, "contact-list")
    sorted_contacts = report.outreach.rows.coalesce(1).sortWithinPartitions("position")
    catalog.OUTREACH.writer(sorted_contacts).save(export)
    log.info("The contact list of %s is in %s.", report.outreach.day, export)

    def build_section(
        name: str,
        panel: DatedResult,
        label: str,
        value: str,
        position: str = "position",
    ) -> DataFrame:
        projected = panel.rows.selectExpr(
            f"{label} AS label", f"double({value}) AS value", f"{position} AS position"
        )
        return projected.select(
            F.lit(name).alias("section"),
            "*",
            date_literal(panel.day).alias("source_date"),
        )

    sections = (
        build_section(
            "cohort",
            report.cohorts,
            "cohort_month || '/' || attendance_month",
            "retention_rate",
            "bigint(NULL)",
        ),
        build_section("outreach", report.outreach, "member_id", "risk_score"),
        build_section("driver", report.churn_factors, "feature", "importance"),
    )
    metrics = report.figures.selectExpr(
        "section", "label", "value", "bigint(NULL) AS position", "source_date"
    )
    return reduce(DataFrame.unionByName, sections, metrics)


def read_report(store: Store, run_metadata: DataFrame | None = None) -> Report:
    """Assemble the report from the latest stored results. Only the feature snapshot is required.

    The report uses the latest training set's date, falling back to the snapshot date. A panel with no rows for its
    date uses the latest non-empty partition. Model metrics come from the latest ``run_metadata`` file, passed in or
    stored. If there are no such files, they come from the store's latest training run.
    """
    features = serve_features(store)

    def read_latest(table: Table) -> DatedResult:
        return store.serve(table) or DatedResult(features.day, store.empty(table))

    def read_panel(requested_date: date, *tables: Table) -> DatedResult:
        return store.serve_rows(*tables, wanted=requested_date) or DatedResult(
            requested_date, store.empty(tables[0])
        )

    if run_metadata is None and store.has(catalog.RUN_FILES):
        run_metadata = store.get(catalog.RUN_FILES)
    if run_metadata is None:
        latest_run = read_latest(catalog.MODEL_METADATA).rows
    else:
        latest_run = parse_metric_history(run_metadata).filter("is_latest")

    report_date, training = read_latest(catalog.TRAINING)
    rate_date = F.when(F.col("label") == "positive_rate", date_literal(report_date))
    headline_metrics = reporting.build_headline_metrics(
        training, latest_run
    ).withColumn("source_date", rate_date)
    counts = reporting.count_members_by_section(features.rows).withColumn(
        "source_date", date_literal(features.day)
    )
    importances = read_panel(
        report_date, catalog.IMPORTANCE, catalog.ARCHIVED_IMPORTANCE
    )
    return Report(
        snapshot_date=report_date,
        figures=headline_metrics.unionByName(counts),
        cohorts=read_panel(features.day, catalog.COHORTS),
        outreach=read_panel(
            report_date, catalog.OUTREACH, catalog.OUTREACH_FROM_SCORES
        ),
        churn_factors=importances._replace(
            rows=importances.rows.filter(F.col("position") <= TOP_FEATURE_COUNT)
        ),
    )
