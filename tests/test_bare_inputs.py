"""Smoke test all jobs on minimal input: a single check-in, with all other tables empty."""

from functools import partial

import pytest

from holdfast.cli import discover_jobs
from holdfast.runtime import run_concurrently
from tests.support import SCHEMAS, at, write_tables

# Jobs that require both label classes, an external score or an uploaded file to produce output.
EMPTY_RESULTS = {
    *(
        "model_feature_importance",
        "permutation_importance",
        "member_risk_reasons",
        "outreach_list",
    ),
    *(
        "cross_validated_tuning",
        "wide_feature_model",
        "logistic_churn_baseline",
        "score_calibration",
    ),
    *(
        "bootstrap_pr_auc_interval",
        "outreach_rotation",
        "export_training_sets",
        "top_drivers",
        "cohort_retention",
    ),
}


@pytest.mark.parametrize(
    "time",
    ["2024-08-30", "2024-09-30 06:00:00"],
    ids=["before the snapshot", "after it"],
)
def test_all_jobs_succeed_on_minimal_input(spark, tmp_path, time):
    data_dir = write_tables(
        tmp_path,
        **{**dict.fromkeys(SCHEMAS, ()), "attendance": [("A", time, None, at(time))]}
    )

    def run_job(job):
        return job(spark, data_dir).collect()

    outputs = run_concurrently(
        spark, *(partial(run_job, job) for job in discover_jobs().values()), at_once=6
    )
    results = dict(zip(discover_jobs(), outputs, strict=True))
    assert not any(results[name] for name in EMPTY_RESULTS)
    assert [
        row.pr_auc
        for row in results["train_and_evaluate"] + results["forward_churn_backtest"]
    ] == [None] * 4
    assert all(
        row.score is None
        for row in results["score_members"] + results["stream_churn_scoring"]
    )
    expected_counts = {
        "feature_churn_correlations": 5,
        "feature_drift": 60,
        "engagement_forecast": 52,
    }
    assert {name: len(results[name]) for name in expected_counts} == expected_counts
