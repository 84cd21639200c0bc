"""Churn and retention analytics for membership businesses, built on Spark.

The main jobs are exported here. See ``holdfast.plans`` for all jobs and ``holdfast.operators`` for the
DataFrame transformations they are built from.
"""

from holdfast.plans.contacts import outreach_list, score_with_saved_model
from holdfast.plans.modelling import train_and_evaluate
from holdfast.plans.report import dashboard_report, read_report, stored_report
from holdfast.plans.snapshots import cohort_retention, feature_snapshot, training_set
from holdfast.plans.weekly import weekly_retention_run
from holdfast.runtime import build_session
from holdfast.settings import ActivityRules, Boosting, OutreachPolicy, Settings
from holdfast.sources.store import Store

__all__ = [
    "ActivityRules",
    "Boosting",
    "OutreachPolicy",
    "Settings",
    "Store",
    "build_session",
    "cohort_retention",
    "dashboard_report",
    "feature_snapshot",
    "outreach_list",
    "read_report",
    "score_with_saved_model",
    "stored_report",
    "train_and_evaluate",
    "training_set",
    "weekly_retention_run",
]
