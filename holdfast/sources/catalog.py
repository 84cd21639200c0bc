"""Definitions of the tables that batch jobs write to a store."""

from __future__ import annotations

from holdfast.sources.store import Table

CHECKIN_COLUMNS = "member_id string, class_ts timestamp_ntz, class_type string"
ROSTER_COLUMNS = """
    member_id string, status string, first_name string, last_name string, plan string, plan_norm string,
    plan_cancel_date timestamp_ntz, plan_end_date timestamp_ntz, member_since timestamp_ntz"""
ACTIVITY_COLUMNS = """
    first_seen timestamp_ntz, last_checkin timestamp_ntz, tenure_days bigint, days_since_last_checkin bigint,
    attend_recent_28 bigint, attend_prior_29_84 bigint, lifetime_attend bigint, class_type_share_endurance double,
    tenure_bucket string"""
FEATURE_COLUMNS = f"""
    member_id string, {ACTIVITY_COLUMNS}, snapshot_as_of timestamp_ntz, plan_norm string, status string,
    plan_cancel_date timestamp_ntz, plan_end_date timestamp_ntz, member_since timestamp_ntz,
    first_name string, last_name string"""
LABEL_COLUMNS = (
    "churned bigint, churn_event_date timestamp_ntz, churn_event_type string"
)
INPUT_COLUMNS = """
    days_since_last_checkin bigint, attend_recent_28 bigint, attend_prior_29_84 bigint, lifetime_attend bigint,
    tenure_days bigint, tenure_bucket string, plan_norm string"""
COHORT_COLUMNS = """
    cohort_month string, attendance_month string, retained_members bigint, total_members bigint,
    retention_rate double, months_since_join bigint"""
METRIC_COLUMNS = (
    "pr_auc double, precision_at_top_share double, recall_at_top_share double"
)
IMPORTANCE_COLUMNS = (
    "feature string, importance double, importance_std double, position bigint"
)
OUTREACH_COLUMNS = """
    position bigint, member_id string, member_name string, plan_norm string, tenure_bucket string,
    days_since_last_checkin bigint, attend_recent_28 bigint, risk_score string, risk_tier string"""
BOOSTING_COLUMNS = (
    "learning_rate double, max_rounds bigint, max_leaves bigint, min_leaf_rows bigint"
)

# Cleaned sources
CHECKINS = Table(
    "checkins", CHECKIN_COLUMNS, order=("member_id", "class_ts"), has_copies=True
)
ROSTER = Table("roster", ROSTER_COLUMNS)

# Snapshots
FEATURES = Table("features", FEATURE_COLUMNS)
FEATURES_CSV = Table("features_csv", FEATURE_COLUMNS, "csv")
COHORTS = Table(
    "cohort_retention",
    COHORT_COLUMNS,
    "csv",
    order=("cohort_month", "attendance_month"),
)
TRAINING = Table("training_set", f"{FEATURE_COLUMNS}, {LABEL_COLUMNS}")
LABEL_REPORT = Table(
    "label_report", "label_mode string, members bigint, positive_rate double", "json"
)
WEEKLY_SNAPSHOTS = Table(
    "weekly_snapshots",
    f"member_id string, {ACTIVITY_COLUMNS}, plan_norm string, churned bigint",
)
TRAINING_PANEL = Table(
    "training_panel", f"member_id string, {INPUT_COLUMNS}, will_churn bigint"
)

# Model metadata and outputs
MODEL_METADATA = Table(
    "model_metadata",
    f"""trained_on date, model_type string, n_samples bigint, positive_rate double, holdout_size bigint,
    {METRIC_COLUMNS}""",
    "json",
)
TUNED_METADATA = Table(
    "tuned_model_metadata",
    f"""trained_on date, model_type string, best_params struct<{BOOSTING_COLUMNS}>, cv_average_precision double,
    {METRIC_COLUMNS}""",
    "json",
)
WIDE_METADATA = Table(
    "wide_model_metadata",
    f"trained_on date, model_type string, features array<string>, categorical_features array<string>, {METRIC_COLUMNS}",
    "json",
)
MEMBER_SCORES = Table(
    "member_scores", "member_id string, churned bigint, split string, score double"
)
CHURN_SCORES = Table(
    "churn_scores",
    """member_id string, model_date date, plan_norm string, days_since_last_checkin bigint, churned bigint,
    score double, risk_tier string, in_top_share boolean, outreach_position bigint""",
)
RUN_FILES = Table("run_files", "file_name string, body string")
IMPORTANCE = Table("feature_importance", IMPORTANCE_COLUMNS, "csv", order=("position",))
ARCHIVED_IMPORTANCE = Table(
    "archived_importance", IMPORTANCE_COLUMNS, "csv", order=("position",)
)

# Contact lists
OUTREACH = Table("outreach", OUTREACH_COLUMNS, "csv", order=("position",))
OUTREACH_FROM_SCORES = Table(
    "outreach_from_scores", OUTREACH_COLUMNS, "csv", order=("position",)
)
CONTACT_LOG = Table(
    "contact_log",
    "position bigint, member_id string, score double, eligible_rank bigint",
    order=("position",),
)

# Multi-studio uploads
STUDIO_CHECKINS = Table("studio_checkins", f"folder_id bigint, {CHECKIN_COLUMNS}")
STUDIO_ROSTERS = Table("studio_rosters", f"folder_id bigint, {ROSTER_COLUMNS}")
STUDIO_TRAINING = Table(
    "studio_training_sets",
    f"""folder_id bigint, member_id string, snapshot_as_of timestamp_ntz, {ACTIVITY_COLUMNS}, plan_norm string,
    {LABEL_COLUMNS}, label_mode string""",
)
STUDIO_SCORES = Table(
    "studio_scores",
    """folder_id bigint, member_id string, plan_norm string, days_since_last_checkin bigint, churned bigint,
    split string, score double, risk_tier string, outreach_position bigint""",
)
STUDIO_METADATA = Table(
    "studio_model_metadata",
    f"trained_on date, model_type string, train_size bigint, holdout_size bigint, {METRIC_COLUMNS}",
    "json",
)
STUDIO_OUTREACH = Table(
    "studio_outreach",
    f"folder_id bigint, {OUTREACH_COLUMNS}",
    order=("folder_id", "position"),
)
REJECTED_FOLDERS = Table(
    "rejected_folders",
    """folder_id bigint, verdict string, missing_columns string, attendance_headers array<string>,
    roster_headers array<string>""",
)
_REJECTED_FILE_COLUMNS = (
    "folder_id bigint, file_name string, missing_columns string, headers array<string>"
)
REJECTED_ATTENDANCE_FILES = Table("rejected_attendance_files", _REJECTED_FILE_COLUMNS)
REJECTED_ROSTER_FILES = Table("rejected_roster_files", _REJECTED_FILE_COLUMNS)

# Mergeable sketches
COHORT_SKETCHES = Table(
    "cohort_sketches", "cohort int, month int, total_members bigint, sketch binary"
)
DAILY_SKETCHES = Table("daily_sketches", "day date, sketch binary")
