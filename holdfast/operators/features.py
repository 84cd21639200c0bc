"""Per-member feature snapshot: recency, frequency, tenure and plan.

Features are defined once, over *visits*: partial aggregates of one or more of a member's check-ins, with their
``first_seen``, ``last_checkin`` and counts. A visit row can be a single check-in or any group of check-ins that does
not cross a window boundary. Batch, multi-date, incremental and streaming jobs differ only in how they group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.bands import TENURE_BANDS, band_label
from holdfast.functions.numbers import flag, ratio_or_zero
from holdfast.functions.plan_names import OTHER
from holdfast.functions.text import default_if_empty
from holdfast.functions.times import (
    TIMESTAMP_NTZ,
    midnight,
    month_number,
    full_days_between,
)
from holdfast.functions.windows import SnapshotWindows
from holdfast.operators.cleaning import require_columns
from holdfast.operators.periods import Measure, collect_active_periods
from holdfast.operators.roster import (
    MEMBER,
    select_membership_candidates,
    resolve_current_membership,
)
from holdfast.settings import ActivityRules

ACTIVITY_COLUMNS = (
    "first_seen",
    "last_checkin",
    "tenure_days",
    "days_since_last_checkin",
    "attend_recent_28",
    "attend_prior_29_84",
    "lifetime_attend",
    "class_type_share_endurance",
    "tenure_bucket",
)
BASE_COLUMNS = ("member_id", *ACTIVITY_COLUMNS, "snapshot_as_of")
MEMBERSHIP_COLUMNS = (
    "plan_norm",
    "status",
    "plan_cancel_date",
    "plan_end_date",
    "member_since",
    "first_name",
    "last_name",
)

# Input features of the churn model.
NUMERIC_INPUTS = (
    "days_since_last_checkin",
    "attend_recent_28",
    "attend_prior_29_84",
    "lifetime_attend",
    "tenure_days",
)
CATEGORICAL_INPUTS = ("tenure_bucket", "plan_norm")
MODEL_INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)


def _has_checkins_since(checkins: DataFrame, start_date: date) -> bool:
    """Return whether any check-in has ``class_ts`` (and ``received_at``, if present) on or after ``start_date``."""
    recent_checkins = checkins.filter(F.col("class_ts") >= midnight(start_date))
    if ("received_at", TIMESTAMP_NTZ) not in checkins.dtypes:
        return not recent_checkins.isEmpty()
    # isEmpty would scan every split that holds only older arrivals. tail scans a few at a time until it finds a row.
    return bool(
        recent_checkins.filter(F.col("received_at") >= midnight(start_date))
        .select(F.lit(1))
        .tail(1)
    )


def resolve_snapshot_date(checkins: DataFrame, *upper_bounds: date | None) -> date:
    """Return the earliest of ``upper_bounds`` and the latest check-in date.

    An up-to-date log extends past the bounds, which recently received rows confirm without parsing older ones. Only a
    stale log requires a full scan.
    """
    upper_bound = min(bound for bound in upper_bounds if bound)
    if _has_checkins_since(checkins, upper_bound):
        return upper_bound
    latest_date = checkins.agg(F.max("class_ts").cast("date")).first()[0]
    if latest_date is None:
        raise ValueError(
            "The log has no clean check-in, so there is no date to take a snapshot of."
        )
    return min(latest_date, upper_bound)


def as_visits(checkins: DataFrame, rules: ActivityRules) -> DataFrame:
    """Convert each check-in to its own visit row."""
    return checkins.withColumns(
        {
            "first_seen": F.col("class_ts"),
            "last_checkin": F.col("class_ts"),
            "checkins": F.lit(1).cast("long"),
            "tracked_checkins": flag(
                F.lower("class_type") == rules.tracked_class_type.lower()
            ),
        }
    )


def merge_visits(
    visits: DataFrame, group_cols: Sequence[Column | str], also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate visits by member and ``group_cols``, including any extra aggregates in ``also``."""
    return visits.groupBy("member_id", *group_cols).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_checkin").alias("last_checkin"),
        F.sum("checkins").alias("checkins"),
        F.sum("tracked_checkins").alias("tracked_checkins"),
        *also,
    )


def _activity_measures(windows: SnapshotWindows) -> list[Measure]:
    last_checkin = F.col("last_checkin")
    in_snapshot = windows.counts(last_checkin)

    def sum_if(name: str, condition: Column, value_col: str = "checkins") -> Measure:
        return Measure(name, F.sum, F.when(condition, F.col(value_col)).otherwise(0))

    return [
        Measure("first_seen", F.min, F.col("first_seen")),
        Measure("last_checkin", F.max, F.when(in_snapshot, last_checkin)),
        sum_if("attend_recent_28", windows.is_recent(last_checkin)),
        sum_if("attend_prior_29_84", windows.is_prior(last_checkin)),
        sum_if("lifetime_attend", in_snapshot),
        sum_if("tracked_checkins", in_snapshot, "tracked_checkins"),
    ]


def derive_activity_features(totals: DataFrame, as_of: Column) -> DataFrame:
    """Derive tenure, recency and the tracked class's share from per-member timestamps and counts."""
    features = totals.withColumns(
        {
            "snapshot_as_of": as_of,
            "tenure_days": full_days_between(F.col("first_seen"), as_of),
            "days_since_last_checkin": full_days_between(F.col("last_checkin"), as_of),
            "class_type_share_endurance": ratio_or_zero(
                "tracked_checkins", "lifetime_attend"
            ),
        }
    )
    return features.withColumn(
        "tenure_bucket", band_label(F.col("tenure_days"), TENURE_BANDS)
    ).drop("tracked_checkins")


def member_activity(
    visits: DataFrame,
    windows: SnapshotWindows,
    keys: Sequence[str] = MEMBER,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute activity features and any extra aggregates in ``also`` for members with a visit as of the snapshot.

    If the windows vary by row, ``keys`` must include ``snapshot_as_of``.
    """
    visits_as_of = visits.filter(windows.counts(F.col("last_checkin")))
    totals = visits_as_of.groupBy(*keys).agg(
        *(measure.total() for measure in _activity_measures(windows)), *also
    )
    return derive_activity_features(totals, windows.snapshot_as_of)


def activity_as_of(
    checkins: DataFrame,
    snapshot_date: date,
    rules: ActivityRules,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``member_activity`` directly from check-ins, as of 00:00 on ``snapshot_date``."""
    return member_activity(
        as_visits(checkins, rules), SnapshotWindows.on(snapshot_date, rules), also=also
    )


def with_membership(
    activity: DataFrame,
    memberships: DataFrame,
    keys: Sequence[str] = MEMBER,
    how: str = "left",
    first_seen: str = "first_seen",
) -> DataFrame:
    """Add each member's current membership. Visitors missing from the roster get plan ``Other`` and empty names.

    Missing join dates are filled from the ``first_seen`` column, which avoids a second scan of the log for the roster.
    """
    members = resolve_current_membership(
        activity.join(select_membership_candidates(memberships, keys), list(keys), how),
        first_seen,
    )
    defaults = {"plan_norm": OTHER, "first_name": "", "last_name": ""}
    return members.withColumns(
        {
            name: default_if_empty(F.col(name), default)
            for name, default in defaults.items()
        }
    )


def build_feature_snapshot(
    checkins: DataFrame,
    memberships: DataFrame,
    snapshot_date: date,
    rules: ActivityRules,
) -> DataFrame:
    """Build features and an ``on_roster`` flag as of 00:00 on ``snapshot_date`` for members with a check-in by then."""
    members = with_membership(
        activity_as_of(checkins, snapshot_date, rules), memberships
    )
    return members.select(*BASE_COLUMNS, *MEMBERSHIP_COLUMNS, "on_roster")


def member_totals(
    checkins: DataFrame, snapshot_date: date, rules: ActivityRules
) -> DataFrame:
    """Aggregate timestamps, counts and active months (``periods``) up to ``snapshot_date`` for every member in the log.

    ``first_seen`` is the member's earliest check-in overall, even if it falls after ``snapshot_date``.
    """
    windows = SnapshotWindows.on(snapshot_date, rules)
    checkin_ts = F.col("class_ts")
    month = F.when(windows.counts(checkin_ts), month_number(checkin_ts))
    return collect_active_periods(
        as_visits(checkins, rules), month, _activity_measures(windows)
    )


def member_profiles(
    checkins: DataFrame,
    memberships: DataFrame,
    snapshot_date: date,
    rules: ActivityRules,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the snapshot columns and ``active_months`` up to ``snapshot_date`` for every member in the log or roster.

    The snapshot and the cohort matrix are both derived from this table, so they share one scan of the log. Pass
    precomputed ``member_totals`` as ``totals`` to skip that scan too.
    """
    if totals is None:
        totals = member_totals(checkins, snapshot_date, rules)
    members = with_membership(
        derive_activity_features(totals, midnight(snapshot_date)),
        memberships,
        how="full",
    )
    return members.select(
        *BASE_COLUMNS, *MEMBERSHIP_COLUMNS, F.col("periods").alias("active_months")
    )


def select_snapshot(profiles: DataFrame) -> DataFrame:
    """Select the feature snapshot from ``member_profiles``, keeping members with at least one check-in."""
    return profiles.filter("lifetime_attend > 0").select(
        *BASE_COLUMNS, *MEMBERSHIP_COLUMNS
    )


def validate_snapshot(features: DataFrame) -> None:
    """Raise if a base column is missing or any member's last check-in is later than the snapshot."""
    require_columns(features, BASE_COLUMNS, "feature snapshot")
    if invalid_count := features.filter(
        "days_since_last_checkin < 0 OR last_checkin > snapshot_as_of"
    ).count():
        raise ValueError(
            f"The feature snapshot has {invalid_count} members with a negative recency."
        )
