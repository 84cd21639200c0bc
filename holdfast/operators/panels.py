"""Build snapshots for multiple dates in a single pass over the check-in log.

The dates' window boundaries divide time into slices. Check-ins are pre-aggregated by member and slice, leaving
a few rows per date for even the most active account. A slice changes its member's metrics on at most four dates: when
it enters and leaves each window. Cumulative sums of those deltas produce every snapshot, so the cost scales with
the number of slices plus the output size, rather than their product.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import (
    date_array,
    date_literal,
    day_number,
    midnight,
    ceil_to_date,
)
from holdfast.operators.features import (
    as_visits,
    derive_activity_features,
    merge_visits,
    with_membership,
)
from holdfast.operators.periods import Measure
from holdfast.runtime import materialize
from holdfast.settings import ActivityRules

_EPOCH = date(1970, 1, 1)


def to_time_bucket(timestamp: Column) -> Column:
    """Map a timestamp to a bucket that no window boundary splits. Each day has two: midnight and the rest."""
    return 2 * day_number(timestamp) + (
        timestamp > midnight(timestamp.cast("date"))
    ).cast("int")


def midnight_time_bucket(day: date) -> int:
    """Return the ``to_time_bucket`` value for 00:00 on ``day``."""
    return 2 * (day - _EPOCH).days


def _with_time_slice(
    df: DataFrame, time_col: str, starts: Iterable[date], ends: Iterable[date]
) -> DataFrame:
    """Add ``<time_col>_slice``, which increments at each midnight in ``starts`` and just after each in ``ends``."""
    boundaries = {midnight_time_bucket(day) for day in starts} | {
        midnight_time_bucket(day) + 1 for day in ends
    }
    splits = [float("-inf"), *sorted(boundaries or [0]), float("inf")]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_tick", outputCol=f"{time_col}_slice"
    )
    return bucketizer.transform(
        df.withColumn("_tick", to_time_bucket(F.col(time_col)))
    ).drop("_tick")


def aggregate_visits_by_slice(
    checkins: DataFrame,
    dates: Sequence[date],
    rules: ActivityRules,
    by_arrival: bool = False,
    lookahead_days: int = 0,
) -> DataFrame:
    """Aggregate check-ins by member and time slice for all ``dates`` and the ``lookahead_days`` after each.

    With ``by_arrival``, also slice by arrival time, so all check-ins in a row were received between the same two
    dates. ``received_at`` holds the latest arrival time.
    """
    starts = [
        day - timedelta(offset)
        for day in dates
        for offset in (rules.recent_days, rules.lookback_days)
    ]
    ends = [
        day + timedelta(offset)
        for day in dates
        for offset in (-rules.prior_end_days, 0, lookahead_days)
    ]
    visits = _with_time_slice(as_visits(checkins, rules), "class_ts", starts, ends)
    if not by_arrival:
        return merge_visits(visits, ["class_ts_slice"])
    visits = _with_time_slice(visits, "received_at", [], dates)
    return merge_visits(
        visits,
        ["class_ts_slice", "received_at_slice"],
        [F.max("received_at").alias("received_at")],
    )


def _lower_bound_index(dates: Sequence[date], day: Column) -> Column:
    """Return the index of the first of the sorted ``dates`` on or after ``day``, or ``len(dates)`` if there is none."""
    first = min(dates, default=_EPOCH)
    last = max(dates, default=_EPOCH)
    indices = [
        bisect_left(dates, first + timedelta(offset))
        for offset in range((last - first).days + 2)
    ]
    offset = F.least(
        F.greatest(F.datediff(day, date_literal(first)), F.lit(0)),
        F.lit(len(indices) - 1),
    )
    return F.from_json(F.lit(str(indices)), "array<int>")[offset]


def _dated(
    df: DataFrame, dates: Sequence[date], start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per ``snapshot_date`` in ``dates[start:end]``."""
    return df.withColumn(
        "snapshot_date", F.explode(F.slice(date_array(dates), start + 1, end - start))
    )


def _build_activity_intervals(
    visits: DataFrame, dates: Sequence[date], rules: ActivityRules, by_arrival: bool
) -> DataFrame:
    """Return each member's check-in timestamps and counts, with each row valid for ``dates[start:end]``.

    ``first_ever`` is the member's earliest check-in overall, regardless of when it was received.
    """
    checkin_date = F.col("last_checkin").cast("date")
    effective_date = ceil_to_date(F.col("last_checkin"))
    available_date = (
        ceil_to_date(F.col("received_at")) if by_arrival else effective_date
    )

    def build_delta(
        change_date: Column, lifetime: int = 0, recent: int = 0, prior: int = 0
    ) -> Column:
        signs = {"lifetime": lifetime, "recent": recent, "prior": prior}
        start = _lower_bound_index(dates, F.greatest(change_date, available_date))
        return F.struct(
            start.alias("start"),
            *(F.lit(sign).alias(name) for name, sign in signs.items()),
        )

    deltas = F.array(
        build_delta(effective_date, lifetime=1, recent=1),
        build_delta(F.date_add(checkin_date, rules.recent_days + 1), recent=-1),
        build_delta(F.date_add(effective_date, rules.prior_end_days), prior=1),
        build_delta(F.date_add(checkin_date, rules.lookback_days + 1), prior=-1),
    )
    is_new = F.col("lifetime") == 1
    checkins = F.col("checkins")
    measures = [
        Measure("first_seen", F.min, F.when(is_new, F.col("first_seen"))),
        Measure("last_checkin", F.max, F.when(is_new, F.col("last_checkin"))),
        Measure("attend_recent_28", F.sum, F.col("recent") * checkins),
        Measure("attend_prior_29_84", F.sum, F.col("prior") * checkins),
        Measure("lifetime_attend", F.sum, F.col("lifetime") * checkins),
        Measure(
            "tracked_checkins", F.sum, F.col("lifetime") * F.col("tracked_checkins")
        ),
    ]
    member_window = Window.partitionBy("member_id").orderBy("start")
    cumulative_window = member_window.rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Repartition by member first so the aggregation, window functions and later join reuse one partitioning.
    return (
        visits.repartition("member_id")
        .select("*", F.inline(deltas))
        .groupBy("member_id", "start")
        .agg(
            F.min("first_seen").alias("first_ever"),
            *(measure.total() for measure in measures),
        )
        .select(
            "member_id",
            "start",
            F.lead("start", 1, len(dates)).over(member_window).alias("end"),
            F.min("first_ever").over(unbounded_window).alias("first_ever"),
            *(
                measure.combine(measure.name)
                .over(cumulative_window)
                .alias(measure.name)
                for measure in measures
            ),
        )
    )


def _activity_by_date(intervals: DataFrame, dates: Sequence[date]) -> DataFrame:
    return derive_activity_features(
        _dated(intervals, dates, F.col("start"), F.col("end")),
        midnight(F.col("snapshot_date")),
    )


def build_snapshot_panel(
    visits: DataFrame,
    memberships: DataFrame,
    dates: Sequence[date],
    rules: ActivityRules,
    by_arrival: bool = False,
) -> DataFrame:
    """Build one feature snapshot per ``snapshot_date`` from the output of ``aggregate_visits_by_slice``.

    All dates share a single roster, resolved using the full check-in history.
    """
    dates = sorted(set(dates))
    intervals = _build_activity_intervals(visits, dates, rules, by_arrival)
    return _activity_by_date(
        with_membership(intervals, memberships, first_seen="first_ever"), dates
    )


def snapshots(
    checkins: DataFrame,
    memberships: DataFrame,
    dates: Sequence[date],
    rules: ActivityRules,
) -> DataFrame:
    """Build snapshots for ``dates`` from all available data, including late-arriving check-ins."""
    return build_snapshot_panel(
        aggregate_visits_by_slice(checkins, dates, rules), memberships, dates, rules
    )


def build_point_in_time_snapshots(
    checkins: DataFrame,
    memberships: DataFrame,
    dates: Sequence[date],
    rules: ActivityRules,
) -> DataFrame:
    """Build snapshots for ``dates`` using only the check-ins received by each date."""
    return build_snapshot_panel(
        aggregate_visits_by_slice(checkins, dates, rules, by_arrival=True),
        memberships,
        dates,
        rules,
        by_arrival=True,
    )


def get_lookahead_visitors(
    visits: DataFrame, dates: Sequence[date], lookahead_days: int
) -> DataFrame:
    """Return the members who checked in within each date's lookahead. ``visits`` must be sliced for that lookahead."""
    dates = sorted(set(dates))
    effective_date = ceil_to_date(F.col("last_checkin"))
    start = _lower_bound_index(dates, F.date_sub(effective_date, lookahead_days))
    end = _lower_bound_index(dates, effective_date)
    return (
        _dated(visits, dates, start, end)
        .select("snapshot_date", "member_id")
        .distinct()
    )


def compute_restatements(
    checkins: DataFrame, dates: Sequence[date], rules: ActivityRules
) -> DataFrame:
    """Compare first-run and rerun metrics for each date and member with late-arriving check-ins."""
    dates = sorted(set(dates))
    visits = materialize(
        aggregate_visits_by_slice(checkins, dates, rules, by_arrival=True)
    )

    def compute_metrics(prefix: str, by_arrival: bool) -> DataFrame:
        return _activity_by_date(
            _build_activity_intervals(visits, dates, rules, by_arrival), dates
        ).select(
            "snapshot_date",
            "member_id",
            F.col("lifetime_attend").alias(f"{prefix}_checkins"),
            F.col("attend_recent_28").alias(f"{prefix}_recent_28"),
            F.col("days_since_last_checkin").alias(f"{prefix}_recency"),
        )

    joined = compute_metrics("rerun", False).join(
        compute_metrics("first", True), ["snapshot_date", "member_id"], "left"
    )
    late_checkins = (
        F.col("rerun_checkins") - F.coalesce("first_checkins", F.lit(0))
    ).alias("late_checkins")
    metric_cols = (
        "first_recent_28",
        "rerun_recent_28",
        "first_recency",
        "rerun_recency",
    )
    return joined.select(
        "snapshot_date", "member_id", late_checkins, *metric_cols
    ).filter("late_checkins > 0")
