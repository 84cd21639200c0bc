"""Per-member engagement features that extend the snapshot: trailing windows, trends, streaks, gaps and class mix."""

from __future__ import annotations

import itertools
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.text import title_case
from holdfast.functions.times import (
    day_number,
    days,
    midnight,
    week_number,
    week_start,
    full_days_between,
)
from holdfast.operators.features import activity_as_of
from holdfast.operators.joins import skew_aware_join
from holdfast.operators.periods import collect_active_periods
from holdfast.runtime import materialize
from holdfast.settings import ActivityRules

TRAILING_DAYS = (14, 45, 60)
FIRST_MONTH_DAYS = 30
CONSISTENCY_WEEKS = 6
DAYS_PER_MONTH = 30.4375

WINDOW_FEATURES = (
    *(f"attendance_last_{length}d" for length in TRAILING_DAYS),
    "attendance_first_30d",
    "weekly_attendance_recent",
    "avg_weekly_attendance_lifetime",
    "tenure_months",
    "attendance_consistency_6w",
)
TREND_FEATURES = (
    "attendance_ratio_recent_prior",
    "attendance_delta_recent_prior",
    "attendance_recent_share",
    "attendance_last_14d_ratio",
    "attendance_last_60d_ratio",
    "attendance_trend_14_vs_45",
    "recent_vs_lifetime_weekly_delta",
)


def filter_checkins_as_of(checkins: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the check-ins at or before 00:00 on ``snapshot_date``."""
    return checkins.filter(F.col("class_ts") <= midnight(snapshot_date))


def enrich_checkins(
    checkins: DataFrame,
    snapshot_date: date,
    member_attrs: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """Inner join the check-ins as of ``snapshot_date`` to ``member_attrs``.

    ``activity`` is the materialized snapshot for that date; its counts identify the hot keys that need salting.
    """
    row_counts = activity.select("member_id", F.col("lifetime_attend").alias("rows"))
    checkins_as_of = filter_checkins_as_of(checkins, snapshot_date).select(
        "member_id", "class_ts"
    )
    return skew_aware_join(
        checkins_as_of, member_attrs, "member_id", row_counts=row_counts
    )


def trailing_activity(
    checkins: DataFrame, snapshot_date: date, rules: ActivityRules
) -> DataFrame:
    """Compute the snapshot's activity features plus trailing counts, weekly rates and six-week consistency."""
    checkin_ts = F.col("class_ts")
    as_of = midnight(snapshot_date)
    weeks_ago = F.floor(full_days_between(checkin_ts, as_of) / 7).cast("int")
    week_bit = F.when(
        checkin_ts > as_of - days(7 * CONSISTENCY_WEEKS),
        F.call_function("shiftleft", F.lit(1), weeks_ago),
    )
    extra_aggs = [
        *(
            F.count_if(checkin_ts >= as_of - days(length)).alias(
                f"attendance_last_{length}d"
            )
            for length in TRAILING_DAYS
        ),
        (F.bit_count(F.bit_or(week_bit.otherwise(0))) / CONSISTENCY_WEEKS).alias(
            "attendance_consistency_6w"
        ),
    ]
    tenure = F.col("tenure_days")
    return activity_as_of(checkins, snapshot_date, rules, extra_aggs).withColumns(
        {
            "weekly_attendance_recent": F.col("attend_recent_28") / rules.recent_weeks,
            "avg_weekly_attendance_lifetime": F.col("lifetime_attend")
            / F.greatest(tenure / 7, F.lit(1.0)),
            "tenure_months": tenure / DAYS_PER_MONTH,
        }
    )


def in_first_month() -> Column:
    """Return whether a check-in falls within 30 days of the member's ``first_seen``."""
    return F.col("class_ts") < F.col("first_seen") + days(FIRST_MONTH_DAYS)


def with_first_month(
    activity: DataFrame, checkins: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add ``attendance_first_30d``. The window start differs per member, so this rescans the check-in log."""
    activity = materialize(activity)
    first_month = enrich_checkins(
        checkins, snapshot_date, activity.select("member_id", "first_seen"), activity
    ).filter(in_first_month())
    return activity.join(
        first_month.groupBy("member_id").agg(
            F.count("*").alias("attendance_first_30d")
        ),
        "member_id",
    )


def with_trends(activity: DataFrame, rules: ActivityRules) -> DataFrame:
    """Add features comparing each member's ``trailing_activity`` with their history. Division by zero yields null."""
    recent_rate = F.col("weekly_attendance_recent")
    prior_rate = F.col("attend_prior_29_84") / rules.prior_weeks
    lifetime_delta = recent_rate - F.col("avg_weekly_attendance_lifetime")
    daily_14 = F.col("attendance_last_14d") / 14
    daily_45 = F.col("attendance_last_45d") / 45
    return activity.withColumns(
        {
            "attendance_ratio_recent_prior": F.try_divide(recent_rate, prior_rate),
            "attendance_delta_recent_prior": recent_rate - prior_rate,
            "attendance_recent_share": F.try_divide(
                "attend_recent_28", "lifetime_attend"
            ),
            "attendance_last_14d_ratio": F.try_divide(
                "attendance_last_14d", "lifetime_attend"
            ),
            "attendance_last_60d_ratio": F.try_divide(
                "attendance_last_60d", "lifetime_attend"
            ),
            "attendance_trend_14_vs_45": F.try_divide(daily_14, daily_45),
            # Use a tolerance so floating-point error between equal rates is not reported as a trend.
            "recent_vs_lifetime_weekly_delta": F.when(
                F.abs(lifetime_delta) > 1e-9, lifetime_delta
            ).otherwise(0.0),
        }
    )


def weekly_streaks(checkins: DataFrame, snapshot_date: date) -> DataFrame:
    """Summarize each member's streaks of consecutive Monday-to-Sunday weeks with a visit."""
    weeks = F.col("periods")
    streak_starts = F.filter(
        weeks, lambda week, i: ~F.get(weeks, i - 1).eqNullSafe(week - 1)
    )
    streak_ends = F.filter(
        weeks, lambda week, i: ~F.get(weeks, i + 1).eqNullSafe(week + 1)
    )
    streaks = F.zip_with(
        streak_starts, streak_ends, lambda start, end: F.struct(end - start + 1, start)
    )
    longest = F.array_max("runs")
    latest = F.element_at("runs", -1)
    is_ongoing = F.element_at(weeks, -1) >= week_number(midnight(snapshot_date)) - 1
    return (
        collect_active_periods(
            filter_checkins_as_of(checkins, snapshot_date),
            week_number(F.col("class_ts")),
        )
        .withColumn("runs", streaks.cast("array<struct<weeks: int, first: int>>"))
        .select(
            "member_id",
            F.size(weeks).cast("long").alias("active_weeks"),
            F.size("runs").cast("long").alias("streaks"),
            longest["weeks"].cast("long").alias("longest_streak_weeks"),
            week_start(longest["first"]).alias("longest_streak_start"),
            F.when(is_ongoing, latest["weeks"])
            .otherwise(0)
            .cast("long")
            .alias("current_streak_weeks"),
        )
    )


def visit_gaps(
    checkins: DataFrame, snapshot_date: date, long_gap_days: int
) -> DataFrame:
    """Summarize each member's calendar-day gaps between visit days, and flag if the current gap is their longest."""
    visit_days, gaps = F.col("periods"), F.col("gaps")
    num_gaps = F.size(visit_days) - 1
    day_diffs = F.zip_with(
        F.slice(visit_days, 2, num_gaps),
        F.slice(visit_days, 1, num_gaps),
        lambda curr, prev: curr - prev,
    )
    middle_pair_sum = F.get(gaps, F.shiftright(num_gaps - 1, 1)) + F.get(
        gaps, F.shiftright(num_gaps, 1)
    )
    last_day = F.element_at(visit_days, -1)
    max_gap = F.array_max(gaps)
    open_gap = day_number(midnight(snapshot_date)) - last_day
    return (
        collect_active_periods(
            filter_checkins_as_of(checkins, snapshot_date),
            day_number(F.col("class_ts")),
        )
        .withColumn("gaps", F.sort_array(day_diffs))
        .select(
            "member_id",
            F.size(visit_days).cast("long").alias("visit_days"),
            F.try_divide(last_day - visit_days[0], num_gaps).alias("mean_gap_days"),
            (middle_pair_sum / 2).alias("median_gap_days"),
            max_gap.cast("long").alias("max_gap_days"),
            F.size(F.filter(gaps, lambda gap: gap >= long_gap_days))
            .cast("long")
            .alias("long_gaps"),
            open_gap.cast("long").alias("open_gap_days"),
            F.coalesce(open_gap > max_gap, F.lit(False)).alias("unusual_absence"),
        )
    )


def class_mix(checkins: DataFrame, snapshot_date: date) -> DataFrame:
    """Compute each member's check-in count and share per ``class_name`` (the title-cased class type)."""
    raw_counts = (
        filter_checkins_as_of(checkins, snapshot_date)
        .groupBy("member_id", "class_type")
        .count()
    )
    counts = raw_counts.groupBy(
        "member_id", title_case(F.col("class_type")).alias("class_name")
    ).agg(F.sum("count").alias("checkins"))
    return counts.withColumn(
        "share",
        F.col("checkins") / F.sum("checkins").over(Window.partitionBy("member_id")),
    )


def pivot_class_counts(class_counts: DataFrame) -> DataFrame:
    """Pivot a materialized ``class_mix`` to one row per member with zero-filled ``class_count_<name>`` columns.

    Spark column names are case-insensitive, so later names that collide get the suffix ``_2``, ``_3`` and so on.
    """
    class_names = sorted(
        row.class_name for row in class_counts.select("class_name").distinct().collect()
    )
    # Class names are free text, so build the columns by index and name them afterwards.
    class_index = F.array_position(
        F.lit(class_names).cast("array<string>"), F.col("class_name")
    )
    count_maps = class_counts.groupBy("member_id").agg(
        F.map_from_entries(F.collect_list(F.struct(class_index, "checkins"))).alias("n")
    )
    pivoted = count_maps.selectExpr(
        "member_id", *(f"coalesce(n[{i + 1}], 0)" for i in range(len(class_names)))
    )
    return pivoted.toDF(
        "member_id",
        *_disambiguate_column_names([f"class_count_{name}" for name in class_names]),
    )


def _disambiguate_column_names(names: list[str]) -> list[str]:
    def normalize_case(name: str) -> str:
        return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")

    reserved_names = {normalize_case(name): name for name in reversed(names)}

    def reserve_unique_name(name: str) -> str:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        return next(
            candidate
            for candidate in candidates
            if reserved_names.setdefault(normalize_case(candidate), name) == name
        )

    return list(map(reserve_unique_name, names))
