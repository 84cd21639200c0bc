"""Aggregations that need each member's full membership history rather than just the current membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import month_label, month_number
from holdfast.operators.joins import skew_aware_join
from holdfast.operators.ordering import pair_consecutive_rows
from holdfast.operators.periods import Measure, collect_active_periods
from holdfast.operators.roster import first_checkins, membership_sort_key
from holdfast.runtime import materialize

UNCOVERED = "Uncovered"
NOT_ON_ROSTER = "Not on roster"

_MAX_DAYS_IN_MONTH = 31


def _rank_memberships(
    memberships: DataFrame, attendance: DataFrame, how: str
) -> DataFrame:
    """Join memberships to per-member ``attendance``, fill missing ``member_since`` and add the ``rank`` sort key."""
    joined = skew_aware_join(memberships, materialize(attendance), "member_id", how)
    filled = joined.withColumn("member_since", F.coalesce("member_since", "first_seen"))
    return filled.withColumn("rank", membership_sort_key())


def count_plan_transitions(memberships: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count transitions between consecutive plan classes, after deduplicating memberships by member and dates."""
    date_cols = ["plan_end_date", "plan_cancel_date", "member_since"]
    deduplicated = (
        _rank_memberships(memberships, first_checkins(checkins), "left")
        .groupBy("member_id", *(F.col("rank")[name].alias(name) for name in date_cols))
        .agg(F.max("rank")["plan_norm"].alias("plan_norm"))
    )
    transitions = (
        pair_consecutive_rows(deduplicated, ["member_id"], date_cols, "plan_norm")
        .groupBy(F.col("earlier").alias("from_plan"), F.col("later").alias("to_plan"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("member_id").alias("members"),
        )
    )
    from_plan_total = F.sum("transitions").over(Window.partitionBy("from_plan"))
    return transitions.withColumn("share", F.col("transitions") / from_plan_total)


def count_checkins_by_active_plan(
    memberships: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count check-ins and members by month and active plan class. If memberships overlap, the oldest applies.

    Both sides are pre-aggregated to one row per member and month, so the join is one-to-one regardless of how
    many check-ins or memberships an account has.
    """
    month, day = F.col("month"), F.col("day")
    daily_counts = F.array(
        *(F.count_if(day == day_num) for day_num in range(1, _MAX_DAYS_IN_MONTH + 1))
    )
    monthly_visits = materialize(
        checkins.withColumns(
            {"month": month_number(F.col("class_ts")), "day": F.day("class_ts")}
        )
        .groupBy("member_id", "month")
        .agg(daily_counts.alias("per_day"), F.min("class_ts").alias("first_seen"))
    )
    attendance = collect_active_periods(
        monthly_visits, month, [Measure("first_seen", F.min, F.col("first_seen"))]
    )
    coverage = _build_monthly_coverage(
        _rank_memberships(memberships, attendance, "inner")
    )

    covering_spans = F.filter(
        "spans", lambda span: day.between(span["first"], span["last"])
    )
    fallback_label = F.when(F.col("spans").isNull(), NOT_ON_ROSTER).otherwise(UNCOVERED)
    return (
        monthly_visits.join(coverage, ["member_id", "month"], "left")
        .select(
            "member_id",
            "month",
            "spans",
            F.posexplode("per_day").alias("days_before", "checkins"),
        )
        .filter("checkins > 0")
        .withColumn("day", F.col("days_before") + 1)
        .withColumn(
            "plan_in_force",
            F.coalesce(F.get(covering_spans, 0)["plan_norm"], fallback_label),
        )
        .groupBy("month", "plan_in_force")
        .agg(
            F.sum("checkins").alias("checkins"),
            F.count_distinct("member_id").alias("members"),
        )
        .withColumn("month", month_label(month))
    )


def _build_monthly_coverage(history: DataFrame) -> DataFrame:
    """Build the day ranges (``spans``) covered by memberships per member and attended month, oldest membership first.

    Spans are deduplicated by first and last day, since only the oldest can apply. This caps each array at about 500.
    """
    month = F.col("month")

    def get_day_of_month(
        date_col: str, if_earlier: int | None, if_later: int | None
    ) -> Column:
        date_month = month_number(F.col(date_col))
        return (
            F.when(date_month < month, if_earlier)
            .when(date_month == month, F.day(date_col))
            .otherwise(if_later)
        )

    start_date = F.col("member_since").cast("date").alias("start")
    end_date = (
        F.coalesce("plan_end_date", "plan_cancel_date").cast("date").alias("stop")
    )
    first_day = get_day_of_month("start", if_earlier=1, if_later=None).alias("first")
    last_day = get_day_of_month(
        "stop", if_earlier=None, if_later=_MAX_DAYS_IN_MONTH
    ).alias("last")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("rank", "first", "last", "rank.plan_norm"))
    )
    return (
        history.groupBy("member_id", start_date, end_date)
        .agg(F.min("rank").alias("rank"), F.first("periods").alias("periods"))
        .withColumn("month", F.explode("periods"))
        .groupBy("member_id", "month", first_day, last_day)
        .agg(F.min("rank").alias("rank"))
        .groupBy("member_id", "month")
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                "spans"
            )
        )
    )
