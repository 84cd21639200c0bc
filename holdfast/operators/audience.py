"""Member activity over time: rolling active counts, monthly flows and a usage forecast."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.bands import MONTHLY_CHECKIN_BANDS, band_label
from holdfast.functions.times import (
    date_literal,
    day_number,
    days,
    midnight,
    month_label,
    month_number,
)
from holdfast.operators.engagement import filter_checkins_as_of
from holdfast.operators.periods import (
    collect_active_periods,
    list_periods,
    with_adjacent_periods,
    decode_period_bitmaps,
)
from holdfast.runtime import materialize, create_small_df

ACTIVE_WINDOWS = (1, 7, 28, 84)
CHECKIN_WINDOW = 28
FLOWS = ("new", "continuing", "returning", "lapsed")


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per ``day`` from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias("day")
    )


def filter_date_range(
    checkins_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the check-ins from ``start_date`` to ``end_date``, inclusive."""
    return checkins_df.filter(
        (F.col("class_ts") >= midnight(start_date))
        & (F.col("class_ts") < midnight(end_date) + days(1))
    )


def rolling_active(
    checkins_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each day's exact distinct member count per trailing window, and its trailing 28-day check-in count.

    On any day a member is counted only through their latest visit, so each visit counts until the next one.
    This makes distinct counts additive, so visits can be pre-aggregated by (day, days until the next visit)
    before any window is applied.
    """
    max_window_days = max(ACTIVE_WINDOWS)
    in_range_df = filter_date_range(
        checkins_df, start_date - timedelta(max_window_days - 1), end_date
    )
    # Grouping sets compute each member's visit days and the daily check-in counts in a single pass.
    totals_df = materialize(
        decode_period_bitmaps(in_range_df, day_number(F.col("class_ts")))
        .groupingSets(
            [["member_id", "word"], ["period"]], "member_id", "word", "period"
        )
        .agg(F.bit_or("bits").alias("bits"), F.count("*").alias("checkins"))
    )
    visits_df = (
        list_periods(totals_df.filter("period IS NULL"))
        .select(F.inline(with_adjacent_periods(F.col("periods"))))
        .groupBy(
            "period",
            F.least(F.col("next") - F.col("period"), F.lit(max_window_days)).alias(
                "lasts"
            ),
        )
        .agg(F.count("*").alias("members"))
    )
    daily_checkins_df = totals_df.filter("period IS NOT NULL").select(
        "period", F.lit(CHECKIN_WINDOW).alias("lasts"), "checkins"
    )
    age_days = F.col("age")
    member_count = F.col("members")
    rolling_df = (
        visits_df.unionByName(daily_checkins_df, allowMissingColumns=True)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_from_unix_date(F.col("period") + age_days).alias("day"))
        .agg(
            *(
                F.sum(F.when(age_days < length, member_count)).alias(
                    f"active_{length}d"
                )
                for length in ACTIVE_WINDOWS
            ),
            F.sum("checkins").alias(f"checkins_{CHECKIN_WINDOW}d"),
        )
    )
    return (
        build_date_spine(checkins_df.sparkSession, start_date, end_date)
        .join(rolling_df, "day", "left")
        .na.fill(0)
    )


def monthly_flows(checkins_df: DataFrame, as_of_date: date) -> DataFrame:
    """Count each month's new, continuing and returning members, and those who lapsed since the previous month."""
    month = F.col("period")
    prev_month = F.col("previous")
    active_flow = (
        F.when(prev_month.isNull(), "new")
        .when(prev_month == month - 1, "continuing")
        .otherwise("returning")
    )
    lapsed_flow = F.when(~F.col("next").eqNullSafe(month + 1), "lapsed")
    flow = F.col("flow")
    return (
        collect_active_periods(
            filter_checkins_as_of(checkins_df, as_of_date),
            month_number(F.col("class_ts")),
        )
        .select(F.inline(with_adjacent_periods(F.col("periods"))))
        .select(
            month,
            F.posexplode(F.array(active_flow, lapsed_flow)).alias(
                "months_later", "flow"
            ),
        )
        .withColumn("month", month + F.col("months_later"))
        .filter(flow.isNotNull() & (F.col("month") <= month_number(as_of_date)))
        .groupBy("month")
        .agg(
            F.count_if(flow != "lapsed").alias("active_members"),
            *(F.count_if(flow == name).alias(f"{name}_members") for name in FLOWS),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def return_rates(
    checkins_df: DataFrame, as_of_date: date, lookahead_days: int
) -> DataFrame:
    """For absences reaching each value of ``weeks_away``, return the share that ended within the lookahead window.

    An absence is counted only if its whole lookahead window falls before ``as_of_date``, so that right-censored
    absences do not bias the rate downwards.
    """
    weeks_away = F.col("weeks_away")
    gap_days = F.col("gap")
    observable_days = (
        day_number(midnight(as_of_date)) - F.col("period") - lookahead_days
    )
    return (
        collect_active_periods(
            filter_checkins_as_of(checkins_df, as_of_date),
            day_number(F.col("class_ts")),
        )
        .select(F.inline(with_adjacent_periods(F.col("periods"))))
        .withColumn("gap", F.col("next") - F.col("period"))
        .groupBy(
            "gap",
            F.floor((F.least(gap_days, observable_days) - 1) / 7).alias("longest"),
        )
        .count()
        .filter("longest >= 1")
        .withColumn("weeks_away", F.explode(F.sequence(F.lit(1), "longest")))
        .groupBy("weeks_away")
        .agg(
            F.sum("count").alias("absences"),
            F.sum(
                F.when(
                    gap_days <= 7 * weeks_away + lookahead_days, F.col("count")
                ).otherwise(0)
            ).alias("returned"),
        )
        .withColumn("return_rate", F.col("returned") / F.col("absences"))
    )


def count_usage_transitions(
    checkins_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count member-month transitions from each usage ``state`` to each ``next_state``, which is null for the last month.

    A member has a state in every month from ``start_date`` to ``end_date``, except months before their first check-in.
    """
    first_month = month_number(start_date)
    last_month = month_number(end_date)
    month = F.col("month")

    def get_state(target_month: Column) -> Column:
        return band_label(
            F.try_element_at("usage", target_month), MONTHLY_CHECKIN_BANDS
        )

    return (
        checkins_df.withColumn(
            "month", F.greatest(month_number(F.col("class_ts")), first_month - 1)
        )
        .filter(month <= last_month)
        .groupBy("member_id", "month")
        .count()
        .groupBy("member_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "usage"
            ),
            F.min(month).alias("start"),
        )
        .withColumn(
            "month", F.explode(F.sequence(F.greatest("start", first_month), last_month))
        )
        .groupBy(
            get_state(month).alias("state"),
            F.when(month < last_month, get_state(month + 1)).alias("next_state"),
        )
        .agg(F.count("*").alias("members"))
    )


def project_usage(transitions_df: DataFrame, horizon_months: int) -> DataFrame:
    """Forecast members per usage state with a Markov chain, starting from the last month's counts.

    ``transitions_df`` is the output of ``count_usage_transitions``. It has at most twenty rows, so is safe to collect.
    """
    states = list(MONTHLY_CHECKIN_BANDS)
    counts = {
        (state, next_state): member_count
        for state, next_state, member_count in transitions_df.collect()
    }
    count_matrix = np.array(
        [
            [counts.get((state, next_state), 0) for next_state in states]
            for state in states
        ],
        dtype=float,
    )
    count_matrix += np.diag(
        count_matrix.sum(axis=1) == 0
    )  # Treat states with no observed transitions as absorbing
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    initial_counts = np.array(
        [counts.get((state, None), 0) for state in states], dtype=float
    )
    rows = [
        (months_ahead, state, float(member_count))
        for months_ahead in range(horizon_months + 1)
        for state, member_count in zip(
            states,
            initial_counts @ np.linalg.matrix_power(transition_matrix, months_ahead),
            strict=True,
        )
    ]
    return create_small_df(
        transitions_df.sparkSession,
        rows,
        "months_ahead bigint, state string, expected_members double",
    )
