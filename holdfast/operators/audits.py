"""Data quality audits for issues that distort features and labels but need manual review, so cleaning skips them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import strip
from holdfast.functions.times import month_label, month_number
from holdfast.operators.labels import leave_date
from holdfast.runtime import materialize

ACTIVE_STATUSES = ("active",)
ENDED_STATUSES = ("cancelled", "canceled", "expired")


def _normalize_id(member_id: Column) -> Column:
    return F.ltrim(F.lower(strip(member_id)), F.lit("0"))


def find_mismatched_ids(checkins_df: DataFrame, memberships_df: DataFrame) -> DataFrame:
    """Find check-in ids missing from the roster that match exactly one roster id ignoring padding, case and leading zeros.

    ``hides_latest_visit`` flags mismatches that make the member appear inactive for longer than they have been.
    """
    checkin_ids_df = checkins_df.groupBy("member_id").agg(
        F.count("*").alias("checkins"), F.max("class_ts").alias("last_checkin")
    )
    roster_ids_df = memberships_df.select(
        "member_id", F.lit(True).alias("on_roster")
    ).distinct()
    ids_df = materialize(
        checkin_ids_df.join(roster_ids_df, "member_id", "full").withColumn(
            "plain_id", _normalize_id(F.col("member_id"))
        )
    )
    unambiguous_ids_df = (
        ids_df.filter("on_roster AND plain_id != ''")
        .groupBy("plain_id")
        .agg(
            F.count("*").alias("owners"),
            F.max("member_id").alias("roster_id"),
            F.max("last_checkin").alias("known"),
        )
        .filter("owners = 1")
    )
    return (
        ids_df.filter("on_roster IS NULL")
        .join(unambiguous_ids_df, "plain_id")
        .select(
            F.col("member_id").alias("logged_id"),
            "roster_id",
            "checkins",
            "last_checkin",
            F.coalesce(F.col("last_checkin") > F.col("known"), F.lit(True)).alias(
                "hides_latest_visit"
            ),
        )
    )


def find_status_conflicts(training_df: DataFrame) -> DataFrame:
    """Find members whose status contradicts the dates that determine their label. Recency is included to aid review."""
    status = strip(F.col("status"))
    is_churned = F.col("churned") == 1
    conflict = F.when(
        is_churned & status.isin(*ACTIVE_STATUSES), "active_but_ended"
    ).when(
        ~is_churned & leave_date().isNull() & status.isin(*ENDED_STATUSES),
        "ended_without_date",
    )
    return training_df.select(
        "member_id",
        conflict.alias("conflict"),
        "status",
        leave_date().alias("leave_date"),
        "days_since_last_checkin",
    ).filter(F.col("conflict").isNotNull())


def count_duplicate_scans(checkins_df: DataFrame, within_minutes: int) -> DataFrame:
    """Count exact duplicate check-ins and rescans per month.

    A rescan follows the member's previous scan on the same day by at most ``within_minutes``. The log is
    shuffled once, into one row per member and day holding that day's distinct timestamps.
    """
    checkin_ts = F.col("class_ts")
    scan_times = F.col("times")
    rescan_interval = F.make_dt_interval(mins=F.lit(within_minutes))
    rescans = F.filter(
        scan_times,
        lambda scan_ts, i: scan_ts <= F.get(scan_times, i - 1) + rescan_interval,
    )
    return (
        checkins_df.groupBy("member_id", checkin_ts.cast("date").alias("day"))
        .agg(
            F.count("*").alias("scans"),
            F.sort_array(F.collect_set(checkin_ts)).alias("times"),
        )
        .groupBy(month_number(F.col("day")).alias("month"))
        .agg(
            F.sum("scans").alias("checkins"),
            F.sum(F.col("scans") - F.size(scan_times)).alias("exact_copies"),
            F.sum(F.size(rescans)).alias("rescans"),
        )
        .withColumns(
            {
                "month": month_label(F.col("month")),
                "repeated_share": (F.col("exact_copies") + F.col("rescans"))
                / F.col("checkins"),
            }
        )
    )
