"""Data quality reports on how cleaning affects the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.plan_names import classify_plan_by_keywords, classify_plan
from holdfast.operators.cleaning import (
    NO_MEMBER_ID,
    checkin_outcomes,
    clean_memberships,
    has_member_id,
)
from holdfast.operators.roster import (
    select_membership_candidates,
    resolve_current_membership,
)
from holdfast.runtime import materialize
from holdfast.settings import Settings


def rejected_memberships(raw_memberships: DataFrame) -> DataFrame:
    """Return the raw roster rows rejected during cleaning, with the reason in ``outcome``."""
    return raw_memberships.filter(~has_member_id()).withColumn(
        "outcome", F.lit(NO_MEMBER_ID)
    )


def count_row_outcomes(
    raw_checkins: DataFrame, raw_memberships: DataFrame, settings: Settings
) -> DataFrame:
    """Return the count and share of rows dropped, repaired, superseded or kept in each raw table."""
    checkin_counts = materialize(
        checkin_outcomes(raw_checkins, settings)
        .groupBy("member_id", "outcome")
        .agg(F.count("*").alias("rows"), F.min("clean_ts").alias("first_seen"))
    )
    first_seen = checkin_counts.groupBy("member_id").agg(
        F.min("first_seen").alias("first_seen")
    )
    roster = resolve_current_membership(
        select_membership_candidates(clean_memberships(raw_memberships, settings)).join(
            first_seen, "member_id", "left"
        )
    )
    current_outcome = (
        F.when(F.col("has_own_since"), "kept")
        .when(F.col("member_since").isNotNull(), "since_backfilled")
        .otherwise("since_missing")
    )
    outcomes = F.create_map(
        current_outcome, F.lit(1), F.lit("superseded"), F.col("rows_seen") - 1
    )
    membership_counts = roster.select(
        F.explode(outcomes).alias("outcome", "rows")
    ).unionByName(
        rejected_memberships(raw_memberships).select("outcome", F.lit(1).alias("rows"))
    )
    return (
        checkin_counts.select(F.lit("attendance").alias("source"), "outcome", "rows")
        .unionByName(membership_counts.withColumn("source", F.lit("memberships")))
        .filter("rows > 0")
        .groupBy("source", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn(
            "share",
            F.col("row_count") / F.sum("row_count").over(Window.partitionBy("source")),
        )
    )


def build_plan_catalogue(raw_memberships: DataFrame) -> DataFrame:
    """List each distinct plan name with its row count, its class under both rule sets, and whether they agree."""
    plan = F.col("plan")
    plan_name = (
        F.coalesce(plan, F.lit("")) if "plan" in raw_memberships.columns else F.lit("")
    )
    return (
        raw_memberships.groupBy(plan_name.alias("plan"))
        .agg(F.count("*").alias("membership_rows"))
        .withColumns(
            {
                "plan_norm": classify_plan(plan),
                "keyword_class": classify_plan_by_keywords(plan),
            }
        )
        .withColumn("agrees", F.col("plan_norm") == F.col("keyword_class"))
    )
