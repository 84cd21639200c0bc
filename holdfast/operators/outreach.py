"""Outreach lists of at-risk members for staff to contact, built from labelled snapshots with a ``score``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_text, risk_tier
from holdfast.functions.text import full_name, default_if_empty
from holdfast.functions.times import days
from holdfast.operators.labels import churn_flag_at
from holdfast.operators.ordering import top_n_per_group
from holdfast.settings import OutreachPolicy

NAME_COLUMNS = ("first_name", "last_name")
DISPLAY_FEATURES = (
    "plan_norm",
    "tenure_bucket",
    "days_since_last_checkin",
    "attend_recent_28",
)


def eligible(members: DataFrame, policy: OutreachPolicy) -> DataFrame:
    """Filter to members who match the policy's plans, inactivity range and churn setting."""
    is_lapsing = F.col("days_since_last_checkin").between(
        policy.min_days_away, policy.max_days_away
    )
    candidates = members.filter(F.col("plan_norm").isin(*policy.plans) & is_lapsing)
    return candidates if policy.include_churned else candidates.filter("churned = 0")


def select_highest_risk(
    candidates: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` rows by score per group with their ``position``, breaking ties by lowest member ID."""
    return top_n_per_group(
        candidates, group_cols, [F.desc("score"), "member_id"], count
    )


def with_member_name(members: DataFrame, roster: DataFrame | None = None) -> DataFrame:
    """Add ``member_name`` from the row's name columns, falling back to ``roster`` and then to the member ID."""
    name = full_name(F.col("first_name"), F.col("last_name"))
    has_names = set(NAME_COLUMNS) <= set(members.columns)
    named = members.withColumn("member_name", name if has_names else F.lit(""))
    if roster is not None:
        named = named.join(
            roster.groupBy("member_id").agg(F.max(name).alias("_listed")),
            "member_id",
            "left",
        )
        named = named.withColumn(
            "member_name", default_if_empty(F.col("member_name"), F.col("_listed"))
        ).drop("_listed")
    return named.withColumn(
        "member_name", default_if_empty(F.col("member_name"), F.col("member_id"))
    )


def build_contact_lists(
    candidates: DataFrame,
    group_cols: Sequence[str],
    size: int,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Return the highest-risk candidates per group with their display name, formatted score and risk tier."""
    return with_member_name(
        select_highest_risk(candidates, group_cols, size), roster
    ).select(
        *group_cols,
        "position",
        "member_id",
        "member_name",
        *(name for name in DISPLAY_FEATURES if name in candidates.columns),
        risk_text(F.col("score")).alias("risk_score"),
        risk_tier(F.col("score")).alias("risk_tier"),
    )


def select_contacts_with_cooldown(
    candidates: DataFrame, prior_contacts: DataFrame, policy: OutreachPolicy
) -> DataFrame:
    """Select contacts for each ``scored_on`` date in order, skipping members selected less than ``rest_days`` before.

    ``prior_contacts`` holds the contacts logged in the ``rest_days`` before the first date. At most one list per
    day can still be in cooldown, which gives an exact upper bound on the rank of a selected candidate. Only
    that many candidates per date enter the sequential step, regardless of the number of members.
    """
    max_rank = policy.size * max(policy.rest_days, 1) + prior_contacts.count()
    entry = F.struct("eligible_rank", "member_id", "score", "scored_on")
    daily_lists = (
        select_highest_risk(
            candidates.select("scored_on", "member_id", "score"),
            ["scored_on"],
            max_rank,
        )
        .withColumnRenamed("position", "eligible_rank")
        .select(F.lit(False).alias("is_logged"), entry.alias("entry"))
        .unionByName(
            prior_contacts.select(F.lit(True).alias("is_logged"), entry.alias("entry"))
        )
        .groupBy("is_logged", "entry.scored_on")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )

    def prepend_daily_contacts(acc: Column, day: Column) -> Column:
        def is_outside_cooldown(candidate: Column) -> Column:
            return ~F.exists(
                F.slice(acc, 1, max_rank),
                lambda contact: (contact["member_id"] == candidate["member_id"])
                & (
                    F.datediff(day["scored_on"], contact["scored_on"])
                    < policy.rest_days
                ),
            )

        return F.concat(
            F.slice(F.filter(day["entries"], is_outside_cooldown), 1, policy.size), acc
        )

    is_logged = F.col("is_logged")
    collected_lists = daily_lists.agg(
        F.flatten(F.collect_list(F.when(is_logged, F.col("entries")))).alias("logged"),
        F.sort_array(
            F.collect_list(F.when(~is_logged, F.struct("scored_on", "entries")))
        ).alias("days"),
    )
    start_date = F.get("days", 0)["scored_on"].alias("start")
    contacts = collected_lists.select(
        start_date, F.inline(F.aggregate("days", "logged", prepend_daily_contacts))
    )
    planned = top_n_per_group(
        contacts.filter("scored_on >= start"),
        ["scored_on"],
        ["eligible_rank"],
        policy.size,
    )
    return planned.select(
        "scored_on", "position", "member_id", "score", "eligible_rank"
    )


def backtest(
    candidates: DataFrame, visitors: DataFrame, size: int, lookahead_days: int
) -> DataFrame:
    """Compare churn and return outcomes of shortlisted and other candidates over each date's lookahead window.

    ``visitors`` holds the members who checked in within the lookahead window of each ``snapshot_date``.
    """
    horizon = F.col("snapshot_as_of") + days(lookahead_days)
    join_keys = ["scored_on", "member_id"]
    returned = visitors.select(
        F.col("snapshot_date").alias("scored_on"),
        "member_id",
        F.lit(True).alias("returned"),
    )
    shortlist = select_highest_risk(candidates, ["scored_on"], size).select(
        *join_keys, "position"
    )
    return (
        candidates.join(
            F.broadcast(shortlist), join_keys, "left"
        )  # Safe to broadcast: at most `size` rows per date
        .join(returned, join_keys, "left")
        .groupBy("scored_on", F.col("position").isNotNull().alias("shortlisted"))
        .agg(
            F.count("*").alias("members"),
            F.sum("churned").alias("already_churned"),
            F.sum(churn_flag_at(horizon) - F.col("churned")).alias(
                "churned_within_30d"
            ),
            F.count("returned").alias("returned_within_30d"),
        )
        .withColumn("return_rate", F.col("returned_within_30d") / F.col("members"))
    )
