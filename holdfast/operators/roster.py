"""Deduplicate the membership history to one current membership per member.

Rows are ranked by end date, cancel date and join date, with nulls treated as the latest, then by arrival and
the string columns. A missing join date is first backfilled from the member's earliest check-in. All of a member's
backfilled rows get the same date, so the only candidates are the top-ranked backfilled row and the top-ranked row
with its own join date. A simple aggregation finds both, so join inputs never exceed one row per member.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import midnight
from holdfast.operators.cleaning import (
    MEMBERSHIP_DATE_COLUMNS,
    MEMBERSHIP_STRING_COLUMNS,
)

MEMBER = ("member_id",)
ROSTER_FIELDS = (*MEMBERSHIP_STRING_COLUMNS, "plan_norm", *MEMBERSHIP_DATE_COLUMNS)

_OPEN_END_DATE = date.max

_CANDIDATE_TYPE = """struct<
    plan_end_date: timestamp_ntz, plan_cancel_date: timestamp_ntz, member_since: timestamp_ntz, arrival: timestamp_ntz,
    plan: string, status: string, first_name: string, last_name: string, plan_norm: string, has_own_since: boolean>"""
CANDIDATE_FIELDS = ("_dated", "_undated")
CANDIDATE_COLUMNS = ", ".join(f"{name} {_CANDIDATE_TYPE}" for name in CANDIDATE_FIELDS)


def _fill_open_end_date(timestamp: Column | str) -> Column:
    return F.coalesce(timestamp, midnight(_OPEN_END_DATE))


def membership_sort_key() -> Column:
    """Build a struct sort key that ranks more current memberships higher."""
    return F.struct(
        *(
            _fill_open_end_date(name).alias(name)
            for name in ("plan_end_date", "plan_cancel_date", "member_since")
        ),
        *("arrival", "plan", "status", "first_name", "last_name", "plan_norm"),
        F.col("member_since").isNotNull().alias("has_own_since"),
    )


def select_membership_candidates(
    memberships: DataFrame, keys: Sequence[str] = MEMBER, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each member's top rows with and without a join date, ``rows_seen`` and any aggregates in ``also``.

    ``memberships`` may also be a resolved roster, in which case each member's row is the only candidate.
    """
    if "arrival" not in memberships.columns:
        memberships = memberships.withColumn("arrival", F.lit(0))
    sort_key = F.col("_rank")
    has_join_date = F.col("member_since").isNotNull()
    return (
        memberships.withColumn("_rank", membership_sort_key())
        .groupBy(*keys)
        .agg(
            F.max(F.when(has_join_date, sort_key)).alias("_dated"),
            F.max(F.when(~has_join_date, sort_key)).alias("_undated"),
            F.count("*").alias("rows_seen"),
            *also,
        )
    )


def resolve_current_membership(
    members: DataFrame, first_seen_col: str = "first_seen"
) -> DataFrame:
    """Replace the candidates with the top-ranked one's columns, backfilling join dates from ``first_seen_col``.

    Also adds ``on_roster``, ``has_own_since`` and ``arrival``. Members with no candidates get null membership columns.
    """
    backfilled = F.col("_undated").withField(
        "member_since", _fill_open_end_date(first_seen_col)
    )
    return (
        members.withColumn("_winner", F.greatest("_dated", backfilled))
        .selectExpr("*", "_winner.*", "_winner IS NOT NULL AS on_roster")
        .withColumns(
            {
                name: F.when(F.col(name) < midnight(_OPEN_END_DATE), F.col(name))
                for name in MEMBERSHIP_DATE_COLUMNS
            }
        )
        .drop(*CANDIDATE_FIELDS, "_winner")
    )


def first_checkins(checkins: DataFrame, keys: Sequence[str] = MEMBER) -> DataFrame:
    """Return each member's earliest check-in as ``first_seen``."""
    return checkins.groupBy(*keys).agg(F.min("class_ts").alias("first_seen"))


def build_current_roster(
    memberships: DataFrame, checkins: DataFrame, keys: Sequence[str] = MEMBER
) -> DataFrame:
    """Return the most current membership per member, preferring open-ended memberships to ended ones."""
    members = select_membership_candidates(memberships, keys).join(
        first_checkins(checkins, keys), list(keys), "left"
    )
    return resolve_current_membership(members).select(*keys, *ROSTER_FIELDS)
