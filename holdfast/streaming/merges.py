"""Tables that a scheduler updates incrementally by submitting numbered batches of new rows.

Merges are idempotent: batches that are already stored are skipped, so the whole sequence can be replayed on restart.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.windows import SnapshotWindows
from holdfast.operators.cleaning import clean_checkins, clean_memberships
from holdfast.operators.features import as_visits, member_activity, merge_visits
from holdfast.operators.joins import build_key_prefilter
from holdfast.operators.panels import midnight_time_bucket, to_time_bucket
from holdfast.operators.roster import (
    CANDIDATE_COLUMNS,
    CANDIDATE_FIELDS,
    ROSTER_FIELDS,
    select_membership_candidates,
    resolve_current_membership,
)
from holdfast.runtime import materialize
from holdfast.settings import Settings
from holdfast.sources import catalog
from holdfast.sources.batches import BATCH, BatchTable, upsert_by
from holdfast.sources.store import Store, Table

VISITS = Table(
    "visit_state",
    """member_id string, first_seen timestamp_ntz, last_checkin timestamp_ntz, checkins bigint,
    tracked_checkins bigint, first_batch bigint, last_batch bigint""",
)
REFRESHED_FEATURES = Table(
    "refreshed_features", f"member_id string, {catalog.ACTIVITY_COLUMNS}, change string"
)
ROSTER_STATE = Table("roster_state", f"member_id string, {CANDIDATE_COLUMNS}")
MERGED_ROSTER = Table("merged_roster", f"{catalog.ROSTER_COLUMNS}, change string")


class FeatureRefresh:
    """Computes member features incrementally from stored state, so each raw check-in is read only once.

    The state has one row per member and day within the lookback windows of ``earliest_date`` or any later date.
    Older history is compacted into a single row per member. Late rows are simply added to the state.
    """

    def __init__(
        self,
        store: Store,
        earliest_date: date,
        settings: Settings,
        state_name: str = VISITS.name,
    ):
        self.store = store
        self.earliest = earliest_date
        self.settings = settings
        self.state = BatchTable(store, replace(VISITS, name=state_name), self._condense)

    def merge(self, attendance: DataFrame, batch_id: int) -> None:
        """Add a batch of raw rows to the state."""
        if batch_id > self.state.last_batch():
            visits = as_visits(
                clean_checkins(attendance, self.settings), self.settings.activity
            )
            batch_col = F.lit(batch_id).cast("long")
            self.state.write(
                self._condense(
                    visits.withColumns(
                        {"first_batch": batch_col, "last_batch": batch_col}
                    )
                ),
                batch_id,
            )

    def publish(self, day: date, since_batch: int = -1) -> DataFrame:
        """Write the features as of ``day``, including those of members with no new rows.

        ``change`` indicates whether the batches after ``since_batch`` contain all, some or none of a member's
        counted check-ins: ``inserted``, ``updated`` or ``carried``, respectively.
        """
        change_type = (
            F.when(F.min("first_batch") > since_batch, "inserted")
            .when(F.max("last_batch") > since_batch, "updated")
            .otherwise("carried")
        )
        features = self._features(
            self.state.unfolded(), day, change_type.alias("change")
        )
        return self.store.put(REFRESHED_FEATURES, features, day)

    def changed_features(self, day: date, since_batch: int) -> DataFrame:
        """Return the features as of ``day`` for members with a check-in in any batch after ``since_batch``."""
        visits = self.state.unfolded()
        if since_batch >= 0:
            visits = visits.transform(
                build_key_prefilter(
                    visits.filter(F.col(BATCH) > since_batch).select("member_id")
                )
            )
        return self._features(
            visits, day, (F.max(BATCH) > since_batch).alias("changed")
        ).filter("changed")

    def _features(self, visits: DataFrame, day: date, extra_agg: Column) -> DataFrame:
        last_bucket = to_time_bucket(F.col("last_checkin"))
        is_compacted_in_window = (to_time_bucket(F.col("first_seen")) < last_bucket) & (
            last_bucket >= self._first_tick(day)
        )
        compaction_error = F.raise_error(
            f"The stored state has been condensed beyond the windows of {day}."
        )
        validated = visits.filter(
            F.when(is_compacted_in_window, compaction_error).otherwise(True)
        )
        return member_activity(
            validated, SnapshotWindows.on(day, self.settings.activity), also=[extra_agg]
        )

    def _first_tick(self, day: date) -> int:
        return midnight_time_bucket(
            day - timedelta(self.settings.activity.lookback_days)
        )

    def _condense(self, visits: DataFrame) -> DataFrame:
        bucket = F.greatest(
            to_time_bucket(F.col("last_checkin")),
            F.lit(self._first_tick(self.earliest) - 1),
        ).alias("stretch")
        batch_aggs = [
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        ]
        return merge_visits(visits, [bucket], batch_aggs).withColumn(
            BATCH, F.col("last_batch")
        )


class RosterMerge:
    """Upserts newly exported membership rows into a stored roster. Members are never deleted.

    Each member's row holds both candidate memberships. ``first_checkins`` (``member_id``, ``first_seen``) is used to
    choose between them at publish time, so a first check-in is applied however late it arrives.
    """

    def __init__(self, store: Store, first_checkins: DataFrame, settings: Settings):
        self.store = store
        self.first_checkins = first_checkins
        self.settings = settings
        self.state = BatchTable(store, ROSTER_STATE, upsert_by("member_id"))

    def merge(self, memberships: DataFrame, batch_id: int) -> None:
        """Insert new members, and update existing members when an incoming row outranks a stored one."""
        if batch_id <= self.state.last_batch():
            return
        incoming = materialize(
            select_membership_candidates(clean_memberships(memberships, self.settings))
        )
        existing = self.state.read(
            narrow=build_key_prefilter(incoming.select("member_id"))
        )
        best_candidates = {
            name: F.greatest(name, f"stored.{name}") for name in CANDIDATE_FIELDS
        }
        merged = incoming.join(
            existing.select("member_id", F.struct(*CANDIDATE_FIELDS).alias("stored")),
            "member_id",
            "left",
        )
        self.state.write(
            merged.withColumns(best_candidates).filter(
                ~F.struct(*CANDIDATE_FIELDS).eqNullSafe(F.col("stored"))
            ),
            batch_id,
        )

    def publish(self, day: date | None = None, since_batch: int = -1) -> DataFrame:
        """Write the roster, marking each member ``inserted``, ``updated`` or ``unchanged`` relative to ``since_batch``."""
        current_row = F.struct(*ROSTER_FIELDS)
        previous_row = F.col("before")
        change_type = (
            F.when(previous_row.isNull(), "inserted")
            .when(previous_row == current_row, "unchanged")
            .otherwise("updated")
        )
        previous_roster = self._roster(since_batch).select(
            "member_id", current_row.alias("before")
        )
        joined = self._roster(None).join(previous_roster, "member_id", "left")
        return self.store.put(
            MERGED_ROSTER, joined.withColumn("change", change_type), day
        )

    def _roster(self, max_batch_id: int | None) -> DataFrame:
        return resolve_current_membership(
            self.state.read(max_batch_id).join(self.first_checkins, "member_id", "left")
        )
