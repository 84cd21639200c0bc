"""Streaming ingestion of clean check-ins and the member roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.operators.cleaning import (
    clean_checkins,
    clean_memberships,
    rejected_checkins,
)
from holdfast.operators.roster import (
    CANDIDATE_COLUMNS,
    ROSTER_FIELDS,
    select_membership_candidates,
    resolve_current_membership,
)
from holdfast.settings import Settings
from holdfast.sources import catalog
from holdfast.sources.batches import BatchTable, upsert_by
from holdfast.sources.raw import STREAM_SCHEMAS
from holdfast.sources.store import Store, Table
from holdfast.streaming.runner import foreach_batch, get_checkpoint_dir

CLEAN_CHECKINS = Table(
    "streamed_checkins", f"{catalog.CHECKIN_COLUMNS}, received_at timestamp_ntz"
)
QUARANTINE = Table(
    "quarantined_checkins", f"{STREAM_SCHEMAS['attendance']}, reason string"
)
ROSTER = Table(
    "streamed_roster",
    f"member_id string, {CANDIDATE_COLUMNS}, rows_seen bigint, last_received_at timestamp_ntz",
)


class CheckinIngest:
    """Appends each incoming row exactly once, to the clean table or, with a rejection reason, to the quarantine table."""

    def __init__(self, store: Store, settings: Settings):
        self.store = store
        self.settings = settings

    def writers(self, attendance: DataFrame) -> list[DataStreamWriter]:
        streams_by_table = {
            CLEAN_CHECKINS: clean_checkins(attendance, self.settings),
            QUARANTINE: rejected_checkins(attendance, self.settings).withColumnRenamed(
                "outcome", "reason"
            ),
        }
        # Spark's file sink records each batch's files in its metadata log, so readers never see a retried batch twice.
        return [
            table.project(df)
            .writeStream.format(table.format)
            .options(
                path=self.store.path(table.name),
                checkpointLocation=get_checkpoint_dir(self.store, table.name),
            )
            for table, df in streams_by_table.items()
        ]

    def rows(self, table: Table) -> DataFrame:
        """Return the rows written so far to ``CLEAN_CHECKINS`` or ``QUARANTINE``."""
        return table.reader(self.store.spark).load(self.store.path(table.name))

    def read(self) -> DataFrame:
        """Return ingestion statistics per received date, computed from the clean and quarantine tables."""
        ingested = self.rows(CLEAN_CHECKINS).unionByName(
            self.rows(QUARANTINE).select("received_at"), allowMissingColumns=True
        )
        return ingested.groupBy(
            F.col("received_at").cast("date").alias("received_date")
        ).agg(
            F.count("class_ts").alias("clean_rows"),
            F.count_if(F.col("class_ts").isNull()).alias("rejected_rows"),
            F.count_distinct("member_id").alias("members"),
            F.min("class_ts").alias("oldest_class_ts"),
        )


class RosterStream:
    """Maintains one row per member, containing the member's two candidate memberships.

    ``first_checkins`` (``member_id``, ``first_seen``) is used to choose between them at read time, so a first
    check-in is applied however late it arrives.
    """

    def __init__(self, store: Store, first_checkins: DataFrame, settings: Settings):
        self.store = store
        self.first_checkins = first_checkins
        self.settings = settings
        self.roster = BatchTable(store, ROSTER, upsert_by("member_id"))

    def writers(self, memberships: DataFrame) -> list[DataStreamWriter]:
        last_received = F.max("received_at").alias("last_received_at")
        candidates = select_membership_candidates(
            clean_memberships(memberships, self.settings), also=[last_received]
        )
        return [foreach_batch(candidates, self.store, ROSTER.name, self.roster.write)]

    def read(self) -> DataFrame:
        members = resolve_current_membership(
            self.roster.read().join(self.first_checkins, "member_id", "left")
        )
        return members.select(
            "member_id", *ROSTER_FIELDS, "rows_seen", "last_received_at"
        )
