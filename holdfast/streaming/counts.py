"""Streaming jobs that maintain exact distinct-member counts: daily attendance and the cohort matrix.

Deduplication state is stored in a table rather than in the streaming state store. It grows with the log and a late
row may affect any part of it, but each batch looks up only its own members, in the days or months it covers. No
watermark is used, so an incorrect timestamp cannot cause other rows to be dropped.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.numbers import flag
from holdfast.functions.times import days, is_in_dates, month_number
from holdfast.operators.cleaning import clean_checkins
from holdfast.operators.cohorts import cohort_members, format_cohort_cells
from holdfast.operators.joins import build_key_prefilter
from holdfast.runtime import distinct_dates, materialize, repartition_by_row_count
from holdfast.settings import Settings
from holdfast.sources import catalog, files
from holdfast.sources.batches import BATCH, BatchTable, upsert_by
from holdfast.sources.store import Store, Table
from holdfast.streaming.runner import foreach_batch, get_checkpoint_dir

LATE_AFTER_DAYS = 7

DAILY_COUNTS = Table(
    "daily_attendance",
    "class_date date, class_type string, checkins bigint, members bigint, late_checkins bigint",
)
DAILY_VISITORS = Table(
    "daily_visitors",
    "class_date date, class_type string, member_id string",
    order=("class_date",),
)
LATE_CHECKINS = Table(
    "late_checkins", f"{catalog.CHECKIN_COLUMNS}, received_at timestamp_ntz"
)
COHORT_CELLS = Table(
    "streamed_cohort_retention",
    "cohort int, month int, members bigint, total_members bigint",
)
MONTHLY_VISITORS = Table(
    "monthly_visitors", "month_start date, member_id string", order=("month_start",)
)


def record_new_visitors(
    seen_table: BatchTable, visitors: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate the materialized ``visitors``, append those in no earlier batch to ``seen_table``, and return them."""
    (period_col,) = seen_table.table.order
    member_history = seen_table.read(
        through=batch_id - 1, narrow=build_key_prefilter(visitors.select("member_id"))
    )
    existing = member_history.filter(
        is_in_dates(period_col, distinct_dates(visitors, period_col))
    )
    key_cols = existing.drop(BATCH).columns
    # Use an aggregation: Spark would push an anti join below the repartition and run it in a few large tasks.
    combined = repartition_by_row_count(
        existing.unionByName(visitors.select(key_cols), allowMissingColumns=True),
        *key_cols,
    )
    return seen_table.write(
        combined.groupBy(key_cols)
        .agg(F.count(BATCH).alias("times_seen"))
        .filter("times_seen = 0"),
        batch_id,
    )


def _increment_totals(
    totals: BatchTable, increments: DataFrame, key_cols: list[str], batch_id: int
) -> None:
    """Add ``increments`` to ``totals`` and upsert the affected rows. Counts missing from an increment are unchanged."""
    existing = totals.read(through=batch_id - 1)
    count_cols = [name for name in existing.columns if name not in (*key_cols, BATCH)]
    summed = (
        existing.unionByName(increments, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.bool_or(F.col(BATCH).isNull()).alias("changed"),
        )
    )
    totals.write(summed.filter("changed").na.fill(0, count_cols), batch_id)


class DailyAttendance:
    """Counts check-ins and distinct members per day and class type. Rows over a week late go to a separate table."""

    def __init__(self, store: Store, settings: Settings):
        self.store = store
        self.settings = settings
        self.counts = BatchTable(
            store, DAILY_COUNTS, upsert_by("class_date", "class_type")
        )
        self.visitors = BatchTable(store, DAILY_VISITORS)
        self.late = BatchTable(store, LATE_CHECKINS)

    def writers(self, attendance: DataFrame) -> list[DataStreamWriter]:
        is_late = F.col("received_at") > F.col("class_ts") + days(LATE_AFTER_DAYS)
        checkins = clean_checkins(attendance, self.settings).withColumn(
            "is_late", is_late
        )
        # If a separate late-row query has a checkpoint, keep running it: its batches may differ from the count query's.
        if files.exists(
            self.store.spark, get_checkpoint_dir(self.store, LATE_CHECKINS.name)
        ):
            return [
                foreach_batch(
                    checkins,
                    self.store,
                    DAILY_COUNTS.name,
                    partial(self._count, write_late=False),
                ),
                foreach_batch(
                    checkins.filter("is_late"),
                    self.store,
                    LATE_CHECKINS.name,
                    self.late.write,
                ),
            ]
        return [foreach_batch(checkins, self.store, DAILY_COUNTS.name, self._count)]

    def _count(
        self, checkins: DataFrame, batch_id: int, write_late: bool = True
    ) -> None:
        checkins = materialize(
            checkins
        )  # avoid re-reading and re-parsing the batch's files on every use
        key_cols = ["class_date", "class_type"]
        is_late = F.col("is_late")
        if write_late:
            self.late.write(checkins.filter(is_late), batch_id)

        class_date = F.col("class_ts").cast("date")
        keyed_checkins = checkins.withColumns(
            {"class_date": class_date, "class_type": F.lower("class_type")}
        )
        new_visitors = record_new_visitors(
            self.visitors, keyed_checkins.filter(~is_late), batch_id
        )
        visits = keyed_checkins.select(
            *key_cols,
            flag(~is_late).alias("checkins"),
            flag(is_late).alias("late_checkins"),
        )
        increments = visits.unionByName(
            new_visitors.select(*key_cols, F.lit(1).alias("members")),
            allowMissingColumns=True,
        )
        _increment_totals(self.counts, increments, key_cols, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read().drop(BATCH)


class CohortRetention:
    """Maintains the cohort retention matrix for a fixed roster. A late check-in still updates the month it occurred in.

    Monthly visitors are stored independently of the roster. A roster with different cohorts gets its own matrix from
    that table, without reprocessing any check-ins.
    """

    def __init__(self, store: Store, roster: DataFrame, settings: Settings):
        self.store = store
        self.settings = settings
        self.cohorts = cohort_members(roster).select("member_id", "cohort")
        self.sizes = materialize(
            self.cohorts.groupBy("cohort").agg(F.count("*").alias("total_members"))
        )
        fingerprint = self.cohorts.agg(
            F.hex(F.coalesce(F.bit_xor(F.xxhash64("member_id", "cohort")), F.lit(0)))
        ).first()[0]
        cells_table = replace(COHORT_CELLS, name=f"{COHORT_CELLS.name}_{fingerprint}")
        self.cells = BatchTable(store, cells_table, upsert_by("cohort", "month"))
        self.visitors = BatchTable(store, MONTHLY_VISITORS)

    def writers(self, attendance: DataFrame) -> list[DataStreamWriter]:
        self._follow_visitors()
        return [
            foreach_batch(
                clean_checkins(attendance, self.settings),
                self.store,
                COHORT_CELLS.name,
                self._count,
            )
        ]

    def _count(self, checkins: DataFrame, batch_id: int) -> None:
        month_start = F.trunc(F.col("class_ts").cast("date"), "month").alias(
            "month_start"
        )
        record_new_visitors(
            self.visitors,
            materialize(checkins.select(month_start, "member_id").distinct()),
            batch_id,
        )
        self._follow_visitors()

    def _follow_visitors(self) -> None:
        processed_batch_id = self.cells.last_batch()
        latest_batch_id = self.visitors.last_batch()
        if processed_batch_id < latest_batch_id:
            increments = (
                self.visitors.read()
                .filter(F.col(BATCH) > processed_batch_id)
                .join(self.cohorts, "member_id")
                .groupBy("cohort", month_number(F.col("month_start")).alias("month"))
                .agg(F.count("*").alias("members"))
                .join(
                    F.broadcast(self.sizes), "cohort"
                )  # safe to broadcast: one row per calendar month
            )
            _increment_totals(
                self.cells,
                increments,
                ["cohort", "month", "total_members"],
                latest_batch_id,
            )

    def read(self) -> DataFrame:
        return format_cohort_cells(self.cells.read())
