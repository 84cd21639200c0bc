"""Streaming alerts for staff: a member has become inactive, or an at-risk member has returned.

Late-arriving rows can invalidate results for any earlier period, so these streams store their history in
tables, where no watermark evicts it, and recompute only the members affected by each batch.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.numbers import flag
from holdfast.functions.risk import TOP_TIER, risk_tier
from holdfast.functions.times import (
    day_number,
    days,
    is_in_dates,
    midnight,
    ceil_to_date,
)
from holdfast.operators.cleaning import clean_checkins
from holdfast.operators.joins import build_key_prefilter
from holdfast.operators.scores import filter_finite_scores
from holdfast.runtime import distinct_dates, materialize, repartition_by_row_count
from holdfast.settings import Settings
from holdfast.sources.batches import BATCH, BatchTable, upsert_by
from holdfast.sources.store import Store, Table
from holdfast.streaming.runner import foreach_batch

RETURN_DAYS = 14

ACTIVITY_SESSIONS = Table(
    "inactivity_alerts",
    """member_id string, first_checkin timestamp_ntz, last_checkin timestamp_ntz, alert_at timestamp_ntz,
    returned_at timestamp_ntz""",
)
SIGNALS = Table(
    "return_signals",
    "day date, member_id string, score double, first_return timestamp_ntz, return_checkins bigint",
    order=("day",),
)
RETURNS = Table(
    "at_risk_returns",
    "member_id string, scored_on date, score double, first_return timestamp_ntz, return_checkins bigint",
)


class InactivityAlerts:
    """Maintains an alert for each period of member inactivity.

    Each stored row is a *session*: a sequence of check-ins with no inactivity gap, plus the time its alert is due
    and the check-in that closed the alert. An alert fires once ``clock`` reaches ``alert_at``; no new row is needed.
    Each batch re-sessionizes its members, which can close, shorten, split or retract their alerts.
    """

    def __init__(self, store: Store, as_of_date: date, settings: Settings):
        self.store = store
        self.clock = as_of_date
        self.settings = settings
        self.spells = BatchTable(store, ACTIVITY_SESSIONS, upsert_by("member_id"))

    def writers(self, attendance: DataFrame) -> list[DataStreamWriter]:
        return [
            foreach_batch(
                clean_checkins(attendance, self.settings),
                self.store,
                ACTIVITY_SESSIONS.name,
                self._revise,
            )
        ]

    def _revise(self, checkins: DataFrame, batch_id: int) -> None:
        gap_days = self.settings.inactivity_days
        bounds_aggs = [
            F.min("first_checkin").alias("first_checkin"),
            F.max("last_checkin").alias("last_checkin"),
        ]
        # An inactivity gap cannot fit inside a bucket of gap_days calendar days, so only its first and last check-ins matter.
        new_intervals = materialize(
            checkins.withColumns(
                {"first_checkin": F.col("class_ts"), "last_checkin": F.col("class_ts")}
            )
            .groupBy(
                "member_id",
                F.floor(day_number(F.col("class_ts")) / gap_days).alias("stretch"),
            )
            .agg(*bounds_aggs)
        )
        member_window = Window.partitionBy("member_id")
        ordered_window = member_window.orderBy("first_checkin", "last_checkin")
        latest_prior_checkin = F.max("last_checkin").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            self.spells.read(
                through=batch_id - 1,
                narrow=build_key_prefilter(new_intervals.select("member_id")),
            )
            .unionByName(new_intervals, allowMissingColumns=True)
            .withColumn("touched", F.bool_or(F.col(BATCH).isNull()).over(member_window))
            .filter("touched")
            .withColumn(
                "after_absence",
                flag(F.col("first_checkin") >= latest_prior_checkin + days(gap_days)),
            )
            .withColumn("spell", F.sum("after_absence").over(ordered_window))
            .groupBy("member_id", "spell")
            .agg(*bounds_aggs)
            .withColumn("alert_at", F.col("last_checkin") + days(gap_days))
            .withColumn("returned_at", F.lead("first_checkin").over(ordered_window))
        )
        self.spells.write(sessions, batch_id)

    def read(self) -> DataFrame:
        """Return the alerts raised by 00:00 on ``clock``. Alerts still open at that time have a null ``returned_at``."""
        as_of_ts = midnight(self.clock)
        returned_at = F.col("returned_at")
        alerts = self.spells.read().filter(F.col("alert_at") <= as_of_ts)
        return alerts.select(
            "member_id",
            "last_checkin",
            "alert_at",
            F.when(returned_at <= as_of_ts, returned_at).alias("returned_at"),
        )


class AtRiskReturns:
    """Matches top-tier risk scores to the member's check-ins in the next two weeks, regardless of arrival order.

    Both streams are aggregated to one row per member and day, so matching uses a per-member range window instead
    of a row-level join. Both steps size their partition count from the row count.
    """

    def __init__(self, store: Store, settings: Settings):
        self.store = store
        self.settings = settings
        self.signals = BatchTable(store, SIGNALS)
        self.returns = BatchTable(store, RETURNS, upsert_by("member_id", "scored_on"))

    def writers(
        self, scores: DataFrame, attendance: DataFrame
    ) -> list[DataStreamWriter]:
        at_risk = (
            filter_finite_scores(scores)
            .filter(risk_tier(F.col("score")) == TOP_TIER)
            .withColumnRenamed("scored_on", "day")
        )
        # With check-ins rounded up to the next midnight, a score's returns fall 1 to RETURN_DAYS days after its date.
        visits = clean_checkins(attendance, self.settings).select(
            "member_id", "class_ts", ceil_to_date(F.col("class_ts")).alias("day")
        )
        return [
            foreach_batch(
                at_risk.unionByName(visits, allowMissingColumns=True),
                self.store,
                RETURNS.name,
                self._match,
            )
        ]

    def _match(self, events: DataFrame, batch_id: int) -> None:
        # Few members check in twice a day, so map-side aggregation would buffer nearly every row a task reads.
        repartitioned = repartition_by_row_count(events, "member_id", "day")
        daily_signals = repartitioned.groupBy("member_id", "day").agg(
            F.max("score").alias("score"),
            F.min("class_ts").alias("first_return"),
            F.count("class_ts").alias("return_checkins"),
        )
        new_signals = self.signals.write(daily_signals, batch_id)
        batch_dates = distinct_dates(new_signals, "day")
        signals = self.signals.read(
            through=batch_id,
            narrow=build_key_prefilter(new_signals.select("member_id")),
        )
        candidate_scores = signals.filter(
            F.col("score").isNotNull()
            & is_in_dates("day", _expand_dates(batch_dates, -RETURN_DAYS, 0))
        )
        relevant_signals = signals.filter(
            is_in_dates(
                "day",
                _expand_dates(distinct_dates(candidate_scores, "day"), 0, RETURN_DAYS),
            )
        )

        member_window = Window.partitionBy("member_id").orderBy(F.unix_date("day"))
        return_window = member_window.rangeBetween(1, RETURN_DAYS)
        matches = repartition_by_row_count(relevant_signals, "member_id").select(
            "member_id",
            F.col("day").alias("scored_on"),
            "score",
            F.min("first_return").over(return_window).alias("first_return"),
            F.sum("return_checkins").over(return_window).alias("return_checkins"),
            F.max(BATCH).over(member_window.rangeBetween(0, RETURN_DAYS)).alias(BATCH),
        )
        is_changed = (
            F.col("score").isNotNull()
            & (F.col("return_checkins") > 0)
            & (F.col(BATCH) == batch_id)
        )
        self.returns.write(matches.filter(is_changed).distinct(), batch_id)

    def read(self) -> DataFrame:
        return self.returns.read().drop(BATCH)


def _expand_dates(dates: list[date], min_offset: int, max_offset: int) -> list[date]:
    """Return the sorted, distinct dates ``min_offset`` to ``max_offset`` days (inclusive) after any of ``dates``."""
    return sorted(
        {
            day + timedelta(offset)
            for day in dates
            for offset in range(min_offset, max_offset + 1)
        }
    )
