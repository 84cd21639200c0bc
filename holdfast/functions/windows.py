"""Lookback windows for a snapshot."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.times import midnight
from holdfast.settings import ActivityRules


class SnapshotWindows(NamedTuple):
    """A snapshot's as-of timestamp and the bounds of its recent and prior windows, all inclusive.

    Timestamps in the gap between the prior and recent windows belong to neither.
    """

    snapshot_as_of: Column
    recent_from: Column
    prior_from: Column
    prior_to: Column

    @classmethod
    def on(cls, snapshot_date: date | Column, rules: ActivityRules) -> SnapshotWindows:
        """Build the windows for a snapshot taken at 00:00 on ``snapshot_date``."""
        day_offsets = (0, rules.recent_days, rules.lookback_days, rules.prior_end_days)
        if isinstance(snapshot_date, Column):
            return cls(
                *(midnight(F.date_sub(snapshot_date, offset)) for offset in day_offsets)
            )
        return cls(
            *(midnight(snapshot_date - timedelta(offset)) for offset in day_offsets)
        )

    @classmethod
    def per_row(cls) -> SnapshotWindows:
        """Read each row's window bounds from columns named after the fields."""
        return cls(*map(F.col, cls._fields))

    def columns(self) -> list[Column]:
        """Return the bounds aliased to the column names that ``per_row`` expects."""
        return [bound.alias(name) for name, bound in self._asdict().items()]

    def counts(self, ts: Column) -> Column:
        return ts <= self.snapshot_as_of

    def is_recent(self, ts: Column) -> Column:
        return ts.between(self.recent_from, self.snapshot_as_of)

    def is_prior(self, ts: Column) -> Column:
        return ts.between(self.prior_from, self.prior_to)
