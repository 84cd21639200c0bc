"""Lazy DataFrame access to the raw and cleaned tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, features, labels, panels, roster
from holdfast.runtime import create_small_df
from holdfast.settings import Settings
from holdfast.sources import catalog, raw
from holdfast.sources.store import Store, Table

Day = date | str | None


def as_date(day: Day) -> date | None:
    """Parse an ISO date string; return a date or ``None`` unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


class Inputs:
    """Input tables shared by most jobs. The check-in log is required and the roster is optional.

    The directory may also be a store populated by ``attendance_ingest`` and ``roster_ingest``. In that case, the
    cleaned tables are read instead of the raw ones, without reparsing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        """Read a required raw table."""
        return raw.read_table(
            self.spark, self.folder, name, self.settings.csv_null_tokens
        )

    def optional_table(self, name: str) -> DataFrame | None:
        """Read a raw table, or return ``None`` if it does not exist."""
        return raw.find_table(
            self.spark, self.folder, name, self.settings.csv_null_tokens
        )

    @cached_property
    def _supplied_memberships(self) -> DataFrame | None:
        raw_df = self.optional_table("memberships")
        return self._stored(catalog.ROSTER) if raw_df is None else raw_df

    def _stored(self, table: Table) -> DataFrame | None:
        store = Store(self.spark, self.folder)
        return store.get(table) if store.has(table) else None

    @property
    def label_mode(self) -> str:
        return (
            labels.NO_ROSTER_MODE
            if self._supplied_memberships is None
            else labels.ROSTER_MODE
        )

    @cached_property
    def raw_memberships(self) -> DataFrame:
        """The raw membership history, or an empty DataFrame if there is no roster."""
        if self._supplied_memberships is None:
            return create_small_df(self.spark, [], raw.STREAM_SCHEMAS["memberships"])
        return self._supplied_memberships

    @cached_property
    def checkins(self) -> DataFrame:
        return self._checkins_until(None)

    @cached_property
    def _attendance(self) -> DataFrame | None:
        return self.optional_table("attendance")

    def _checkins_until(self, end_date: date | None) -> DataFrame:
        if self._attendance is not None:
            return cleaning.clean_checkins(self._attendance, self.settings, end_date)
        if (stored_df := self._stored(catalog.CHECKINS)) is None:
            raise raw.missing_table_error(self.spark, self.folder, "attendance")
        return stored_df

    @cached_property
    def memberships(self) -> DataFrame:
        return cleaning.clean_memberships(self.raw_memberships, self.settings)

    @cached_property
    def roster(self) -> DataFrame:
        return roster.build_current_roster(self.memberships, self.checkins)

    def snapshot_date(self, as_of: Day = None) -> date:
        """Return the latest date allowed by the check-in log, today, the snapshot cap and ``as_of``, if given."""
        upper_bounds = (self.settings.today, self.settings.snapshot_cap, as_date(as_of))
        return features.resolve_snapshot_date(self.checkins, *upper_bounds)

    def profiles(self, day: date) -> DataFrame:
        return features.member_profiles(
            self.checkins, self.memberships, day, self.settings.activity
        )

    def features(self, day: date) -> DataFrame:
        return features.build_feature_snapshot(
            self._checkins_until(day), self.memberships, day, self.settings.activity
        )

    def training(self, day: date) -> DataFrame:
        return labels.build_training_set(self.features(day))

    def snapshots(self, dates: Sequence[date]) -> DataFrame:
        checkins = self._checkins_until(max(dates, default=None))
        return panels.snapshots(
            checkins, self.memberships, dates, self.settings.activity
        )
