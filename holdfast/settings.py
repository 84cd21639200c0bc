"""Business rules and run dates, passed to each job as a ``Settings`` instance."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class ActivityRules:
    """How check-ins are counted. Window bounds are days before the snapshot, both ends included."""

    recent_days: int = 28
    prior_end_days: int = 29
    lookback_days: int = 84
    tracked_class_type: str = "endurance"

    @property
    def recent_weeks(self) -> float:
        return self.recent_days / 7

    @property
    def prior_weeks(self) -> float:
        return (self.lookback_days - self.recent_days) / 7


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees.

    Regardless of dataset size, a ``validation_share`` fraction of the training rows is held out for early stopping.
    Boosting stops when a tree's relative improvement in validation loss is below ``min_gain * learning_rate``. With
    ``validation_share=0``, all rows are used to train ``max_rounds`` trees.
    """

    learning_rate: float = 0.1
    max_rounds: int = 100
    max_leaves: int = 31
    min_leaf_rows: int = 20
    validation_share: float = 0.1
    min_gain: float = 0.02


@dataclass(frozen=True)
class OutreachPolicy:
    """Contact list eligibility rules, list size and cooldown between contacts."""

    size: int = 15
    plans: tuple[str, ...] = ("Unlimited", "Limited")
    min_days_away: int = 21
    max_days_away: int = 45
    include_churned: bool = True
    rest_days: int = 28


@dataclass(frozen=True)
class Settings:
    """All configuration that affects job results.

    Jobs never read the system clock, so results are deterministic for the same data and settings. The default dates
    are therefore fixed; a scheduled run passes ``Settings.on(date.today())``.
    """

    today: date = date(2024, 10, 1)
    snapshot_cap: date = date(2024, 9, 28)
    history_start: date = date(2023, 1, 1)
    acquired_on: date = date(2023, 7, 1)

    default_class_type: str = "CrossFit"
    extra_time_formats: tuple[str, ...] = ()
    csv_null_tokens: tuple[str, ...] = ()

    lookahead_days: int = 30
    inactivity_days: int = 14
    min_recent_checkins: int = 1
    top_share: float = 0.20
    holdout_share: float = 0.25
    seed: int = 42
    parallel_fits: int = 9

    activity: ActivityRules = ActivityRules()
    boosting: Boosting = Boosting()
    outreach: OutreachPolicy = OutreachPolicy()

    @classmethod
    def on(cls, today: date, **overrides) -> Settings:
        """Create settings for a run on ``today``, with snapshot dates capped at that day."""
        return cls(**{"today": today, "snapshot_cap": today, **overrides})

    def weekly_dates(self, weeks: int = 13) -> list[date]:
        """Return the last ``weeks`` weekly snapshot dates, oldest first."""
        return dates_between(
            self.snapshot_cap - timedelta(weeks=weeks - 1), self.snapshot_cap, 7
        )

    @property
    def settled_date(self) -> date:
        """The latest weekly snapshot date whose lookahead window has fully elapsed as of ``today``."""
        remaining_days = self.lookahead_days - (self.today - self.snapshot_cap).days
        return self.snapshot_cap - timedelta(weeks=max((remaining_days + 6) // 7, 0))

    def panel_dates(self, count: int = 13) -> list[date]:
        """Return ``count`` snapshot dates at four-week intervals ending on ``settled_date``, oldest first."""
        return dates_between(
            self.settled_date - timedelta(weeks=4 * (count - 1)), self.settled_date, 28
        )

    @property
    def last_full_month(self) -> date:
        """The last day of the month before the snapshot cap's."""
        return self.snapshot_cap.replace(day=1) - timedelta(days=1)


DEFAULTS = Settings()


def dates_between(start_date: date, end_date: date, step_days: int) -> list[date]:
    """Return dates from ``start_date`` to ``end_date`` inclusive, at intervals of ``step_days``."""
    return [
        start_date + timedelta(days=offset)
        for offset in range(0, (end_date - start_date).days + 1, step_days)
    ]
