"""Run parameters for the daily job."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta

from spintally.model import DAILY

# Standard normal quantiles for two-sided confidence levels, keyed by percentage.
Z_BY_CONFIDENCE = {90: 1.645, 95: 1.96, 99: 2.576}
DEFAULT_CONFIDENCE = 95
DEFAULT_Z = Z_BY_CONFIDENCE[DEFAULT_CONFIDENCE]


def utc_today() -> date:
    """Return today's date in UTC, regardless of the system time zone."""
    return datetime.now(UTC).date()


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range of dates ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class RunSettings:
    """Run date, grain and window lengths. The date is set once, so it is stable if a run crosses midnight.

    The lookback is deliberately longer than the month window: a row last active between the two
    cutoffs is still refreshed, so its counters reach 0 before it ages out of the lookback.
    """

    run_date: date = field(default_factory=utc_today)
    grain: str = DAILY
    week_days: int = 7
    month_days: int = 30
    lookback_days: int = 40
    z: float = DEFAULT_Z

    def __post_init__(self) -> None:
        if not 0 < self.week_days <= self.month_days <= self.lookback_days:
            raise ValueError(
                "horizons must satisfy 0 < week_days <= month_days <= lookback_days"
            )
        if not self.z > 0:
            raise ValueError("z must be positive")

    @property
    def periods(self) -> dict[str, int]:
        """The length in days of each rolling period."""
        return {"week": self.week_days, "month": self.month_days}

    def days_back(self, days: int) -> date:
        """Return the date `days` days before the run date."""
        return self.run_date - timedelta(days=days)

    def on(self, run_date: date) -> RunSettings:
        """Return a copy of these settings with a different run date."""
        return replace(self, run_date=run_date)
