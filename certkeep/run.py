"""The run timestamp and login, passed explicitly so that runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

# Defaults for callers that pass no business date or login. Jobs never read the system clock.
DEFAULT_RUN_DATE = date(2025, 1, 1)
DEFAULT_LOGIN = "svc_nightly"


@dataclass(frozen=True)
class Run:
    """The timestamp and login of a run. Both are recorded in the rows it writes."""

    now: datetime
    login: str = DEFAULT_LOGIN

    @classmethod
    def on(cls, run_date: date, login: str = DEFAULT_LOGIN) -> Run:
        """Create a run timestamped at the start of ``run_date``."""
        return cls(datetime.combine(run_date, time.min), login)

    @property
    def today(self) -> date:
        return self.now.date()


def get_month_start_before(today: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months before ``today``."""
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return date(year, month + 1, 1)
