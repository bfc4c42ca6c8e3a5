"""Run settings shared by every table of one build.

A run stamps each table it writes with one processing time and one run id, and
fixes the two date ranges that bound the star schema: the calendar (which also
bounds the facts) and the reporting window of the driver-by-day spine.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

# Default reporting ranges: the calendar covers June 2021, the spine its first fortnight.
DEFAULT_CALENDAR = (date(2021, 6, 1), date(2021, 6, 30))
DEFAULT_SPINE = (date(2021, 6, 1), date(2021, 6, 14))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class RunSettings:
    """Identity and parameters of one pipeline run."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_time: datetime = field(default_factory=_now)
    calendar_start: date = DEFAULT_CALENDAR[0]
    calendar_end: date = DEFAULT_CALENDAR[1]
    spine_start: date = DEFAULT_SPINE[0]
    spine_end: date = DEFAULT_SPINE[1]

    def __post_init__(self) -> None:
        if self.calendar_end < self.calendar_start:
            raise ValueError("calendar range is reversed")
        if self.spine_end < self.spine_start:
            raise ValueError("spine range is reversed")
        if self.run_time.tzinfo is None:
            raise ValueError("run_time must carry a time zone")

    @property
    def run_time_micros(self) -> int:
        """The run time as microseconds since the epoch (time-zone free)."""
        delta = self.run_time - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

    def with_ranges(self, calendar: tuple[date, date], spine: tuple[date, date]) -> "RunSettings":
        return replace(
            self,
            calendar_start=calendar[0],
            calendar_end=calendar[1],
            spine_start=spine[0],
            spine_end=spine[1],
        )
