"""Date ranges of whole calendar days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hailscope.functions.clock import (
    FIRST_WEEKEND_DAY,
    HOURS_PER_DAY,
    timestamp_ntz_literal,
)

# Models need one week to populate lag features and at least one more for training.
MIN_HISTORY_WEEKS = 2


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A period must end after it starts: {self.start} to {self.end}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def hours(self) -> int:
        return self.days * HOURS_PER_DAY

    @property
    def weekend_days(self) -> int:
        return sum(day.weekday() >= FIRST_WEEKEND_DAY for day in self._dates())

    @property
    def weekdays(self) -> int:
        return self.days - self.weekend_days

    def days_of_type(self, is_weekend: Column) -> Column:
        """Return the weekend day count where ``is_weekend`` is true, else the weekday count."""
        return when(is_weekend, self.weekend_days).otherwise(self.weekdays)

    def contains(self, time_col: str) -> Column:
        """Check whether a wall-clock time is in the period; supports Parquet predicate pushdown."""
        timestamp = col(time_col)
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )

    def months(self) -> list[Period]:
        """Split the period at calendar month boundaries."""
        starts = [day for day in self._dates() if day.day == 1 or day == self.start]
        return [
            Period(*bounds)
            for bounds in zip(starts, [*starts[1:], self.end], strict=True)
        ]

    def last_weeks(self, count: int) -> list[Period]:
        """Return the last ``count`` seven-day periods, oldest first; requires prior history."""
        week = timedelta(weeks=1)
        required_weeks = count + MIN_HISTORY_WEEKS
        if self.end - required_weeks * week < self.start:
            raise ValueError(
                f"Holding out {count} week(s) needs a period of {required_weeks} or more."
            )
        return [
            Period(self.end - k * week, self.end - (k - 1) * week)
            for k in range(count, 0, -1)
        ]

    def _dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.days)]
