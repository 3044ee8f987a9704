"""Calendar fields and arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps around DST transitions. This module avoids them, so results do not depend on the
time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    get,
    hour,
    lit,
    to_date,
    trunc,
    weekday,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
FIRST_WEEKEND_DAY = DAY_NAMES.index("Saturday")
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
EPOCH = date(1970, 1, 1)

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_index(time: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(time)


def day_name(index: Column) -> Column:
    """Return the full English day name for a day-of-week index."""
    return get(lit(list(DAY_NAMES)), index)


def is_weekend(time: Column) -> Column:
    """Return true for Saturdays and Sundays, and false for other days and null timestamps."""
    return coalesce(day_index(time) >= FIRST_WEEKEND_DAY, lit(False))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(time), "month")


def week_start(time: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_date(time), "week")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(to_date(time).cast("timestamp_ntz"), hour(time))


def ceil_to_hour(time: Column) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    return hour_start(time + lit(HOUR - MICROSECOND))


def hour_of_week(time: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return day_index(time) * HOURS_PER_DAY + hour(time)


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add a number of hours to a timestamp."""
    return time + lit(HOUR) * hours


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Count whole ``unit`` intervals from ``start`` to ``end``; negative if ``end`` is earlier."""
    return call_function("div", end - start, lit(unit))


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock time that lies a number of microseconds after 1970-01-01 00:00."""
    return timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * micros
