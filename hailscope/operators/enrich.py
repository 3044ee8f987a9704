"""Derived columns and calendar filters for trip rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, to_date

from hailscope.functions import clock
from hailscope.functions.measures import DURATION, duration_minutes
from hailscope.operators.joins import join_lookup

CALENDAR_FIELDS: dict[str, Callable[[Column], Column]] = {
    "hour_of_day": hour,
    "day_index": clock.day_index,
    "day_of_week": lambda timestamp: clock.day_name(clock.day_index(timestamp)),
    "weekend": clock.is_weekend,
    "request_date": to_date,
    "year_month": clock.month_start,
    "month_of_year": F.month,
}


def with_calendar(
    df: DataFrame, *fields: str, time: str = "request_datetime"
) -> DataFrame:
    """Add the given ``CALENDAR_FIELDS`` (all by default), derived from a wall-clock time column."""
    timestamp = col(time)
    field_names = fields or CALENDAR_FIELDS
    return df.withColumns(
        {name: CALENDAR_FIELDS[name](timestamp) for name in field_names}
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration``, the metered time in whole minutes."""
    return trips.withColumn(DURATION, duration_minutes(col("trip_time")))


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join the zone lookup on pickup location. Unmatched trips get null zone columns.

    The join is null-safe, so a lookup row with a null key matches trips with a null pickup location.
    """
    return join_lookup(
        trips, zones, col("pulocationid").eqNullSafe(col("locationid")), "left"
    )


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add all calendar fields, the trip duration and the pickup zone's lookup columns."""
    return with_zones(with_duration(with_calendar(trips)), zones)


def filter_by_day_type(trips: DataFrame, weekend: bool) -> DataFrame:
    """Filter to weekend or weekday trips. A null request time counts as a weekday."""
    return trips.filter(clock.is_weekend(col("request_datetime")) == weekend)


def filter_by_month(trips: DataFrame, month: int) -> DataFrame:
    """Filter to trips requested in the given month number, in any year.

    Uses ``year_month`` when available, as in an ingested table, to enable partition pruning.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"A month number lies between 1 and 12, not {month}")
    date_col = (
        "year_month" if ("year_month", "date") in trips.dtypes else "request_datetime"
    )
    return trips.filter(F.month(date_col) == month)
