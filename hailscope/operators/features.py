"""Forecasting features for an hourly series. Each function adds columns and preserves the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lit,
    row_number,
    stack,
    stddev_samp,
    to_date,
    when,
)

from hailscope.functions import clock
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.enrich import with_calendar
from hailscope.operators.series import running_sum, zone_time_window
from hailscope.period import Period

CALENDAR_FEATURES = ("hour_of_day", "day_index", "weekend")
LAG_HOURS = (1, 24, 168)
ROLLING_MEAN_HOURS = (24, 168)
ROLLING_STD_HOURS = 24


def with_lags(series: DataFrame) -> DataFrame:
    """Add calendar fields, lagged demand ``lag_<h>`` and rolling ``mean_<h>`` and ``std_<h>``.

    Lag and rolling features use only preceding hours, and are null until the series covers their
    full lookback window.
    """
    window = zone_time_window()
    lags = {f"lag_{hours}": lag("trips", hours).over(window) for hours in LAG_HOURS}
    rolling_means = {
        f"mean_{hours}": (col("earlier") - lag("earlier", hours).over(window)) / hours
        for hours in ROLLING_MEAN_HOURS
    }
    rolling_std = when(
        row_number().over(window) > ROLLING_STD_HOURS,
        stddev_samp("trips").over(window.rowsBetween(-ROLLING_STD_HOURS, -1)),
    )
    return (
        with_calendar(series, *CALENDAR_FEATURES, time="hour_start")
        .withColumn("earlier", running_sum("trips") - col("trips"))
        .withColumns({**lags, **rolling_means, f"std_{ROLLING_STD_HOURS}": rolling_std})
        .drop("earlier")
    )


def with_holidays(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``holiday`` flag for the dates in ``holidays``, which may contain duplicates."""
    holiday_dates = holidays.select("holiday_date").distinct()
    joined = series.join(
        holiday_dates, to_date("hour_start") == col("holiday_date"), "left"
    )
    return joined.select(
        *series.columns, col("holiday_date").isNotNull().alias("holiday")
    )


def with_events(series: DataFrame, events: DataFrame, period: Period) -> DataFrame:
    """Add the number of ``active_events`` per zone and hour, and their total ``attendance``.

    Each event emits a positive delta in its first hour and a negative delta after its last, and
    running sums give the hourly totals. This takes two rows per event regardless of its duration
    and avoids a range join.
    """
    starts_at = col("starts_at")
    ends_at = col("ends_at")
    period_start = clock.timestamp_ntz_literal(period.start)
    first_hour = greatest(clock.hour_start(starts_at), period_start)
    deltas = stack(lit(2), first_hour, lit(1), clock.ceil_to_hour(ends_at), lit(-1))
    hourly_deltas = (
        events.filter((ends_at > starts_at) & (ends_at > period_start))
        .select("locationid", "expected_attendance", deltas.alias("hour_start", "sign"))
        .groupBy("locationid", "hour_start")
        .agg(
            F.sum("sign").alias("active_events"),
            F.sum(col("sign") * col("expected_attendance").cast("long")).alias(
                "attendance"
            ),
        )
    )
    return series.join(hourly_deltas, ["locationid", "hour_start"], "left").withColumns(
        {
            name: null_to_zero(running_sum(name))
            for name in ("active_events", "attendance")
        }
    )
