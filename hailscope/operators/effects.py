"""Demand uplift from rain, holidays and events, relative to comparable baseline hours.

Expected demand for an hour is the mean over baseline hours with the same location, hour of the
day and day type. Hours without a baseline are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, try_divide, when

from hailscope.functions import clock
from hailscope.operators.demand import hourly_counts
from hailscope.operators.features import with_events, with_holidays
from hailscope.operators.places import with_borough
from hailscope.operators.weather import hourly_peaks
from hailscope.period import Period


def compute_precipitation_uplift(
    trips: DataFrame, zones: DataFrame, readings: DataFrame, period: Period
) -> DataFrame:
    """Compare demand in wet and dry hours per borough. Hours without a reading are excluded."""
    join_keys = ["borough", "hour_start"]
    zone_hours = hourly_counts(
        trips.filter(period.contains("request_datetime")), "pulocationid"
    )
    demand = (
        with_borough(zone_hours, zones)
        .groupBy(*join_keys)
        .agg(F.sum("trips").alias("trips"))
    )
    hourly_weather = (
        hourly_peaks(readings.filter(period.contains("observed_at")))
        .filter(col("precipitation_mm").isNotNull())
        .join(zones, "borough", "left_semi")
    )
    hourly = hourly_weather.join(demand, join_keys, "left").fillna(0, "trips")
    uplift = _compute_uplift(
        hourly, "borough", when(col("precipitation_mm") > 0, "wet")
    )
    return uplift.drop("occasion").withColumnsRenamed(
        {"hours": "wet_hours", "trips": "wet_trips"}
    )


def compute_calendar_uplift(
    series: DataFrame, holidays: DataFrame, events: DataFrame, period: Period
) -> DataFrame:
    """Compute demand uplift per zone and ``occasion``: ``holiday``, ``event`` or ``both``."""
    is_holiday = col("holiday")
    has_event = col("active_events") > 0
    occasion = (
        when(is_holiday & has_event, "both")
        .when(is_holiday, "holiday")
        .when(has_event, "event")
    )
    hourly = with_events(with_holidays(series, holidays), events, period)
    return _compute_uplift(hourly, "locationid", occasion)


def _compute_uplift(
    hourly: DataFrame, location_col: str, occasion: Column
) -> DataFrame:
    """Compare actual and expected trips per location and occasion, which is null for baseline hours."""
    timestamp = col("hour_start")
    baseline_window = Window.partitionBy(
        location_col, hour(timestamp), clock.is_weekend(timestamp)
    )
    expected = avg(when(occasion.isNull(), col("trips"))).over(baseline_window)
    totals = (
        hourly.select(
            location_col,
            occasion.alias("occasion"),
            "trips",
            expected.alias("expected"),
        )
        .dropna()
        .groupBy(location_col, "occasion")
        .agg(
            count("*").alias("hours"),
            F.sum("trips").alias("trips"),
            F.sum("expected").alias("expected_trips"),
        )
    )
    return totals.withColumn("uplift", try_divide("trips", "expected_trips"))
