"""Weather station readings, aggregated per borough and hour and joined to demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from hailscope.functions import clock
from hailscope.functions.numeric import finite_or_null, nan_to_null
from hailscope.operators.versions import get_latest_per_key

WEATHER_MEASURES = ("temperature_c", "precipitation_mm", "wind_kmh")
MAX_READING_AGE_HOURS = 3

_BOROUGH_HOUR_KEY = ["borough", "hour_start"]


def with_latest_weather(
    series: DataFrame,
    zones: DataFrame,
    readings: DataFrame,
    max_age_hours: int = MAX_READING_AGE_HOURS,
) -> DataFrame:
    """Add the borough's latest reading as of the start of each hour, or nulls if all are stale.

    Each reading is exploded into the few hours it is valid for, which turns this as-of join into an
    aggregate and an equi-join. Timestamp ties go to the highest ID, which is the latest revision.
    """
    observed_at = col("observed_at")
    candidates = (
        readings.withColumn("wait", explode(sequence(lit(0), lit(max_age_hours))))
        .withColumn(
            "hour_start", clock.add_hours(clock.ceil_to_hour(observed_at), col("wait"))
        )
        .filter(col("hour_start") <= clock.add_hours(observed_at, max_age_hours))
    )
    latest = get_latest_per_key(
        candidates, _BOROUGH_HOUR_KEY, ["observed_at", "reading_id"]
    ).select(
        *_BOROUGH_HOUR_KEY,
        "reading_id",
        *(nan_to_null(col(name)).alias(name) for name in WEATHER_MEASURES),
    )
    return _join_by_borough_hour(series, zones, latest)


def with_peak_weather(
    series: DataFrame, zones: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add the maximum finite values observed in the borough during each hour.

    These describe the hour itself, so they suit analysis but would leak future data in a forecast.
    """
    return _join_by_borough_hour(series, zones, hourly_peaks(readings))


def hourly_peaks(readings: DataFrame) -> DataFrame:
    """Return each measure's maximum finite value per borough and hour, across all revisions."""
    hour = clock.hour_start(col("observed_at")).alias("hour_start")
    peaks = (F.max(finite_or_null(col(name))).alias(name) for name in WEATHER_MEASURES)
    return readings.groupBy("borough", hour).agg(*peaks)


def _join_by_borough_hour(
    series: DataFrame, zones: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Left-join values per borough and hour onto a zone series."""
    value_cols = [name for name in hourly.columns if name not in _BOROUGH_HOUR_KEY]
    series_with_borough = series.join(
        zones.select("locationid", "borough"), "locationid", "left"
    )
    return series_with_borough.join(hourly, _BOROUGH_HOUR_KEY, "left").select(
        *series.columns, *value_cols
    )
