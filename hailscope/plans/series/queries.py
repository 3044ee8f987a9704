"""Queries on each zone's zero-filled demand series for the period, counted from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.operators import effects, features, series, weather
from hailscope.plans.study import Study


def zone_hour_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write ``zone_hour_demand``: zero-filled trip counts for every zone and hour of the period."""
    study = Study(spark, data_dir, **settings)
    return study.table("zone_hour_demand").replace(study.hourly_series)


def demand_lag_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write ``lag_features``: calendar fields, lagged demand and rolling statistics per hour."""
    study = Study(spark, data_dir, **settings)
    return study.table("lag_features").replace(features.with_lags(study.hourly_series))


def demand_weather_features(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Write ``weather_features``: each zone's latest borough reading as of each hour's start."""
    study = Study(spark, data_dir, **settings)
    features_df = weather.with_latest_weather(
        study.hourly_series, study.zones, study.weather
    )
    return study.table("weather_features").replace(features_df)


def demand_event_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write ``event_features``: public holidays and active events for each zone and hour."""
    study = Study(spark, data_dir, **settings)
    with_holidays_df = features.with_holidays(study.hourly_series, study.holidays)
    features_df = features.with_events(with_holidays_df, study.events, study.period)
    return study.table("event_features").replace(features_df)


def demand_gaps(
    spark: SparkSession, data_dir: str, *, min_hours: int = 3, **settings
) -> DataFrame:
    """Find consecutive hours with no requests in a zone, to detect outages before forecasting."""
    return series.find_gaps(Study(spark, data_dir, **settings).hourly_series, min_hours)


def demand_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.0, **settings
) -> DataFrame:
    """Detect dates on which a zone's demand was an outlier for that day type."""
    return series.detect_anomalies(
        Study(spark, data_dir, **settings).daily_series, threshold
    )


def demand_decomposition(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Decompose each zone's hourly demand into trend, weekly seasonality and residual."""
    return series.decompose(Study(spark, data_dir, **settings).hourly_series)


def zone_weekly_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build each zone's hour-of-week profile to distinguish commuter from entertainment zones."""
    return series.weekly_profile(Study(spark, data_dir, **settings).hourly_series)


def weather_demand_effect(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute each borough's demand uplift from precipitation, relative to comparable dry hours."""
    study = Study(spark, data_dir, **settings)
    return effects.compute_precipitation_uplift(
        study.trips, study.zones, study.weather, study.period
    )


def holiday_event_demand_effect(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute each zone's demand uplift from holidays and venue events, versus regular hours."""
    study = Study(spark, data_dir, **settings)
    return effects.compute_calendar_uplift(
        study.hourly_series, study.holidays, study.events, study.period
    )
