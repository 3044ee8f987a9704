"""Queries that test demand and trip patterns for statistical significance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.operators import (
    correlation,
    features,
    normality,
    serial,
    two_sample,
    weather,
)
from hailscope.plans.study import Study

CORRELATED_FEATURES = (
    *features.CALENDAR_FEATURES,
    *(f"lag_{hours}" for hours in features.LAG_HOURS),
    "temperature_c",
    "precipitation_mm",
)


def demand_normality_test(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Test each zone's daily demand for normality (Shapiro-Wilk)."""
    study = Study(spark, data_dir, **settings)
    return normality.shapiro_wilk(study.daily_series, study.period.days)


def weekend_weekday_test(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare each zone's daily demand on weekends and weekdays (Mann-Whitney)."""
    return two_sample.compare_weekend_weekday(
        Study(spark, data_dir, **settings).daily_series
    )


def busy_quiet_zone_test(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Test if one month's busiest and quietest zones differ in the next (Welch, Mann-Whitney)."""
    study = Study(spark, data_dir, **settings)
    ranking_month, test_month = study.compared_months.values()
    return two_sample.compare_busy_quiet_zones(
        study.trips, study.zones, ranking_month, test_month, study.limits
    )


def month_distribution_shift(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute month-over-month drift in each zone's clean trip measures (Kolmogorov-Smirnov)."""
    study = Study(spark, data_dir, **settings)
    return two_sample.compute_distribution_shift(
        study.clean_trips, study.compared_months
    )


def trip_measure_correlation(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute linear and rank correlations between distance, duration and fare of clean trips."""
    return correlation.compute_measure_correlations(
        Study(spark, data_dir, **settings).clean_trips
    )


def demand_feature_correlation(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Correlate calendar, lag and weather features with each zone's hourly demand (Spearman)."""
    study = Study(spark, data_dir, **settings)
    df = weather.with_peak_weather(study.hourly_series, study.zones, study.weather)
    return correlation.compute_feature_correlations(
        features.with_lags(df), CORRELATED_FEATURES
    )


def demand_autocorrelation(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the autocorrelation of each zone's hourly demand for lags up to a week."""
    return serial.autocorrelation(Study(spark, data_dir, **settings).hourly_series)


def demand_partial_autocorrelation(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute the partial autocorrelation of each zone's hourly demand for lags up to a week."""
    return serial.partial_autocorrelation(
        Study(spark, data_dir, **settings).hourly_series
    )


def demand_stationarity_test(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Test each zone's hourly demand for level or trend stationarity (augmented Dickey-Fuller)."""
    return serial.run_adf_test(Study(spark, data_dir, **settings).hourly_series)
