"""Queries that fit models. Forecasts hold out the end of the period and never train on it."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from hailscope.jobs import forecasts
from hailscope.models import baselines, fares, importance, next_hour
from hailscope.models.history import before
from hailscope.plans.forecasting import scoring
from hailscope.plans.study import Study
from hailscope.runtime import materialize

# Twice-weekly forecast schedule, in days before the end of the period.
ISSUE_DAYS_BEFORE_END = (7, 4, 0)


def baseline_forecast_backtest(
    spark: SparkSession, data_dir: str, *, folds: int = 4, **settings
) -> DataFrame:
    """Backtest simple week-ahead forecasts per zone to get baseline errors for other models."""
    study = Study(spark, data_dir, **settings)
    return baselines.backtest(study.hourly_series, study.period, folds)


def boosted_demand_forecast(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Train, save, reload and evaluate one boosted-tree model of next-hour demand in all zones."""
    study = Study(spark, data_dir, **settings)
    features = scoring.build_feature_table(study, study.period)
    return forecasts.boosted_forecast(features, study.training_period, study.output)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, *, model: str | None = None, **settings
) -> DataFrame:
    """Score the period's last month, and the hour after it, with a saved model.

    If no ``model`` path is given, a model is first trained on the earlier months and saved.
    """
    study = Study(spark, data_dir, **settings)
    _, last_month = study.compared_months.values()
    if model is None:
        model = f"{study.output}/demand_model"
        scoring.train_model(study, model, last_month.start)
    first_hour, last_hour = (
        datetime.combine(day, time()) for day in (last_month.start, last_month.end)
    )
    return scoring.score_hours(study, model, first_hour, last_hour)


def forecast_feature_importance(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute boosted-model permutation importance of calendar, lag, weather and event features."""
    study = Study(spark, data_dir, **settings)
    features = materialize(scoring.build_feature_table(study, study.period))
    cutoff = study.training_period.end
    model = next_hour.train(
        features, next_hour.ALL_FEATURES, next_hour.BoostedTrees(), cutoff
    )
    return importance.compute_permutation_importance(
        model, features.filter(~before(cutoff))
    )


def forecast_model_selection(
    spark: SparkSession, data_dir: str, *, folds: int = 2, **settings
) -> DataFrame:
    """Choose between a linear model and shallow and deep trees by validation on later weeks."""
    study = Study(spark, data_dir, **settings)
    return forecasts.select_model(
        study.hourly_series, study.period.last_weeks(folds), study.output
    )


def zone_arima_forecast(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Fit a seasonal ARIMA model to every zone, and forecast the last week one hour ahead."""
    study = Study(spark, data_dir, **settings)
    return forecasts.arima_forecast(
        study.hourly_series, study.training_period, study.output
    )


def zone_trend_seasonal_forecast(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Forecast each zone's entire last week from trend, daily seasonality and holidays."""
    study = Study(spark, data_dir, **settings)
    return forecasts.run_additive_forecast(
        study.hourly_series, study.holidays, study.training_period, study.output
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, *, min_hours: int = 50, **settings
) -> DataFrame:
    """Compute 80% prediction intervals for each zone's next-hour demand, for fleet planning.

    A demand level gets its own interval if it has at least ``min_hours`` training hours.
    """
    study = Study(spark, data_dir, **settings)
    cutoff = study.training_period.end
    return forecasts.interval_forecast(
        study.hourly_series, cutoff, study.output, min_hours
    )


def week_ahead_forecast_publish(
    spark: SparkSession, data_dir: str, *, issued_at: datetime | None = None, **settings
) -> DataFrame:
    """Upsert the latest week-ahead forecast per zone and hour into ``week_ahead_forecast``.

    Publishes the run for ``issued_at`` if given, else every scheduled run in the period's last week.
    """
    study = Study(spark, data_dir, **settings)
    end = datetime.combine(study.period.end, time())
    schedule = [end - timedelta(days=days) for days in ISSUE_DAYS_BEFORE_END]
    table = study.table("week_ahead_forecast")
    issue_times = [issued_at] if issued_at else schedule
    forecasts.publish_week_ahead(
        study.trips, study.zones, study.period.start, issue_times, table
    )
    return table.read()


def zone_profile_clusters(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Cluster zones by demand profile, separating commuter zones from entertainment zones."""
    study = Study(spark, data_dir, **settings)
    return forecasts.cluster_zones(study.trips, study.zones, study.period, study.output)


def robust_fare_fit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Fit a per-borough regression of fare on distance and duration, robust to invalid prices."""
    study = Study(spark, data_dir, **settings)
    return fares.fit_fare_model(study.clean_trips, study.zones)
