"""Jobs that train models and save them with their forecasts and error metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hailscope.models import additive, arima, clusters, intervals, next_hour, week_ahead
from hailscope.models.errors import coverage_by_zone, error_metrics, errors_by_zone
from hailscope.models.history import before
from hailscope.models.next_hour import (
    ALL_FEATURES,
    DEMAND_FEATURES,
    BoostedTrees,
    Learner,
    Linear,
)
from hailscope.operators.frames import union_all
from hailscope.operators.series import hourly_series
from hailscope.period import Period
from hailscope.runtime import run_concurrently, materialize
from hailscope.sources.saved_models import load_model, save_model
from hailscope.sources.table import Table, store, store_all

CANDIDATES: Mapping[str, Learner] = {
    "linear": Linear(),
    "shallow_trees": BoostedTrees(depth=3),
    "deep_trees": BoostedTrees(depth=6, trees=6),
}

_FORECAST_COLUMNS = ("locationid", "hour_start", "trips", "forecast")


def boosted_forecast(
    features: DataFrame,
    training: Period,
    output_dir: str,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Train on the ``training`` period and generate one-hour-ahead forecasts for later hours.

    Writes ``boosted_features``, ``boosted_model``, ``boosted_forecasts`` and ``boosted_errors``.
    The model is reloaded before scoring to verify that the saved artifact works.
    """
    spark = features.sparkSession
    model_path = f"{output_dir}/boosted_model"
    cutoff = training.end
    feature_table = store(features, f"{output_dir}/boosted_features")
    model = next_hour.train(feature_table, ALL_FEATURES, learner, cutoff)
    settings = {"history_start": training.start, "cutoff": cutoff, **asdict(learner)}
    save_model(spark, model, model_path, settings)
    scored = next_hour.predict(
        load_model(spark, model_path), feature_table.filter(~before(cutoff))
    )
    forecasts = store(
        scored.select(*_FORECAST_COLUMNS), f"{output_dir}/boosted_forecasts"
    )
    store(errors_by_zone(forecasts), f"{output_dir}/boosted_errors")
    return forecasts


def select_model(
    series: DataFrame,
    folds: Sequence[Period],
    output_dir: str,
    candidates: Mapping[str, Learner] = CANDIDATES,
) -> DataFrame:
    """Backtest each candidate on every fold and flag the one with the lowest RMSE as ``chosen``.

    Each model is trained on the data preceding its fold. Writes ``candidate_forecasts``, per-fold
    ``candidate_errors`` and ``chosen_model``, the best candidate's model for the last fold. Ties
    are broken alphabetically by name.
    """
    spark = series.sparkSession
    features = materialize(next_hour.build_demand_features(series))
    trials = [(name, fold) for name in candidates for fold in folds]
    train_tasks = (
        partial(
            next_hour.train, features, DEMAND_FEATURES, candidates[name], fold.start
        )
        for name, fold in trials
    )
    models = dict(zip(trials, run_concurrently(spark, train_tasks), strict=True))
    trial_forecasts = (
        next_hour.predict(model, features.filter(fold.contains("hour_start")))
        .select(lit(name).alias("candidate"), *_FORECAST_COLUMNS)
        .withColumn("fold_start", lit(fold.start))
        for (name, fold), model in models.items()
    )
    combined = union_all(trial_forecasts).hint("rebalance")
    forecasts = store(combined, f"{output_dir}/candidate_forecasts")
    fold_metrics = forecasts.groupBy("candidate", "fold_start").agg(*error_metrics())
    store(fold_metrics, f"{output_dir}/candidate_errors")

    overall_metrics = forecasts.groupBy("candidate").agg(*error_metrics())
    best_name = overall_metrics.orderBy("rmse", "candidate").first()["candidate"]
    settings = {
        "candidate": best_name,
        "cutoff": folds[-1].start,
        **asdict(candidates[best_name]),
    }
    save_model(
        spark, models[best_name, folds[-1]], f"{output_dir}/chosen_model", settings
    )
    return forecasts.drop("fold_start").withColumn(
        "chosen", col("candidate") == best_name
    )


def arima_forecast(series: DataFrame, training: Period, output_dir: str) -> DataFrame:
    """Fit ARIMA per zone and write ``arima_models``, ``arima_forecasts`` and ``arima_errors``."""
    series = materialize(series)
    zone_models = materialize(arima.fit_zones(series, training))
    tables = {
        "arima_models": zone_models.drop("forecasts"),
        "arima_forecasts": arima.build_forecast_rows(series, zone_models, training.end),
    }
    forecasts = store_all(tables, output_dir)["arima_forecasts"]
    store(errors_by_zone(forecasts), f"{output_dir}/arima_errors")
    return forecasts


def run_additive_forecast(
    series: DataFrame, holidays: DataFrame, training: Period, output_dir: str
) -> DataFrame:
    """Write per-zone slopes and levels to ``additive_model`` and forecast the holdout hours."""
    features = materialize(additive.add_time_features(series, holidays, training.start))
    model = store(additive.fit(features, training.end), f"{output_dir}/additive_model")
    return additive.forecast(features, model, training.end)


def interval_forecast(
    series: DataFrame, cutoff: date, output_dir: str, min_hours: int = 50
) -> DataFrame:
    """Compute next-hour 80% prediction intervals and their coverage per zone.

    Writes ``forecast_intervals`` and ``interval_coverage``.
    """
    features = materialize(
        next_hour.build_demand_features(series).dropna(subset="excess")
    )
    model = next_hour.train(features, DEMAND_FEATURES, Linear(), cutoff)
    scored = intervals.with_prediction_interval(
        next_hour.predict(model, features), cutoff, min_hours=min_hours
    )
    forecasts = store(scored, f"{output_dir}/forecast_intervals")
    store(coverage_by_zone(forecasts), f"{output_dir}/interval_coverage")
    return forecasts


def publish_week_ahead(
    trips: DataFrame,
    zones: DataFrame,
    history_start: date,
    issue_times: Sequence[datetime],
    table: Table,
) -> None:
    """Upsert a week-ahead forecast for each issue time in sequence.

    The most recently issued forecast is kept for each zone and hour, regardless of publish order.
    Runs that are already published are skipped. All runs share a single scan of the trips.
    """
    for issued_at in issue_times:
        if issued_at != issued_at.replace(minute=0, second=0, microsecond=0):
            raise ValueError(f"Forecasts are issued on the hour, not at {issued_at}")
        if issued_at.date() - history_start < timedelta(weeks=1):
            raise ValueError(
                f"A forecast issued at {issued_at} has less than a week of history"
            )
    pending = [
        issued_at
        for issued_at in issue_times
        if issued_at.isoformat() not in table.marks
    ]
    if not pending:
        return
    history_period = Period(history_start, max(pending).date() + timedelta(days=1))
    series = materialize(hourly_series(trips, zones, history_period))
    for issued_at in pending:
        forecast = week_ahead.forecast_week(series, issued_at)
        run_marker = {issued_at.isoformat(): len(table.marks) + 1}
        table.upsert(
            forecast, ["locationid", "hour_start"], ["issued_at"], marks=run_marker
        )


def cluster_zones(
    trips: DataFrame, zones: DataFrame, period: Period, output_dir: str
) -> DataFrame:
    """Cluster zones by demand profile, write ``cluster_centres`` and return the assignments."""
    profiles = materialize(clusters.build_zone_profiles(trips, zones, period))
    assignments = materialize(clusters.assign_clusters(profiles))
    centroids = store(
        clusters.compute_centroids(assignments), f"{output_dir}/cluster_centres"
    )
    return clusters.compute_centroid_distances(assignments, centroids)
