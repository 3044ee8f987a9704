"""Tests that forecasts beat naive baselines on held-out hours without leaking future data."""

from __future__ import annotations

import json
import shutil
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, weekday, when

from hailscope.jobs import forecasts
from hailscope.models import arima, intervals, next_hour, week_ahead
from hailscope.models.importance import compute_permutation_importance
from hailscope.models.next_hour import DEMAND_FEATURES, BoostedTrees
from hailscope.period import Period
from hailscope.plans.forecasting import queries, scoring
from hailscope.plans.study import Study
from hailscope.runtime import run_concurrently
from hailscope.sources import schemas
from hailscope.sources.saved_models import load_model
from hailscope.sources.schemas import InputError
from hailscope.sources.table import load
from tests.comparing import collect_sorted_tuples
from tests.event_log import UNSCALABLE_OPERATORS, recorded
from tests.made_up import START, at, create_df, create_hourly_series_df, trip
from tests.stopping import Stopped, stop_before_commit

HOURS_PER_WEEK = 168
TRAINING_PERIOD = Period(START.date(), date(2024, 1, 29))
ML_QUERIES = (
    queries.boosted_demand_forecast,
    queries.forecast_model_selection,
    queries.forecast_feature_importance,
    queries.zone_arima_forecast,
    queries.forecast_intervals,
    queries.week_ahead_forecast_publish,
    queries.saved_model_scoring,
)


def to_zone_hour_matrix(df, column):
    """Pivot a column into a zone-by-hour array. Raises on duplicate (zone, hour) keys."""
    pdf = df.select("locationid", "hour_start", column).toArrow().to_pandas()
    return pdf.pivot(index="locationid", columns="hour_start", values=column).to_numpy(
        float
    )


def rmse(forecast, actual):
    return np.sqrt(np.mean((forecast - actual) ** 2))


def assert_beats_baselines(forecast, demand):
    history = demand[:, :-HOURS_PER_WEEK]
    actual = demand[:, -HOURS_PER_WEEK:]
    assert forecast.shape == actual.shape
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert rmse(forecast, actual) <= rmse(history[:, -HOURS_PER_WEEK:], actual)
    assert rmse(forecast, actual) <= 1.1 * rmse(
        history.mean(axis=1, keepdims=True), actual
    )


@pytest.fixture(scope="module")
def demand(spark, sample_tables):
    return to_zone_hour_matrix(Study(spark, sample_tables).hourly_series, "trips")


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def learnt(spark, sample_tables, output):
    """Map each ML query to its result on the sample tables, and ``work`` to the event log."""
    runs = [
        partial(query, spark, sample_tables, output_dir=output) for query in ML_QUERIES
    ]
    with recorded(spark, Path(output)) as event_log:
        return dict(
            zip(ML_QUERIES, run_concurrently(spark, runs), strict=True), work=event_log
        )


@pytest.fixture(scope="module")
def odd_zones():
    """Return five weeks of hourly counts for busy, sparse, empty, constant and spiky zones."""
    rng = np.random.default_rng(4)
    hours = np.arange(5 * HOURS_PER_WEEK)
    daily_cycle = 1 + 0.8 * np.sin(hours * 2 * np.pi / 24)
    multiplier = np.where(hours // 24 == 16, 30, 1)
    spiky = rng.poisson(300 * daily_cycle) * multiplier + 100_000 * (hours == 300)
    busy = rng.poisson(900 * daily_cycle)
    sparse = rng.poisson(daily_cycle / 50)
    return np.array([busy, sparse, np.zeros_like(hours), np.full_like(hours, 3), spiky])


@pytest.mark.parametrize(
    ("query", "errors"),
    [
        (queries.boosted_demand_forecast, "boosted_errors"),
        (queries.zone_arima_forecast, "arima_errors"),
    ],
)
def test_next_hour_models_beat_baselines(spark, learnt, demand, output, query, errors):
    forecast = to_zone_hour_matrix(learnt[query], "forecast")
    actual = demand[:, -HOURS_PER_WEEK:]
    assert (to_zone_hour_matrix(learnt[query], "trips") == actual).all()
    assert_beats_baselines(forecast, demand)

    overall, *per_zone = collect_sorted_tuples(
        load(spark, f"{output}/{errors}"), "locationid", "mae", "rmse"
    )
    assert overall[2] == pytest.approx(rmse(forecast, actual))
    assert [row[1] for row in per_zone] == pytest.approx(
        np.abs(forecast - actual).mean(axis=1)
    )


def test_model_selection_saves_lowest_rmse_candidate(spark, learnt, demand, output):
    predictions = learnt[queries.forecast_model_selection]
    actual = demand[:, -2 * HOURS_PER_WEEK :]
    errors = {
        name: rmse(
            to_zone_hour_matrix(
                predictions.where(col("candidate") == name), "forecast"
            ),
            actual,
        )
        for name in forecasts.CANDIDATES
    }
    best = min(errors, key=errors.get)

    assert set(collect_sorted_tuples(predictions, "candidate", "chosen")) == {
        (name, name == best) for name in errors
    }
    assert errors[best] <= rmse(
        demand[:, -3 * HOURS_PER_WEEK : -HOURS_PER_WEEK], actual
    )
    assert load(spark, f"{output}/candidate_errors").count() == 6
    model_path = f"{output}/chosen_model"
    assert json.loads(load(spark, model_path).first()["settings"])["candidate"] == best
    assert load_model(spark, model_path).stages[-1].numFeatures == len(DEMAND_FEATURES)


def test_training_uses_no_unscalable_operators(learnt):
    operators = {node["nodeName"] for node in learnt["work"].operators()}
    assert operators and operators.isdisjoint(UNSCALABLE_OPERATORS)


def test_intervals_use_unrounded_residuals_from_levels_meeting_min_hours(spark):
    counts = {1: np.full(49, 1_000_004), 2: np.full(49, 110)}
    level = when(col("locationid") == 1, 1e6).otherwise(100.0)
    predictions = create_hourly_series_df(spark, counts).withColumn("forecast", level)
    filtered = predictions.where("locationid = 1 OR hour(hour_start) = 0")

    def get_bounds(min_hours):
        result = intervals.with_prediction_interval(
            filtered, date(2024, 1, 3), min_hours=min_hours
        )
        return collect_sorted_tuples(result, "low", "high")

    assert get_bounds(2) == [(110, 110), (1_000_004, 1_000_004)]
    assert get_bounds(3) == [(100, 100), (1_000_004, 1_000_004)]


def test_importance_covers_every_feature(learnt):
    importances = (
        learnt[queries.forecast_feature_importance].toPandas().sort_values("position")
    )
    assert sorted(importances["feature"]) == sorted(next_hour.ALL_FEATURES)
    assert set(importances["feature_group"]) == {"calendar", "lag", "weather", "event"}
    assert importances["importance"].sum() == pytest.approx(1)
    assert importances["rmse_increase"].is_monotonic_decreasing


def test_intervals_cover_demand_and_beat_fixed_quantile_baseline(
    spark, learnt, demand, output
):
    history = demand[:, :-HOURS_PER_WEEK]
    actual = demand[:, -HOURS_PER_WEEK:]
    low, high = (
        to_zone_hour_matrix(learnt[queries.forecast_intervals], bound)
        for bound in ("low", "high")
    )

    def interval_score(low, high):
        return np.mean(high - low + 10 * np.abs(actual - np.clip(actual, low, high)))

    covered = (low <= actual) & (actual <= high)
    assert ((low >= 0) & (low <= high)).all()
    assert covered.mean() >= 0.7
    assert interval_score(low, high) <= interval_score(
        *np.quantile(history, [0.1, 0.9], axis=1, keepdims=True)
    )
    stored_coverage = collect_sorted_tuples(load(spark, f"{output}/interval_coverage"))
    assert [row[1] for row in stored_coverage] == pytest.approx(covered.mean(axis=1))


def test_published_forecast_uses_latest_issue_time_per_hour(learnt, demand):
    published = learnt[queries.week_ahead_forecast_publish]
    assert_beats_baselines(
        to_zone_hour_matrix(published, "forecast")[:, :HOURS_PER_WEEK], demand
    )
    assert collect_sorted_tuples(
        published.groupBy("issued_at").agg(F.min("hour_start"), F.max("hour_start"))
    ) == [
        (at("2024-02-23"), at("2024-02-23"), at("2024-02-25 23:00")),
        (at("2024-02-26"), at("2024-02-26"), at("2024-02-29 23:00")),
        (at("2024-03-01"), at("2024-03-01"), at("2024-03-07 23:00")),
    ]


def boosted(series, _):
    features_df = next_hour.build_demand_features(series)
    model = next_hour.train(
        features_df,
        DEMAND_FEATURES,
        BoostedTrees(depth=3, trees=2),
        TRAINING_PERIOD.end,
    )
    return to_zone_hour_matrix(next_hour.predict(model, features_df), "forecast")[
        :, -HOURS_PER_WEEK:
    ]


def seasonal_arima(series, folder):
    return to_zone_hour_matrix(
        forecasts.arima_forecast(series, TRAINING_PERIOD, folder), "forecast"
    )


def weekly(series, _):
    return to_zone_hour_matrix(
        week_ahead.forecast_week(series, START + timedelta(weeks=4)), "forecast"
    )


def range_centre(series, folder):
    intervals_df = forecasts.interval_forecast(series, TRAINING_PERIOD.end, folder)
    return (
        to_zone_hour_matrix(intervals_df, "low")
        + to_zone_hour_matrix(intervals_df, "high")
    ) / 2


@pytest.mark.parametrize("model", [boosted, seasonal_arima, weekly, range_centre])
def test_models_handle_edge_case_zones_without_data_leakage(
    spark, odd_zones, tmp_path, model
):
    perturbed_counts = odd_zones.copy()
    perturbed_counts[:, -100:] += 500
    runs = [
        partial(
            model,
            create_hourly_series_df(spark, dict(enumerate(counts))),
            str(tmp_path / name),
        )
        for name, counts in (("original", odd_zones), ("altered", perturbed_counts))
    ]
    forecast, perturbed_forecast = run_concurrently(spark, runs)

    assert_beats_baselines(forecast, odd_zones)
    np.testing.assert_allclose(
        perturbed_forecast[:, :-99], forecast[:, :-99], rtol=1e-9
    )


def test_importance_ranks_predictive_feature_first(spark):
    rain = (F.hash("hour_start") % 3 == 0).cast("double")
    counts = np.random.default_rng(6).poisson(50, (4, 5 * HOURS_PER_WEEK))
    series = create_hourly_series_df(spark, dict(enumerate(counts))).withColumns(
        {"precipitation_mm": rain, "trips": col("trips") + 40 * rain}
    )
    features_df = next_hour.build_demand_features(series)
    features = ["hour_of_day", "precipitation_mm"]
    model = next_hour.train(
        features_df, features, BoostedTrees(depth=2, trees=2), TRAINING_PERIOD.end
    )
    holdout_df = features_df.where(~TRAINING_PERIOD.contains("hour_start"))
    first, second = (
        compute_permutation_importance(model, holdout_df).orderBy("position").collect()
    )

    assert (first["feature"], first["feature_group"]) == ("precipitation_mm", "weather")
    assert first["rmse_increase"] > 10 > 1 > abs(second["rmse_increase"])


def get_rmse_increases(series, features):
    features_df = next_hour.build_demand_features(series)
    model = next_hour.train(
        features_df, features, BoostedTrees(depth=2, trees=2), TRAINING_PERIOD.end
    )
    importances = compute_permutation_importance(
        model, features_df.where(~TRAINING_PERIOD.contains("hour_start"))
    )
    return dict(
        row[1:]
        for row in collect_sorted_tuples(
            importances, "position", "feature", "rmse_increase"
        )
    )


def test_importance_captures_hour_of_day_effect_via_baseline(spark):
    daily_cycle = 60 + 50 * np.sin(np.arange(5 * HOURS_PER_WEEK) * 2 * np.pi / 24)
    counts = np.random.default_rng(6).poisson(daily_cycle, (4, 5 * HOURS_PER_WEEK))
    rmse_increases = get_rmse_increases(
        create_hourly_series_df(spark, dict(enumerate(counts))), DEMAND_FEATURES
    )
    first, second, third, *_ = rmse_increases
    assert {first, second} == {"hour_of_day", "log_usual"}
    assert rmse_increases[second] > 30 > 1 > rmse_increases[third]


@pytest.mark.parametrize("weekends_too", [False, True])
def test_importance_captures_holiday_effect_with_or_without_weekend_effect(
    spark, weekends_too
):
    is_holiday = dayofmonth("hour_start").isin(9, 17, 25, 30)
    is_low_demand = is_holiday | (weekday("hour_start") > 4) & lit(weekends_too)
    counts = np.random.default_rng(6).poisson(90, (4, 5 * HOURS_PER_WEEK))
    series = create_hourly_series_df(spark, dict(enumerate(counts))).withColumns(
        {"holiday": is_holiday, "trips": col("trips") - 40 * is_low_demand.cast("int")}
    )
    assert get_rmse_increases(series, ["hour_of_day", "holiday"])["holiday"] > 5


def test_saved_model_scores_later_month_and_next_hour(learnt, demand):
    scored = learnt[queries.saved_model_scoring]
    january_hours = 31 * 24
    forecast = to_zone_hour_matrix(scored, "forecast")
    trips = to_zone_hour_matrix(scored, "trips")
    actual = demand[:, january_hours:]
    assert (trips[:, :-1] == actual).all() and np.isnan(trips[:, -1]).all()
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    error = rmse(forecast[:, :-1], actual)
    assert error <= rmse(
        demand[:, january_hours - HOURS_PER_WEEK : -HOURS_PER_WEEK], actual
    )
    assert error <= 1.1 * rmse(
        demand[:, :january_hours].mean(axis=1, keepdims=True), actual
    )


def test_rescoring_is_idempotent_and_leaves_model_unchanged(
    spark, learnt, sample_tables, output
):
    def get_model_mtimes():
        return {
            file: file.stat().st_mtime
            for file in Path(output, "demand_model").rglob("*")
        }

    original_mtimes = get_model_mtimes()
    scored = learnt[queries.saved_model_scoring]
    study = Study(spark.newSession(), sample_tables, output_dir=output)
    hour_range = at("2024-02-02 05:00"), at("2024-02-02 07:00")
    rescored = scoring.score_hours(study, f"{output}/demand_model", *hour_range)
    np.testing.assert_allclose(
        to_zone_hour_matrix(rescored, "forecast"),
        to_zone_hour_matrix(scored, "forecast")[:, 29:32],
    )
    assert load(spark, f"{output}/scored_forecasts").count() == scored.count()
    assert get_model_mtimes() == original_mtimes


def test_scoring_raises_on_missing_model_history_or_columns(
    spark, learnt, odd_tables, output, tmp_path
):
    data_dir = shutil.copytree(odd_tables, tmp_path / "data")
    study = Study(spark, str(data_dir))
    model_path = f"{output}/demand_model"
    hour = at("2024-02-02")
    with pytest.raises(FileNotFoundError):
        scoring.score_hours(study, str(tmp_path / "nothing"), hour, hour)
    with pytest.raises(ValueError, match="Only hours"):
        scoring.score_hours(study, model_path, hour, at("2024-03-01 01:00"))
    weather_path = data_dir / "weather_readings.parquet"
    pq.write_table(pq.read_table(weather_path).drop_columns("wind_kmh"), weather_path)
    with pytest.raises(InputError, match="wind_kmh"):
        scoring.score_hours(study, model_path, hour, hour)


def test_arima_reports_unconverged_at_max_steps(spark, odd_zones):
    fits = arima.fit_zones(
        create_hourly_series_df(spark, {1: odd_zones[0]}), TRAINING_PERIOD, max_steps=1
    )
    assert collect_sorted_tuples(fits, "status") == [("unconverged",)]


def test_arima_recovers_ar_coefficient_and_reports_constant_zones(spark, tmp_path):
    shocks = np.random.default_rng(8).normal(0, 50, 5 * HOURS_PER_WEEK)
    level = 0.0
    counts = []
    for shock in shocks:
        level = 0.8 * level + shock
        counts.append(1000 + level)
    level_shift_counts = np.repeat([4, 90], [4 * HOURS_PER_WEEK, HOURS_PER_WEEK])
    series = create_hourly_series_df(spark, {1: counts, 2: level_shift_counts})
    forecast = seasonal_arima(series, str(tmp_path))
    fitted, constant = (
        load(spark, str(tmp_path / "arima_models")).orderBy("locationid").collect()
    )

    assert (fitted["status"], fitted["ar"][0]) == (
        "fitted",
        pytest.approx(0.8, abs=0.08),
    )
    assert rmse(forecast[0], counts[-HOURS_PER_WEEK:]) == pytest.approx(
        shocks[-HOURS_PER_WEEK:].std(), rel=0.05
    )
    assert (constant["status"], set(forecast[1])) == ("constant", {4.0})


def test_failed_arima_fit_falls_back_to_training_mean(spark):
    series = create_hourly_series_df(
        spark, {1: np.tile([0, 5], 5 * HOURS_PER_WEEK // 2)}
    )
    failed_fits = create_df(
        spark, [{"locationid": 1}], "locationid bigint, forecasts array<double>"
    )
    assert set(
        collect_sorted_tuples(
            arima.build_forecast_rows(series, failed_fits, TRAINING_PERIOD.end),
            "forecast",
        )
    ) == {(2.5,)}


def test_additive_model_matches_least_squares_fit(spark, odd_tables, tmp_path):
    predictions = queries.zone_trend_seasonal_forecast(
        spark, odd_tables, output_dir=str(tmp_path)
    )
    counts = to_zone_hour_matrix(Study(spark, odd_tables).hourly_series, "trips")
    hours = np.arange(counts.shape[1])
    is_non_working_day = (hours // 24 % 7 >= 5) | np.isin(hours // 24, [21, 56])
    design = np.column_stack([hours, np.eye(48)[is_non_working_day * 24 + hours % 24]])
    coefficients = np.linalg.lstsq(
        design[:-HOURS_PER_WEEK], counts[:, :-HOURS_PER_WEEK].T
    )[0]

    np.testing.assert_allclose(
        to_zone_hour_matrix(predictions, "slope")[:, 0], coefficients[0], atol=1e-10
    )
    expected = np.maximum(design[-HOURS_PER_WEEK:] @ coefficients, 0).T
    np.testing.assert_allclose(
        to_zone_hour_matrix(predictions, "forecast"), expected, atol=1e-9
    )
    assert load(spark, str(tmp_path / "additive_model")).count() == 48 * len(counts)


def test_forecast_is_null_for_seasonal_level_without_training_data(spark, tmp_path):
    holiday_rows = (
        {"holiday_date": TRAINING_PERIOD.start + timedelta(days=day)}
        for day in range(28)
    )
    holidays = create_df(spark, holiday_rows, schemas.HOLIDAYS_SCHEMA)
    series = create_hourly_series_df(spark, {1: np.full(5 * HOURS_PER_WEEK, 2)})
    predictions = forecasts.run_additive_forecast(
        series, holidays, TRAINING_PERIOD, str(tmp_path)
    )
    assert collect_sorted_tuples(predictions.groupBy("forecast").count()) == [
        (None, 120),
        (2.0, 48),
    ]


def test_stale_interrupted_or_repeated_publish_never_overwrites_newer_forecast(
    spark, zones, open_table
):
    trips = create_df(
        spark, (trip(START + timedelta(hours=hour)) for hour in range(500))
    )
    older = datetime(2024, 1, 15)
    newer = datetime(2024, 1, 18)

    def publish(issued_at):
        forecasts.publish_week_ahead(
            trips, zones, START.date(), [issued_at], open_table()
        )
        return collect_sorted_tuples(
            open_table().read().where("locationid = 1").groupBy("issued_at").count()
        )

    assert publish(newer) == [(newer, 168)]
    with stop_before_commit(), pytest.raises(Stopped):
        publish(older)
    assert publish(newer) == [(newer, 168)]
    assert publish(older) == publish(older) == [(older, 72), (newer, 168)]
    with pytest.raises(ValueError, match="less than a week"):
        publish(datetime(2024, 1, 3))
