"""Test that forecasts adapt when a busy zone opens, closes or grows, and are robust to one-day spikes."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hailscope.jobs import forecasts
from hailscope.models import next_hour, week_ahead
from hailscope.period import Period
from hailscope.runtime import run_concurrently
from hailscope.sources.table import load
from tests.comparing import collect_sorted_tuples
from tests.made_up import START, create_hourly_series_df
from tests.test_forecasts import (
    HOURS_PER_WEEK,
    assert_beats_baselines,
    to_zone_hour_matrix,
)

FULL_PERIOD = Period(START.date(), date(2024, 3, 1))
TRAINING_PERIOD = Period(FULL_PERIOD.start, date(2024, 2, 23))

HOURS = np.arange(FULL_PERIOD.hours)
POST_CHANGE_MASK = HOURS // 24 >= (date(2024, 2, 18) - FULL_PERIOD.start).days

# Hourly demand multipliers applied to a busy zone in each scenario.
CASES = {
    "opens": np.where(POST_CHANGE_MASK, 1, 0),
    "closes": np.where(POST_CHANGE_MASK, 0, 1),
    "grows": np.where(POST_CHANGE_MASK, 10, 1),
    "is flooded": np.where(HOURS // 24 == 16, 30, 1),
    "is flooded late": np.where(HOURS // 24 == 37, 30, 1),
}
PARAMETRIZE_ZONES = pytest.mark.parametrize("zone", range(len(CASES)), ids=list(CASES))


@pytest.fixture(scope="module")
def demand():
    """Generate hourly demand for one zone per scenario, plus ten stable zones."""
    seasonality = (1 + 0.7 * np.sin(HOURS * 2 * np.pi / 24)) * np.where(
        HOURS // 24 % 7 > 4, 1.15, 1
    )
    levels = [30 * factor for factor in CASES.values()] + list(range(1, 40, 4))
    return np.random.default_rng(2).poisson([level * seasonality for level in levels])


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("changing"))


@pytest.fixture(scope="module")
def results(spark, demand, output):
    series_df = create_hourly_series_df(spark, dict(enumerate(demand)))
    default_features = {name: lit(0.0) for name in next_hour.ALL_FEATURES} | {
        "holiday": lit(False)
    }
    features_df = next_hour.build_demand_features(
        series_df.withColumns(default_features)
    )
    folds = FULL_PERIOD.last_weeks(2)
    jobs = {
        "boosted": partial(
            forecasts.boosted_forecast, features_df, TRAINING_PERIOD, output
        ),
        "arima": partial(forecasts.arima_forecast, series_df, TRAINING_PERIOD, output),
        "week ahead": partial(
            week_ahead.forecast_week, series_df, START + timedelta(TRAINING_PERIOD.days)
        ),
        "ranges": partial(
            forecasts.interval_forecast, series_df, TRAINING_PERIOD.end, output
        ),
        "chosen": lambda: forecasts.select_model(series_df, folds, output).filter(
            "chosen"
        ),
    }
    return dict(zip(jobs, run_concurrently(spark, jobs.values()), strict=True))


@PARAMETRIZE_ZONES
@pytest.mark.parametrize("model", ["boosted", "arima", "week ahead", "chosen"])
def test_zone_forecast_beats_baselines_and_matches_mean_demand(
    results, demand, model, zone
):
    forecast = to_zone_hour_matrix(results[model], "forecast")[[zone], -HOURS_PER_WEEK:]
    assert_beats_baselines(forecast, demand[[zone]])
    assert forecast.mean() == pytest.approx(
        demand[zone, -HOURS_PER_WEEK:].mean(), rel=0.1, abs=0.1
    )


@PARAMETRIZE_ZONES
def test_prediction_intervals_cover_actuals_and_beat_fixed_intervals(
    results, demand, zone
):
    history = demand[zone, :-HOURS_PER_WEEK]
    actual = demand[zone, -HOURS_PER_WEEK:]
    low, high = (
        to_zone_hour_matrix(results["ranges"], bound)[zone] for bound in ("low", "high")
    )

    def interval_score(low, high):
        return np.mean(high - low + 10 * np.abs(actual - np.clip(actual, low, high)))

    assert np.mean((low <= actual) & (actual <= high)) >= 0.7
    assert interval_score(low, high) <= interval_score(
        *np.quantile(history, [0.1, 0.9])
    )


def test_arima_fits_every_zone_and_reports_truncated_training_windows(
    spark, results, output
):
    fits = collect_sorted_tuples(
        load(spark, f"{output}/arima_models"), "locationid", "status", "fitted_hours"
    )
    assert {status for _, status, _ in fits} == {"fitted"}
    assert fits[list(CASES).index("is flooded")][2] == TRAINING_PERIOD.hours - 17 * 24
    assert {hours for *_, hours in fits[len(CASES) :]} == {TRAINING_PERIOD.hours}


def test_outlier_weighting_preserves_counts_and_can_be_disabled(spark):
    counts = np.repeat([1000, 31_000, 1000, 1000, 1000], 24)
    series_df = create_hourly_series_df(spark, {1: counts})
    last_day = slice(-24, None)
    weighted_df, unweighted_df = (
        next_hour.build_demand_features(series_df, *args) for args in ([], [np.inf])
    )
    assert (to_zone_hour_matrix(weighted_df, "trips") == counts).all()
    np.testing.assert_allclose(
        to_zone_hour_matrix(weighted_df, "usual")[0, last_day], 1000
    )
    np.testing.assert_allclose(
        to_zone_hour_matrix(unweighted_df, "usual")[0, last_day], 8500
    )
