"""Check partial autocorrelation and stationarity against NumPy reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from hailscope.operators import serial
from hailscope.operators.normality import royston_weights
from hailscope.plans.inference import queries as inference
from tests.comparing import collect_sorted_tuples
from tests.made_up import create_hourly_series_df

HOURS = 600


@pytest.fixture(scope="module")
def counts():
    rng = np.random.default_rng(2)
    hours = np.arange(HOURS)
    return {
        "cyclic": rng.poisson(6 + 5 * np.sin(hours * 2 * np.pi / 24)),
        "wandering": 10**9 + np.cumsum(rng.integers(-500, 501, HOURS)),
        "sparse": rng.poisson(0.02, HOURS),
        "one trip": hours == 300,
        "one early trip": hours == 3,
        "ramp": hours,
        "strictly daily": hours % 24,
        "constant": np.full(HOURS, 7),
        "empty": np.zeros(HOURS),
    }


@pytest.fixture(scope="module")
def series(spark, counts):
    return create_hourly_series_df(spark, dict(enumerate(counts.values())))


def reference_pacf(values, order):
    centred = values - values.mean()
    acf = np.correlate(centred, centred, "full")[len(values) - 1 :] / (
        centred @ centred
    )
    toeplitz = acf[np.abs(np.subtract.outer(range(order), range(order)))]
    return np.linalg.solve(toeplitz, acf[1 : order + 1])[-1]


def reference_dickey_fuller(values, include_trend):
    level = values - values.mean()
    diffs = np.diff(level, prepend=0)
    hours = np.arange(25, len(values))
    regressors = [
        level[hours - 1],
        np.ones(len(hours)),
        *(diffs[hours - k] for k in range(1, 25)),
    ]
    design = np.column_stack([*regressors, hours] if include_trend else regressors)
    coefficients, rss, rank, _ = np.linalg.lstsq(design, diffs[hours])
    if rank < design.shape[1] or rss[0] < 1e-12:
        return None
    variance = rss[0] / (len(hours) - rank) * np.linalg.inv(design.T @ design)[0, 0]
    return coefficients[0] / np.sqrt(variance)


def test_pacf_matches_yule_walker_solution(series, counts):
    actual = collect_sorted_tuples(serial.partial_autocorrelation(series))
    nonconstant = {
        zone: values
        for zone, values in enumerate(counts.values())
        if len(set(values)) > 1
    }
    assert [row[:2] for row in actual] == [
        (zone, lag) for zone in nonconstant for lag in range(1, 169)
    ]
    for zone, lag, pacf, significant in actual:
        assert pacf == pytest.approx(reference_pacf(nonconstant[zone], lag), abs=1e-9)
        assert significant == (abs(pacf) > 1.96 / HOURS**0.5)


def test_adf_matches_least_squares_and_is_null_for_degenerate_fits(series, counts):
    adf_results = {
        (zone, model): rest
        for zone, model, *rest in serial.run_adf_test(series).collect()
    }
    is_stationary = {}
    for zone, (name, values) in enumerate(counts.items()):
        for model, critical_value in (("constant", -2.86), ("trend", -3.41)):
            expected = reference_dickey_fuller(values, model == "trend")
            statistic, is_stationary[name] = adf_results[zone, model]
            assert statistic == pytest.approx(expected), name
            assert is_stationary[name] == (
                None if expected is None else expected < critical_value
            )
    assert [is_stationary[name] for name in ("sparse", "wandering", "ramp")] == [
        True,
        False,
        None,
    ]


def test_zone_without_trips_has_null_adf_results_and_no_pacf_rows(spark, odd_tables):
    adf_results = inference.demand_stationarity_test(spark, odd_tables)
    lag_counts = (
        inference.demand_partial_autocorrelation(spark, odd_tables)
        .groupBy("locationid")
        .count()
    )
    assert collect_sorted_tuples(
        adf_results.filter("stationary IS NULL"), "locationid"
    ) == [(9,), (9,)]
    assert collect_sorted_tuples(lag_counts) == [
        (zone, 168) for zone in range(1, 11) if zone != 9
    ]


@pytest.mark.parametrize("days", [12, 31, 366])
def test_royston_weights_are_increasing_antisymmetric_and_unit_norm(days):
    weights = np.array(royston_weights(days))
    assert (np.diff(weights) > 0).all()
    assert weights == pytest.approx(-weights[::-1])
    assert weights @ weights == pytest.approx(1)
