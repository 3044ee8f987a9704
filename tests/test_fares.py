from __future__ import annotations

import numpy as np
import pytest

from hailscope.models.fares import fit_fare_model
from hailscope.plans.forecasting.queries import robust_fare_fit
from tests.comparing import collect_sorted_tuples
from tests.made_up import INF, create_df, trip


def huber_loss(design, fares, coefficients):
    errors = np.abs(fares - design @ coefficients)
    return np.where(errors <= 2, errors**2 / 2, 2 * errors - 2).mean()


def compute_min_huber_loss(design, fares):
    """Minimize Huber loss by iteratively reweighted least squares, run well past convergence."""
    sqrt_weights = np.ones(len(fares))
    for _ in range(2000):
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], fares * sqrt_weights
        )[0]
        sqrt_weights = np.sqrt(2 / np.maximum(np.abs(fares - design @ coefficients), 2))
    return huber_loss(design, fares, coefficients)


def make_borough_trips():
    """Return synthetic (miles, minutes, fares) arrays keyed by borough name."""
    rng = np.random.default_rng(9)
    miles = rng.lognormal(1, 0.7, 400)
    minutes = rng.integers(1, 60, 400)
    fares = 3 + 2 * miles + 0.5 * minutes
    random_fare_cases = {
        f"scattered {size}": (miles[-size:], minutes[-size:], rng.uniform(1, 149, size))
        for size in (1, 2, 3, 4, 5, 6, 8, 12, 30, 400)
    }
    return random_fare_cases | {
        "exact": (miles, minutes, fares),
        "polluted": (miles, minutes, np.where(rng.random(400) < 0.1, 149, fares)),
        "collinear": (minutes / 4, minutes, fares),
        "one route": (np.full(400, 17.5), np.full(400, 0), fares),
        "broken meter": (np.append(miles[1:], -1e7), minutes, fares),
    }


def test_fare_model_minimizes_huber_loss_per_borough(spark):
    cases = make_borough_trips()
    lookup = ({"locationid": zone, "borough": name} for zone, name in enumerate(cases))
    rows = [
        trip(
            zone=zone,
            trip_miles=miles,
            trip_time=60 * minutes,
            base_passenger_fare=fare,
        )
        for zone, columns in enumerate(cases.values())
        for miles, minutes, fare in zip(*columns, strict=True)
    ]
    trips = create_df(
        spark, [*rows, trip(zone=0, trip_miles=-INF), trip(zone=None), trip(zone=999)]
    )
    zones = create_df(spark, lookup, "locationid bigint, borough string")
    fits = {name: rest for name, *rest in fit_fare_model(trips, zones).collect()}

    assert fits.keys() == cases.keys()
    for name, (miles, minutes, fares) in cases.items():
        count, *coefficients, loss = fits[name]
        design = np.column_stack([np.ones(count), miles, minutes])
        assert loss == pytest.approx(huber_loss(design, fares, coefficients), abs=1e-9)
        assert loss <= compute_min_huber_loss(design, fares) * 1.0001 + 1e-7, name
    assert fits["polluted"][1:4] == pytest.approx([3, 2, 0.5], abs=0.5)


def test_only_boroughs_with_clean_trips_are_fitted(
    spark, odd_tables, tables_without_trips
):
    boroughs = [
        name
        for (name,) in collect_sorted_tuples(
            robust_fare_fit(spark, odd_tables), "borough"
        )
    ]
    assert boroughs == ["East", "North", "South", "Unknown", "north"]
    assert robust_fare_fit(spark, tables_without_trips).count() == 0
