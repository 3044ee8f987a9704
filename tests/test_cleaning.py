from __future__ import annotations

import pytest

from hailscope.jobs import trips as trip_jobs
from hailscope.operators import outliers
from hailscope.operators.cleaning import Limits, clean, outcome
from hailscope.sources.table import load
from hailscope.sources.trips import read_trips
from tests.comparing import collect_sorted_tuples
from tests.made_up import NAN, create_df, trip

CASES = [
    ({"trip_miles": 49.99, "trip_time": 10_859, "base_passenger_fare": 149.99}, "kept"),
    ({"trip_miles": -1.0, "trip_time": -61, "base_passenger_fare": 0.01}, "kept"),
    ({"time": None, "zone": None}, "kept"),
    ({"trip_miles": 50.0}, "distance"),
    ({"trip_miles": NAN}, "distance"),
    ({"trip_miles": None, "trip_time": None, "base_passenger_fare": None}, "distance"),
    ({"trip_time": 10_860, "base_passenger_fare": 0.0}, "duration"),
    ({"trip_time": None}, "duration"),
    ({"base_passenger_fare": 0.0}, "fare"),
    ({"base_passenger_fare": 150.0}, "fare"),
    ({"base_passenger_fare": NAN}, "fare"),
]


@pytest.fixture
def trips(spark):
    return create_df(spark, (trip(**overrides) for overrides, _ in CASES))


def test_outcome_reports_first_failed_rule(trips):
    assert [row[0] for row in trips.select(outcome()).collect()] == [
        expected for _, expected in CASES
    ]


def test_cleaning_limits_are_configurable(trips):
    relaxed_limits = Limits(max_miles=50.5, max_minutes=181, min_fare=-1, max_fare=151)
    assert clean(trips, relaxed_limits).count() == 7


def test_cleaning_job_row_counts_reconcile(trips, zones, tmp_path):
    outputs = trip_jobs.clean(trips, zones, str(tmp_path))

    assert collect_sorted_tuples(outputs["cleaning_report"]) == [
        ("c1", 8),
        ("c2", 6),
        ("c3", 3),
        ("raw", 11),
    ]
    outcome_counts_df = outputs["trips"].groupBy("outcome").count()
    assert collect_sorted_tuples(outcome_counts_df) == [
        ("distance", 3),
        ("duration", 2),
        ("fare", 3),
        ("kept", 3),
    ]
    valid_df = read_trips(trips.sparkSession, f"{tmp_path}/cleaning/trips/outcome=kept")
    assert set(trips.columns) <= set(valid_df.columns)
    assert clean(valid_df).count() == valid_df.count() == 3


def test_quantile_cleaning_output_matches_report(spark, tmp_path):
    rows = (trip(trip_miles=float(i), trip_time=6000 - 60 * i) for i in range(11))
    report_df = trip_jobs.clean_by_quantiles(
        create_df(spark, rows), str(tmp_path), p=0.9
    )

    assert collect_sorted_tuples(report_df, "step", "rows_in", "rows_kept") == [
        (1, 11, 10),
        (2, 10, 9),
        (3, 9, 9),
    ]
    valid_df = load(spark, str(tmp_path / "quantile_clean_trips"))
    assert collect_sorted_tuples(valid_df, "trip_miles") == [
        (float(i),) for i in range(1, 10)
    ]


def test_detects_outlier_when_threshold_rounds_up_to_its_value(spark):
    next_double = 1.0 + 2**-52
    trips_df = create_df(spark, [trip(trip_miles=1.0), trip(trip_miles=next_double)])
    actual = collect_sorted_tuples(
        outliers.find_zone_outliers(trips_df), "value", "zone_limit"
    )
    assert actual == [(next_double, next_double)]
