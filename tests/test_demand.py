from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from hailscope.functions.clock import DAY_NAMES
from hailscope.operators import demand, places, series
from hailscope.operators.enrich import filter_by_month, filter_by_day_type
from hailscope.operators.peak_load import find_peak_window
from hailscope.period import Period
from hailscope.plans.demand.queries import sort_by_day
from tests.comparing import collect_sorted_tuples
from tests.made_up import START, create_df, trip


def test_sort_by_day_orders_monday_to_sunday(spark, odd_tables):
    rows = sort_by_day(spark, odd_tables).collect()
    assert tuple(row["day_of_week"] for row in rows) == DAY_NAMES


def test_rank_boroughs_orders_by_trip_count_with_tied_ranks(spark, zones):
    trips = create_df(
        spark, (trip(None, zone) for zone in (6, 3, 4, 1, 2, 5, 5, 5, 999, None))
    )
    ranked = [tuple(row) for row in places.rank_boroughs(trips, zones).collect()]
    assert ranked == [("North", 2, 1), ("South", 2, 1), ("Unknown", 1, 3)]


def test_peak_hours_wrap_around_midnight_and_exclude_ties(spark):
    monday = [f"2024-01-08 {hour:02}:00" for hour in (23, 0, 0, 8, 9)]
    saturday = [f"2024-01-06 {hour:02}:00" for hour in (23, 23, 0)]
    hourly = demand.hourly_counts(create_df(spark, map(trip, monday + saturday)))
    assert collect_sorted_tuples(demand.peak_hours(hourly)) == [
        (False, 0, 2),
        (True, 23, 2),
    ]


def test_filters_trips_by_day_type_and_month(spark):
    trips = create_df(
        spark, map(trip, [None, "2024-01-05 23:59:59", "2024-01-06", "2023-01-08"])
    )
    assert [
        filter_by_day_type(trips, weekend).count() for weekend in (True, False)
    ] == [2, 2]
    assert filter_by_month(trips, 1).count() == 3
    with pytest.raises(ValueError, match="between 1 and 12"):
        filter_by_month(trips, 13)


def test_hourly_series_includes_every_wall_clock_hour_across_dst(spark, zones):
    dst_start_day = Period(date(2024, 3, 10), date(2024, 3, 11))
    trips = create_df(
        spark, map(trip, ["2024-03-10 02:30", "2024-03-10 03:00", "2024-03-11"])
    )
    hourly = series.hourly_series(trips, zones, dst_start_day).filter("locationid = 1")
    actual = [
        (start.hour, count)
        for start, count in collect_sorted_tuples(hourly, "hour_start", "trips")
    ]
    assert actual == [(hour, int(hour in (2, 3))) for hour in range(24)]


@pytest.mark.parametrize("minutes", [1, 60])
def test_peak_window_matches_brute_force(spark, minutes):
    rng = random.Random(minutes)
    window = timedelta(minutes=minutes)
    steps = [window, window / 2, window / 120, timedelta(seconds=20)]
    jitter = [timedelta(microseconds=micros) for micros in (0, 0, 1, -1)]
    requests = {
        zone: [
            START
            - window
            + step * rng.randrange(4 * window // step)
            + rng.choice(jitter)
            for _ in range(rng.randrange(1, 80))
        ]
        for zone, step in enumerate(steps * 15)
    }
    trips = create_df(
        spark, (trip(time, zone) for zone, times in requests.items() for time in times)
    )

    expected = []
    for zone, times in requests.items():
        counts = {
            start: sum(start <= t < start + window for t in times)
            for start in sorted(times)
        }
        peak_start = max(counts, key=counts.get)
        expected.append((zone, peak_start, counts[peak_start]))
    assert collect_sorted_tuples(find_peak_window(trips, minutes)) == expected
