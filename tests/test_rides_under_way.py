"""Tests for concurrent ride counts: peaks and means across time windows, and shuffle volume."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from hailscope.functions import clock
from hailscope.operators.supply import count_concurrent_rides
from hailscope.sources import schemas
from tests.comparing import collect_sorted_tuples
from tests.event_log import recorded
from tests.made_up import at, create_df, trip


def make_ride(pickup, seconds, zone=1):
    return trip(zone=zone, pickup_datetime=pickup and at(pickup), trip_time=seconds)


def hour(borough, start, peak, peak_at, ride_seconds):
    return (
        borough,
        at(start),
        peak,
        at(peak_at),
        pytest.approx(ride_seconds / 3600, abs=1e-12),
    )


def test_peaks_and_means_carry_over_window_boundaries(spark, zones):
    rides = [
        # One ride ends on a window boundary as the next begins, and the peak of two recurs later.
        make_ride("2024-01-08 09:05", 600),
        make_ride("2024-01-08 09:15", 3000),
        make_ride("2024-01-08 09:29:59.999999", 1),
        make_ride("2024-01-08 09:45", 60),
        *[make_ride("1969-12-31 23:55", 600, zone=3)] * 3,
    ]
    assert collect_sorted_tuples(
        count_concurrent_rides(create_df(spark, rides, schemas.TRIPS_SCHEMA), zones)
    ) == [
        hour("North", "2024-01-08 09:00", 2, "2024-01-08 09:29:59.999999", 3361),
        hour("North", "2024-01-08 10:00", 1, "2024-01-08 10:00", 300),
        hour("South", "1969-12-31 23:00", 3, "1969-12-31 23:55", 900),
        hour("South", "1970-01-01 00:00", 3, "1970-01-01 00:00", 900),
    ]


def test_excludes_trips_without_borough_pickup_time_or_valid_duration(spark, zones):
    rides = [
        *(make_ride("2024-01-08 09:00", 600, zone) for zone in (None, 5, 8, 999)),
        *(make_ride("2024-01-08 09:00", seconds) for seconds in (None, -1, 0, 10860)),
        make_ride(None, 600),
    ]
    assert (
        collect_sorted_tuples(
            count_concurrent_rides(create_df(spark, rides, schemas.TRIPS_SCHEMA), zones)
        )
        == []
    )


def test_ride_events_are_shuffled_once_to_aggregate_and_once_to_sort(
    spark, zones, tmp_path
):
    row_id = col("id")
    rides = spark.range(10_000, numPartitions=4).select(
        (row_id % 4 + 1).alias("pulocationid"),
        clock.from_epoch_micros(row_id * 300_001).alias("pickup_datetime"),
        (row_id % 500 + 1).alias("trip_time"),
    )
    with recorded(spark, tmp_path) as metrics:
        count_concurrent_rides(rides, zones).collect()
    event_count = 2 * 10_000
    assert sum(map(sum, metrics.rows_by_task.values())) < 2.1 * event_count
