"""Tests for the route matrix: medians on low- and high-volume routes, and shuffle volume."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from hailscope.operators.routes import TRIPS_PER_TASK, build_route_matrix
from hailscope.runtime import materialize
from hailscope.sources import schemas
from tests.comparing import collect_sorted_tuples
from tests.event_log import recorded
from tests.made_up import INF, NAN, create_df, trip


def create_distinct_trips_df(spark, row_count, destination_col):
    """Create valid synthetic trips from one pickup zone, each with a unique distance and fare."""
    row_id = col("id")
    trips = spark.range(row_count, numPartitions=4).select(
        lit(1).cast("long").alias("pulocationid"),
        destination_col.alias("dolocationid"),
        (row_id / row_count).alias("trip_miles"),
        (row_id % 7001).alias("trip_time"),
        (5 + row_id / row_count).alias("base_passenger_fare"),
    )
    return materialize(trips)


@pytest.mark.parametrize("trips_per_task", [1, 4, TRIPS_PER_TASK])
def test_edge_case_results_are_independent_of_skew_threshold(
    spark, zones, trips_per_task
):
    rides = [
        *(
            trip(dolocationid=3, trip_miles=miles)
            for miles in (1.0, 1.0, 2.0, 9.0, NAN, -INF)
        ),
        *(
            trip(dolocationid=999, trip_time=seconds)
            for seconds in (-61, 59, 10859, None)
        ),
        *[trip(zone=5, dolocationid=5, base_passenger_fare=None)] * 2,
        *[trip(zone=None, dolocationid=3), trip(dolocationid=None)] * 5,
    ]
    matrix = build_route_matrix(
        create_df(spark, rides, schemas.TRIPS_SCHEMA),
        zones,
        trips_per_task=trips_per_task,
    )
    assert collect_sorted_tuples(matrix) == [
        (1, 3, "North", "South", 6, 0.6, 4, 1.5, 10.0, 12.0),
        (1, 999, "North", None, 4, 0.4, 3, 3.0, 0.0, 12.0),
        (5, 5, None, None, 2, 1.0, 0, None, None, None),
    ]


def test_empty_input_returns_no_routes(spark, zones):
    assert (
        collect_sorted_tuples(
            build_route_matrix(create_df(spark, [], schemas.TRIPS_SCHEMA), zones)
        )
        == []
    )


def test_low_volume_routes_are_shuffled_once(spark, zones, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        build_route_matrix(
            create_distinct_trips_df(spark, 20_000, col("id") % 50), zones
        ).collect()
    assert sum(map(sum, metrics.rows_by_task.values())) < 1.2 * 20_000


def test_skewed_route_is_split_across_tasks(spark, zones, tmp_path, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_id = col("id")
    trips = create_distinct_trips_df(
        spark, 30_000, when(row_id < 10_001, -1).otherwise(row_id % 200)
    )
    with recorded(spark, tmp_path) as metrics:
        matrix = build_route_matrix(trips, zones, trips_per_task=1000)
        skewed_route = collect_sorted_tuples(
            matrix, "dolocationid", "clean_trips", "median_miles"
        )[0]
    assert skewed_route == (-1, 10_001, 5000 / 30_000)
    assert max(map(max, metrics.rows_by_task.values())) < 10_001
