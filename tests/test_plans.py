"""Physical plan tests for column pruning, predicate pushdown and shuffles."""

from __future__ import annotations

import re

import pytest

from hailscope.operators import features
from hailscope.plans.catalog import discover_queries
from hailscope.plans.study import Study
from tests.comparing import get_physical_plan
from tests.event_log import recorded


def get_trip_scans(df):
    """Return the physical plan nodes that scan the trip files."""
    nodes = get_physical_plan(df).split("\n\n")
    return [node for node in nodes if "ReadSchema" in node and "trips_jan" in node]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("borough_demand", {"pulocationid"}),
        ("peak_hours", {"request_datetime"}),
        ("day_of_week_demand", {"request_datetime"}),
        ("short_trip_share", {"trip_miles", "trip_time"}),
        ("demand_decomposition", {"request_datetime", "pulocationid"}),
        ("baseline_forecast_backtest", {"request_datetime", "pulocationid"}),
        ("demand_feature_correlation", {"request_datetime", "pulocationid"}),
    ],
)
def test_queries_scan_trips_once_with_column_pruning(spark, odd_tables, name, columns):
    (scan,) = get_trip_scans(discover_queries()[name](spark, odd_tables))
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1])) == columns


def test_cleaning_filters_are_pushed_down_to_parquet_scan(spark, odd_tables):
    (scan,) = get_trip_scans(Study(spark, odd_tables).clean_trips)
    assert "LessThan(trip_miles,50.0)" in scan
    assert "LessThan(trip_time,10860)" in scan
    assert "GreaterThan(base_passenger_fare,0.0)" in scan


def test_period_filter_is_pushed_down_to_parquet_scan(spark, odd_tables):
    (scan,) = get_trip_scans(Study(spark, odd_tables).hourly_series)
    assert "GreaterThanOrEqual(request_datetime,2024-01-01T00:00)" in scan


def test_zone_join_uses_broadcast_without_shuffle(spark, odd_tables, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(discover_queries()["join_zones"](spark, odd_tables))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_lag_features_reuse_series_partitioning(spark, odd_tables):
    series = Study(spark, odd_tables).hourly_series
    base_plan = get_physical_plan(series)
    lag_plan = get_physical_plan(features.with_lags(series))
    assert lag_plan.count("hashpartitioning") == base_plan.count("hashpartitioning")


def test_cleaning_scans_trips_once(spark, odd_tables, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        discover_queries()["clean_trips"](spark, odd_tables).collect()
    assert metrics.scans_of("trips_jan") == 1


def test_duplicate_audit_shuffles_less_than_distinct(
    spark, sample_tables, tmp_path_factory
):
    with recorded(spark, tmp_path_factory.mktemp("audit")) as audit_metrics:
        discover_queries()["repeated_trip_audit"](spark, sample_tables).collect()
    with recorded(spark, tmp_path_factory.mktemp("plain")) as distinct_metrics:
        Study(spark, sample_tables).trips.distinct().count()
    assert audit_metrics.shuffle_bytes < distinct_metrics.shuffle_bytes / 3


@pytest.mark.parametrize(
    "grain",
    [
        "daily",
        "hourly",
        "weekend_hourly",
        "weekday_hourly",
        "year_month",
        "month_of_year",
    ],
)
def test_grouped_counts_are_sorted_by_key(spark, odd_tables, grain):
    rows = discover_queries()[f"{grain}_demand"](spark, odd_tables).collect()
    assert rows == sorted(rows)
