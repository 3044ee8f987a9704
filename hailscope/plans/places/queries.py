"""Queries on demand and service levels by location. Demand is counted from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.operators import demand, peak_load, places, routes, supply
from hailscope.plans.study import Study


def borough_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rank boroughs by ride requests, busiest first, excluding trips without a borough."""
    study = Study(spark, data_dir, **settings)
    return places.rank_boroughs(study.trips, study.zones)


def sort_by_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return trips per borough for charting, sorted by count descending, then by name."""
    return borough_demand(spark, data_dir, **settings).drop("demand_rank")


def top_pickup_zones(
    spark: SparkSession, data_dir: str, *, count: int = 10, **settings
) -> DataFrame:
    """Return the busiest pickup zones with their names."""
    study = Study(spark, data_dir, **settings)
    return places.top_zones(study.trips, study.zones, count)


def top_zones_by_hour(
    spark: SparkSession, data_dir: str, *, count: int = 3, **settings
) -> DataFrame:
    """Return each borough's busiest zones by hour of day, for weekdays and weekends."""
    study = Study(spark, data_dir, **settings)
    return places.top_zones_by_hour(study.zone_hours, study.zones, count)


def zone_concentration(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Measure demand concentration across zones to guide vehicle dispatch."""
    study = Study(spark, data_dir, **settings)
    return places.compute_demand_concentration(study.trips, study.zones)


def zone_month_change(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the month-over-month change in each zone's demand per day and rank."""
    study = Study(spark, data_dir, **settings)
    return places.compare_periods(study.trips, study.zones, study.compared_months)


def calendar_week_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute each borough's week-over-week demand by calendar week."""
    study = Study(spark, data_dir, **settings)
    return demand.week_over_week(
        places.with_borough(study.zone_hours, study.zones), "borough"
    )


def zone_busiest_sixty_minutes(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Find each zone's peak request count over a sliding 60-minute window."""
    return peak_load.find_peak_window(
        Study(spark, data_dir, **settings).trips, minutes=60
    )


def zone_flow_balance(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare drop-offs with requests per zone and hour to find vehicle surpluses and shortages."""
    study = Study(spark, data_dir, **settings)
    return supply.compute_flow_balance(study.trips, study.period)


def pickup_wait_times(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute wait time quantiles per borough and hour to show whether peak demand is met."""
    study = Study(spark, data_dir, **settings)
    return supply.compute_wait_quantiles(study.trips, study.zones)


def concurrent_rides(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count concurrent rides per pickup borough and hour, as a measure of vehicles in use."""
    study = Study(spark, data_dir, **settings)
    return supply.count_concurrent_rides(study.trips, study.zones, study.limits)


def zone_route_matrix(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write ``zone_routes``: an origin-destination matrix of demand and typical trip measures."""
    study = Study(spark, data_dir, **settings)
    matrix_df = routes.build_route_matrix(study.trips, study.zones, study.limits)
    return study.table("zone_routes").replace(matrix_df)
