"""Queries on demand over time. All count raw trips, including duplicates and out-of-range rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.jobs import demand as demand_jobs
from hailscope.operators import dashboard, demand
from hailscope.plans.study import Study


def daily_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per observed date, sorted by date."""
    return _sorted_demand_by(Study(spark, data_dir, **settings), "request_date")


def hourly_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per hour of day across all dates, sorted by hour."""
    return _sorted_demand_by(Study(spark, data_dir, **settings), "hour_of_day")


def weekend_hourly_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per hour of day on Saturdays and Sundays, sorted by hour."""
    hourly_counts = Study(spark, data_dir, **settings).city_hours
    return demand.count_by_hour_for_day_type(hourly_counts, weekend=True).orderBy(
        "hour_of_day"
    )


def weekday_hourly_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per hour of day from Monday to Friday, sorted by hour."""
    hourly_counts = Study(spark, data_dir, **settings).city_hours
    return demand.count_by_hour_for_day_type(hourly_counts, weekend=False).orderBy(
        "hour_of_day"
    )


def day_of_week_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per day of the week, including days with zero trips."""
    return demand.count_by_day_of_week(Study(spark, data_dir, **settings).city_hours)


def sort_by_day(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per day name, sorted from Monday to Sunday for charting."""
    return (
        day_of_week_demand(spark, data_dir, **settings)
        .orderBy("day_index")
        .drop("day_index")
    )


def year_month_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per year and month, sorted chronologically."""
    return _sorted_demand_by(Study(spark, data_dir, **settings), "year_month")


def month_of_year_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per month number across all years, sorted by month."""
    return _sorted_demand_by(Study(spark, data_dir, **settings), "month_of_year")


def daily_demand_by_month(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count trips per observed date, including the date's month number."""
    study = Study(spark, data_dir, **settings)
    return demand.roll_up(study.city_hours, "month_of_year", "request_date")


def daily_demand_summary(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the mean, dispersion, quartiles, min and max of trips per observed date."""
    return demand.daily_summary(Study(spark, data_dir, **settings).city_hours)


def daily_demand_summary_by_month(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Summarize daily demand for each month number in the period, to compare months."""
    study = Study(spark, data_dir, **settings)
    months = [month.start.month for month in study.period.months()]
    return demand.daily_summary_by_month(study.city_hours, months)


def monthly_share(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute total demand and each month's share of it."""
    return demand.compute_monthly_share(Study(spark, data_dir, **settings).city_hours)


def day_type_hourly_demand(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare the period's weekend and weekday demand by hour, as totals and per-day averages."""
    study = Study(spark, data_dir, **settings)
    return demand.compare_day_types(study.city_hours, study.period)


def peak_hours(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find the peak demand hours for weekdays and weekends."""
    return demand.peak_hours(Study(spark, data_dir, **settings).city_hours)


def demand_over_time(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write chart-ready demand by date, hour, day name, day type and month, one table for each."""
    study = Study(spark, data_dir, **settings)
    return demand_jobs.write_chart_tables(study.trips, study.output)


def demand_dashboard_totals(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Write ``dashboard_totals`` for every filter combination of month, borough, day and hour."""
    study = Study(spark, data_dir, **settings)
    totals = dashboard.dashboard_totals(study.trips, study.zones, study.limits)
    return study.table("dashboard_totals").replace(totals)


def monthly_demand_merge(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Incrementally merge unprocessed monthly files into ``zone_date_demand``.

    Each file is merged in a separate run. The last file is submitted twice to simulate a retry.
    """
    study = Study(spark, data_dir, **settings)
    for path in [*study.trip_paths, study.trip_paths[-1]]:
        demand_jobs.merge_monthly_file(spark, path, study.table("zone_date_demand"))
    return study.table("zone_date_demand").read()


def _sorted_demand_by(study: Study, field: str) -> DataFrame:
    return demand.roll_up(study.city_hours, field).orderBy(field)
