"""Queries that profile the monthly files and audit their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailscope.operators import audits, profiling, sketches
from hailscope.operators.frames import union_all
from hailscope.plans.study import Study


def schema_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List each column's type in the combined trips and in each file to detect schema drift."""
    study = Study(spark, data_dir, **settings)
    return profiling.column_types(study.trips, study.files_by_short_name)


def null_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count the missing values in each column of the combined trips."""
    return profiling.missing_values(Study(spark, data_dir, **settings).trips)


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Estimate the cardinality of each file's core columns to detect corrupt columns."""
    return union_all(
        sketches.distinct_values(df).select(lit(label).alias("source_file"), "*")
        for label, df in Study(spark, data_dir, **settings).files.by_label.items()
    )


def preview_rows(
    spark: SparkSession, data_dir: str, *, count: int = 5, **settings
) -> DataFrame:
    """Preview the earliest trips before and after cleaning, in a deterministic order."""
    study = Study(spark, data_dir, **settings)
    return profiling.preview(study.trips, study.limits, count)


def full_width_previews(
    spark: SparkSession, data_dir: str, *, count: int = 5, **settings
) -> DataFrame:
    """Preview the first trips, zones, joined rows and clean trip, with all columns."""
    study = Study(spark, data_dir, **settings)
    return profiling.build_previews(study.trips, study.zones, study.limits, count)


def out_of_period_trips(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Report trips requested outside the study period, by month."""
    study = Study(spark, data_dir, **settings)
    return audits.audit_out_of_period_trips(study.trips, study.period)


def zone_key_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Audit zone join keys for trips excluded from borough counts and zones with no trips."""
    study = Study(spark, data_dir, **settings)
    return audits.audit_zone_keys(study.trips, study.zones)


def repeated_trip_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find groups of duplicate rows that inflate demand, within or across the monthly files."""
    monthly_dfs = Study(spark, data_dir, **settings).files_by_short_name
    trip_columns = ("base_code", "request_datetime", "pickup_datetime", "pulocationid")
    count_columns = (f"{name}_rows" for name in (*monthly_dfs, "surplus"))
    return audits.find_duplicate_rows(monthly_dfs).select(*trip_columns, *count_columns)


def trip_time_crosscheck(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare metered trip time with timestamps to check whether long durations are data errors."""
    study = Study(spark, data_dir, **settings)
    return audits.audit_duration_mismatches(study.trips, study.limits)
