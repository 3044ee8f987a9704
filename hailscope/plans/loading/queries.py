"""Queries that read the input files, and jobs that load them into output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailscope.functions.measures import CORE_TRIP_COLUMNS
from hailscope.jobs import exploration
from hailscope.jobs import trips as trip_jobs
from hailscope.operators import enrich
from hailscope.plans.study import Study
from hailscope.sources.trips import read_trips


def scan_trips(
    spark: SparkSession, data_dir: str, *, table: str | None = None, **settings
) -> DataFrame:
    """Read one monthly ``table`` (the first by default) and check that it has the core columns."""
    study = Study(spark, data_dir, **settings)
    return read_trips(spark, study.trip_path(table or study.monthly_tables[0]))


def union_months(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Union the monthly files by column name, keeping duplicates."""
    return Study(spark, data_dir, **settings).trips


def enrich_trips(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Add calendar fields and the duration in whole minutes to every trip."""
    return enrich.with_duration(
        enrich.with_calendar(Study(spark, data_dir, **settings).trips)
    )


def join_zones(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Left join trips to the zone lookup on pickup zone; unmatched keys get null names."""
    study = Study(spark, data_dir, **settings)
    return enrich.with_zones(study.trips, study.zones)


def filter_day_type(
    spark: SparkSession, data_dir: str, *, weekend: bool = True, **settings
) -> DataFrame:
    """Return trips requested on weekends, or all other trips if ``weekend`` is false."""
    return enrich.filter_by_day_type(Study(spark, data_dir, **settings).trips, weekend)


def filter_month(
    spark: SparkSession, data_dir: str, *, month: int = 1, **settings
) -> DataFrame:
    """Return trips requested in the given month, regardless of year or source file."""
    return enrich.filter_by_month(Study(spark, data_dir, **settings).trips, month)


def trip_slice_export(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = 1,
    weekend: bool = True,
    **settings,
) -> DataFrame:
    """Write the trips for one month of the year and day type to ``trip_slice`` for analysis.

    All columns are written, but only the core columns are returned.
    """
    study = Study(spark, data_dir, **settings)
    filtered_df = enrich.filter_by_day_type(
        enrich.filter_by_month(study.trips, month), weekend
    )
    return study.table("trip_slice").replace(filtered_df).select(*CORE_TRIP_COLUMNS)


def trip_ingest(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Ingest the monthly files into one enriched ``trips`` table, partitioned by request month.

    No cleaning is applied. Returns each row's source file, core columns, fee and derived columns.
    """
    study = Study(spark, data_dir, **settings)
    ingested_df = trip_jobs.ingest(spark, study.trip_paths, study.zones, study.output)
    output_columns = (
        "source_file",
        *CORE_TRIP_COLUMNS,
        "airport_fee",
        *enrich.CALENDAR_FIELDS,
        "trip_duration",
        "locationid",
        "borough",
        "zone_name",
    )
    if "airport_fee" not in ingested_df.columns:
        ingested_df = ingested_df.withColumn("airport_fee", lit(None).cast("double"))
    return ingested_df.select(*output_columns)


def trip_exploration_run(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Run the exploration job, write to the ``exploration`` directory and return summary metrics.

    The metrics are row counts after each cleaning stage, demand by month, hour and borough, and
    the tail quantiles used to choose each cleaning limit.
    """
    study = Study(spark, data_dir, **settings)
    zones_path = study.path("zones")
    return exploration.explore(
        spark, study.trip_paths, zones_path, study.output, study.limits
    )
