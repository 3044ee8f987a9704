"""Queries that run a stream and return its sink table.

Each query streams the study's input files, or files arriving in the ``inbox`` directory. It stops
once all available files are processed, unless ``every`` sets a trigger interval. A later run with
the same output directory resumes where the last one stopped. The ``files_per_batch`` and
``bytes_per_batch`` settings limit the micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.functions.measures import MEASURES
from hailscope.plans.study import Study
from hailscope.sources import schemas
from hailscope.streaming import feed as feed_streams
from hailscope.streaming import trips as trip_streams


def stream_zone_hour_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Update hourly demand per pickup zone in ``live_zone_hours`` as trip files arrive."""
    study = Study(spark, data_dir, **settings)
    trips_df = study.stream(
        study.monthly_tables, schemas.TRIPS_SCHEMA, inbox, polling=bool(every)
    )
    sink = study.table("live_zone_hours")
    trip_streams.track_zone_hours(trips_df, sink, every)
    return sink.read()


def stream_sliding_borough_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Update borough request counts in ``live_borough_spans`` (1-hour window, 15-minute slide)."""
    study = Study(spark, data_dir, **settings)
    trips_df = study.stream(
        study.monthly_tables, schemas.TRIPS_SCHEMA, inbox, polling=bool(every)
    )
    sink = study.table("live_borough_spans")
    trip_streams.track_borough_windows(trips_df, study.zones, sink, every)
    return sink.read()


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Route trips to clean or per-rule quarantine partitions of ``live_trips``; return all rows."""
    study = Study(spark, data_dir, **settings)
    trips_df = study.stream(
        study.monthly_tables, schemas.TRIPS_SCHEMA, inbox, polling=bool(every)
    )
    sink = study.table("live_trips")
    trip_streams.route_trips(trips_df, study.zones, sink, study.limits, every)
    return sink.read().select(
        "request_datetime", "pulocationid", "borough", *MEASURES, "outcome"
    )


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Update ``surge_alerts`` with the hours in which a zone's requests exceed twice its baseline.

    The last monthly file is streamed and filtered to the period's last month. The baseline comes
    from the previous month in the earlier files. It is written once, so restarts use the same one.
    """
    study = Study(spark, data_dir, **settings)
    *earlier_tables, latest_table = study.monthly_tables
    baseline_month, monitored_month = study.compared_months.values()
    baseline_table = study.table("usual_hourly_demand")
    sink = study.table("surge_alerts")
    if not baseline_table.exists:
        history_df = Study(spark, data_dir, monthly_tables=earlier_tables).trips
        baseline_table.replace(
            trip_streams.usual_hourly_demand(history_df, baseline_month)
        )
    trips_df = study.stream(
        [latest_table], schemas.TRIPS_SCHEMA, inbox, polling=bool(every)
    )
    monitored_df = trips_df.filter(monitored_month.contains("request_datetime"))
    trip_streams.track_surges(monitored_df, baseline_table.read(), sink, every)
    return sink.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Update hourly counts of malformed, late and implausible messages in ``feed_quality``."""
    study = Study(spark, data_dir, **settings)
    feed_df = study.stream(
        ["trip_feed"], schemas.FEED_SCHEMA, inbox, polling=bool(every)
    )
    sink = study.table("feed_quality")
    feed_streams.track_quality(
        feed_df, sink, study.table("seen_messages"), study.limits, every
    )
    return sink.read()


def stream_corrected_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Update ride counts per zone and date in ``corrected_demand`` as feed corrections arrive."""
    study = Study(spark, data_dir, **settings)
    feed_df = study.stream(
        ["trip_feed"], schemas.FEED_SCHEMA, inbox, polling=bool(every)
    )
    sink = study.table("corrected_demand")
    feed_streams.track_corrected_demand(
        feed_df, sink, study.table("ride_placements"), every
    )
    return sink.read()
