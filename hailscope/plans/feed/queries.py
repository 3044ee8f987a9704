"""Queries on rides ingested from the message feed rather than the monthly files."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailscope.functions.clock import timestamp_ntz_literal
from hailscope.jobs import demand as demand_jobs
from hailscope.jobs import feed as feed_jobs
from hailscope.plans.study import Study


def trip_feed_load(
    spark: SparkSession, data_dir: str, *, strict: bool = False, **settings
) -> DataFrame:
    """Write the feed's messages with parsed request times, and quarantine the malformed ones.

    Returns one row per message, with its status. With ``strict``, malformed text fails the job.
    """
    study = Study(spark, data_dir, **settings)
    messages = feed_jobs.load_messages(study.feed, study.output, strict)
    return messages.select("message_id", "trip_ref", "status", "request_datetime")


def trip_feed_upsert(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Upsert the feed into the ``rides`` table, and return each active ride's latest version.

    Messages are applied in one batch per month of receipt, and one for those after the period.
    """
    study = Study(spark, data_dir, **settings)
    rides_table = study.table("rides")
    for start, end in pairwise(
        [None, *(month.end for month in study.period.months()), None]
    ):
        feed_jobs.apply_batch(
            _filter_received_between(study.feed, start, end), rides_table
        )
    return feed_jobs.get_current_rides(rides_table)


def late_trip_restatement(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write ``daily_demand`` from the monthly files, then restate it with the feed's rides."""
    study = Study(spark, data_dir, **settings)
    table = study.table("daily_demand")
    demand_jobs.publish_file_demand(study.trips, table)
    return demand_jobs.publish_feed_demand(study.feed, table)


def _filter_received_between(
    messages: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    if start:
        messages = messages.filter(col("received_at") >= timestamp_ntz_literal(start))
    if end:
        messages = messages.filter(col("received_at") < timestamp_ntz_literal(end))
    return messages
