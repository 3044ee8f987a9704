"""Queries that return one derived field and its source column, with one row per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.operators import feed
from hailscope.operators.enrich import with_calendar, with_duration
from hailscope.plans.study import Study


def request_timestamp(
    spark: SparkSession, data_dir: str, *, strict: bool = False, **settings
) -> DataFrame:
    """Return the request time of each feed delivery as raw text and as a parsed timestamp.

    Blank or malformed text parses to null. With ``strict``, malformed text raises ``InputError``.
    """
    parsed = feed.with_parsed_time(Study(spark, data_dir, **settings).feed, strict)
    return parsed.select("request_text", "request_datetime")


def hour_of_day(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each request's wall-clock hour, from 0 to 23."""
    return _calendar_field(Study(spark, data_dir, **settings), "hour_of_day")


def day_index(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each request's day of the week, from 0 for Monday to 6 for Sunday."""
    return _calendar_field(Study(spark, data_dir, **settings), "day_index")


def day_name(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the English name of each request's day of the week."""
    return _calendar_field(Study(spark, data_dir, **settings), "day_of_week")


def weekend_flag(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Flag requests made on a weekend; the flag is false for a null timestamp."""
    return _calendar_field(Study(spark, data_dir, **settings), "weekend")


def request_date(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each request's calendar date."""
    return _calendar_field(Study(spark, data_dir, **settings), "request_date")


def year_month(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the first day of each request's month."""
    return _calendar_field(Study(spark, data_dir, **settings), "year_month")


def month_of_year(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each request's month number, from 1 to 12."""
    return _calendar_field(Study(spark, data_dir, **settings), "month_of_year")


def duration_minutes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Convert each trip's metered seconds to whole minutes, rounded down."""
    return with_duration(Study(spark, data_dir, **settings).trips.select("trip_time"))


def _calendar_field(study: Study, name: str) -> DataFrame:
    return with_calendar(study.trips.select("request_datetime"), name)
