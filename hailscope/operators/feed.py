"""Operators for trip feed messages, which insert, update and void rides outside the monthly files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, to_date, when

from hailscope.functions import clock
from hailscope.functions.text import is_blank, parse_time
from hailscope.operators.cleaning import KEPT, Limits, outcome
from hailscope.operators.versions import get_latest_per_key
from hailscope.sources.schemas import InputError

RIDE_KEY = ("trip_ref",)
RIDE_VERSION = ("received_at", "message_id")
LATE_AFTER = timedelta(hours=2)
QUALITY_FLAGS = ("bad_times", "late", "outliers")


def with_parsed_time(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``request_datetime`` as a timestamp, keeping the raw string as ``request_text``.

    ``status`` is ``ok``, ``missing`` for blank text, or ``malformed``. With ``strict``, malformed
    text raises ``InputError`` instead.
    """
    request_text = col("request_text")
    parsed = messages.withColumnRenamed("request_datetime", "request_text").withColumn(
        "request_datetime", parse_time(request_text)
    )
    status = (
        when(col("request_datetime").isNotNull(), "ok")
        .when(is_blank(request_text), "missing")
        .otherwise("malformed")
    )
    malformed = parsed.filter(status == "malformed").select("message_id", request_text)
    if strict and (bad_row := malformed.first()):
        raise InputError(
            f"Message {bad_row[0]} has the malformed request time {bad_row[1]!r}"
        )
    return parsed.withColumn("status", status)


def to_ride_versions(messages: DataFrame) -> DataFrame:
    """Convert messages to ride versions, leaving the request time unparsed as ``request_text``."""
    return messages.select(
        "trip_ref",
        "message_id",
        "received_at",
        col("request_datetime").alias("request_text"),
        "pulocationid",
        "trip_miles",
        "trip_time",
        "base_passenger_fare",
        "voided",
    )


def ride_placements(messages: DataFrame) -> DataFrame:
    """Extract the ride's pickup zone and ``request_date`` from each message.

    The date is null if the ride should not be counted: it is voided or its time cannot be parsed.
    """
    request_date = when(
        ~col("voided").eqNullSafe(True), to_date(parse_time(col("request_datetime")))
    )
    return messages.select(
        *RIDE_KEY, *RIDE_VERSION, "pulocationid", request_date.alias("request_date")
    )


def drop_voided(latest_versions: DataFrame) -> DataFrame:
    """Filter out voided rides, given the latest version of each ride."""
    return latest_versions.filter(~col("voided").eqNullSafe(True)).drop("voided")


def count_daily_rides(messages: DataFrame) -> DataFrame:
    """Count ``trips`` per ``request_date`` after deduplicating to each ride's latest message."""
    latest = get_latest_per_key(
        ride_placements(messages).drop("pulocationid"), RIDE_KEY, RIDE_VERSION
    )
    valid_rides = latest.filter(col("request_date").isNotNull())
    return valid_rides.groupBy("request_date").agg(count("*").alias("trips"))


def flag_quality_issues(messages: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the ``message_id``, hour received and ``QUALITY_FLAGS`` of each message delivery."""
    requested_at = parse_time(col("request_datetime"))
    return messages.select(
        "message_id",
        clock.hour_start(col("received_at")).alias("hour_start"),
        requested_at.isNull().alias("bad_times"),
        (col("received_at") > requested_at + lit(LATE_AFTER)).alias("late"),
        (outcome(limits) != KEPT).alias("outliers"),
    )
