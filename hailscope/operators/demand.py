"""Demand over time. Demand is a count of trip rows, and all views roll up from hourly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    greatest,
    lag,
    lead,
    lit,
    lpad,
    percentile,
    row_number,
    size,
    stddev_samp,
    substring_index,
    try_divide,
    unix_date,
    when,
)

from hailscope.functions import clock
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.enrich import with_calendar
from hailscope.operators.frames import drop_null_keys
from hailscope.period import Period
from hailscope.runtime import literal_rows

# The calendar fields that identify an hour within a typical weekday or weekend day.
DAY_SLOT = ("weekend", "hour_of_day")

GRAINS = (
    "date",
    "hour",
    "weekend_hour",
    "weekday_hour",
    "day_of_week",
    "year_month",
    "month_of_year",
)


def hourly_counts(
    trips: DataFrame, *by: str, time: str = "request_datetime", **aggregates: Column
) -> DataFrame:
    """Compute ``trips`` and any ``aggregates`` per observed ``hour_start`` and non-null ``by`` keys.

    Supports batch and streaming input. A tumbling window costs a few integer operations per trip,
    far less than extracting a calendar field. ``hour_start`` is an aggregate rather than the
    grouping key, since Spark would push downstream filters on a key's calendar fields below the
    aggregation and evaluate them for every trip.
    """
    windowed = drop_null_keys(trips, *by).withColumn(
        "hour", F.window(time, "1 hour")["start"]
    )
    counts = windowed.groupBy(*by, "hour").agg(
        F.min("hour").alias("hour_start"),
        count("*").alias("trips"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return counts.drop("hour")


def roll_up(hourly: DataFrame, *fields: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``trips`` per observed combination of ``by`` keys and calendar ``fields``."""
    enriched = with_calendar(hourly, *fields, time="hour_start")
    return enriched.groupBy(*by, *fields).agg(F.sum("trips").alias("trips"))


def count_by_day_of_week(hourly: DataFrame) -> DataFrame:
    """Count ``trips`` for each day of the week, including days with zero trips."""
    days = _range_df(hourly, "day_index", len(clock.DAY_NAMES))
    return days.join(roll_up(hourly, "day_index"), "day_index", "left").select(
        "day_index",
        clock.day_name(col("day_index")).alias("day_of_week"),
        null_to_zero("trips").alias("trips"),
    )


def count_by_hour_for_day_type(hourly: DataFrame, weekend: bool) -> DataFrame:
    """Count ``trips`` per observed hour of the day, for either weekends or weekdays."""
    return roll_up(
        hourly.filter(clock.is_weekend(col("hour_start")) == weekend), "hour_of_day"
    )


def build_chart_rows(hourly: DataFrame) -> DataFrame:
    """Sum ``trips`` per labelled ``bucket`` for each of the ``GRAINS``, numbered in chart order."""
    date_label = col("request_date").cast("string")
    hour_label = _zero_pad("hour_of_day")
    buckets = {
        "date": date_label,
        "hour": hour_label,
        "weekend_hour": when(col("weekend"), hour_label),
        "weekday_hour": when(~col("weekend"), hour_label),
        "day_of_week": col("day_of_week"),
        "year_month": substring_index(date_label, "-", 2),
        "month_of_year": _zero_pad("month_of_year"),
    }
    labels = create_map(
        *(expr for name in GRAINS for expr in (lit(name), buckets[name]))
    )
    observed = with_calendar(hourly, time="hour_start").select(
        explode(labels).alias("grain", "bucket"), "trips"
    )
    day_spine = literal_rows(
        hourly.sparkSession,
        [("day_of_week", name, 0) for name in clock.DAY_NAMES],
        "grain string, bucket string, trips bigint",
    )
    counts = (
        observed.filter(col("bucket").isNotNull())
        .unionByName(day_spine)
        .groupBy("grain", "bucket")
        .agg(F.sum("trips").alias("trips"))
    )
    day_order = array_position(lit(list(clock.DAY_NAMES)), col("bucket"))
    position = row_number().over(
        Window.partitionBy("grain").orderBy(day_order, "bucket")
    )
    return counts.select("grain", "bucket", position.alias("position"), "trips")


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Return one row of statistics on daily trip counts. Dates without trips are excluded."""
    return roll_up(hourly, "request_date").agg(*_daily_statistics())


def daily_summary_by_month(
    hourly: DataFrame, months: Sequence[int] = (1, 2)
) -> DataFrame:
    """Compute ``daily_summary`` per month number, across years. An empty month has 0 days."""
    month_spine = literal_rows(
        hourly.sparkSession, [(m,) for m in set(months)], "month_of_year int"
    )
    daily = roll_up(hourly, "month_of_year", "request_date")
    selected_days = month_spine.join(daily, "month_of_year", "left")
    return selected_days.groupBy("month_of_year").agg(*_daily_statistics())


def compute_monthly_share(hourly: DataFrame) -> DataFrame:
    """Compute each observed month's trip count and its share of all trips with a timestamp."""
    monthly = roll_up(hourly, "year_month")
    with_total = monthly.withColumn(
        "total_trips", F.sum("trips").over(Window.partitionBy())
    )
    return with_total.withColumn("share", col("trips") / col("total_trips"))


def compare_day_types(hourly: DataFrame, period: Period) -> DataFrame:
    """Compare weekend and weekday demand by hour of the day, as totals and per-day averages."""
    pivoted = _pivot_by_day_type(hourly.filter(period.contains("hour_start")))
    weekend_per_day = try_divide("weekend_trips", lit(period.weekend_days))
    weekday_per_day = try_divide("weekday_trips", lit(period.weekdays))
    return pivoted.withColumns(
        {
            "weekend_per_day": weekend_per_day,
            "weekday_per_day": weekday_per_day,
            "weekend_ratio": try_divide(weekend_per_day, weekday_per_day),
        }
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Find the strict local maxima of hourly demand per day type. Hours 23 and 0 are adjacent."""
    counts = _pivot_by_day_type(hourly).unpivot(
        "hour_of_day", None, "day_type", "trips"
    )
    window = Window.partitionBy("day_type").orderBy("hour_of_day")
    wrap_offset = clock.HOURS_PER_DAY - 1
    prev_trips = coalesce(
        lag("trips").over(window), lead("trips", wrap_offset).over(window)
    )
    next_trips = coalesce(
        lead("trips").over(window), lag("trips", wrap_offset).over(window)
    )
    peaks = counts.withColumn(
        "peak", col("trips") > greatest(prev_trips, next_trips)
    ).filter("peak")
    is_weekend = col("day_type") == "weekend_trips"
    return peaks.select(is_weekend.alias("weekend"), "hour_of_day", "trips")


def week_over_week(hourly: DataFrame, by: str) -> DataFrame:
    """Compare each group's trip count per calendar week with that of the previous week."""
    timestamp = col("hour_start")
    weekly = hourly.groupBy(by, clock.week_start(timestamp).alias("week_start")).agg(
        F.sum("trips").alias("trips"),
        size(collect_set(clock.day_index(timestamp))).alias("active_days"),
    )
    previous_week = (
        Window.partitionBy(by).orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    comparison = weekly.withColumn(
        "previous_trips", null_to_zero(F.sum("trips").over(previous_week))
    )
    return comparison.withColumn("week_ratio", try_divide("trips", "previous_trips"))


def _pivot_by_day_type(hourly: DataFrame) -> DataFrame:
    """Return ``weekend_trips`` and ``weekday_trips`` for all 24 hours of the day."""
    observed = with_calendar(hourly, *DAY_SLOT, time="hour_start")
    hour_spine = _range_df(hourly, "hour_of_day", clock.HOURS_PER_DAY)
    is_weekend = col("weekend")
    trips = col("trips")
    return (
        observed.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("hour_of_day")
        .agg(
            null_to_zero(F.sum(when(is_weekend, trips))).alias("weekend_trips"),
            null_to_zero(F.sum(when(~is_weekend, trips))).alias("weekday_trips"),
        )
    )


def _daily_statistics() -> list[Column]:
    """Build aggregates of daily counts. The exact percentile buffers at most one value per date."""
    quartiles = percentile("trips", [0.25, 0.5, 0.75])
    return [
        count("trips").alias("days"),
        avg("trips").alias("mean_trips"),
        stddev_samp("trips").alias("std_trips"),
        F.min("trips").alias("min_trips"),
        *(quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))),
        F.max("trips").alias("max_trips"),
    ]


def _range_df(df: DataFrame, name: str, num_rows: int) -> DataFrame:
    ids = df.sparkSession.range(0, num_rows, numPartitions=1)
    return ids.select(col("id").cast("int").alias(name))


def _zero_pad(name: str) -> Column:
    return lpad(col(name).cast("string"), 2, "0")
