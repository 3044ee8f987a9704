"""Construction and basic analysis of zero-filled demand time series per zone.

An hourly series has the columns ``locationid``, ``hour_start`` and ``trips``, with one row per zone
and hour of a period. Windows partitioned by zone are therefore bounded by the period's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    date_add,
    explode,
    greatest,
    lag,
    lead,
    lit,
    median,
    sequence,
    try_divide,
)

from hailscope.functions import clock
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.demand import hourly_counts, roll_up
from hailscope.operators.enrich import with_calendar
from hailscope.operators.frames import union_all
from hailscope.operators.tasks import spread
from hailscope.period import Period


def hourly_series(trips: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """Count trips for every lookup zone and hour of the period, partitioned by zone."""
    hour = clock.add_hours(
        clock.timestamp_ntz_literal(period.start), col("step")
    ).alias("hour_start")
    grid = _build_zone_grid(zones, period.hours).select("locationid", hour)
    return _zero_fill(grid, _count_observed_trips(trips, period))


def daily_series(trips: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """Count trips for every lookup zone and ``request_date`` of the period."""
    day = date_add(lit(period.start), "step").alias("request_date")
    grid = _build_zone_grid(zones, period.days).select("locationid", day)
    return _zero_fill(
        grid,
        roll_up(
            _count_observed_trips(trips, period), "request_date", by=["locationid"]
        ),
    )


def zone_time_window() -> WindowSpec:
    """Return a window partitioned by zone and ordered by hour."""
    return Window.partitionBy("locationid").orderBy("hour_start")


def running_sum(value: Column | str) -> Column:
    """Return the cumulative sum of a value per zone, up to and including the current hour.

    Differencing this sum gives any rolling total at a cost independent of the window size.
    """
    return F.sum(value).over(
        zone_time_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def find_gaps(series: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a zone had no demand."""
    # The running sum is constant only while demand is zero, so it serves as the run ID.
    idle_hours = series.withColumn("run", running_sum("trips")).filter(
        col("trips") == 0
    )
    runs = idle_hours.groupBy("locationid", "run").agg(
        F.min("hour_start").alias("gap_start"),
        clock.add_hours(F.max("hour_start"), 1).alias("gap_end"),
        count("*").cast("int").alias("gap_hours"),
    )
    return runs.filter(col("gap_hours") >= min_hours).drop("run")


def detect_anomalies(daily: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Find dates on which a zone's demand is more than ``threshold`` MADs from its median.

    The median and median absolute deviation (MAD) are computed per zone and day type. The MAD has
    a minimum of 1 so that a single extra trip in a low-volume zone is not flagged.
    """
    day_type_window = Window.partitionBy(
        "locationid", clock.is_weekend(col("request_date"))
    )
    deviation = col("trips") - col("usual_trips")
    return (
        daily.withColumn("usual_trips", median("trips").over(day_type_window))
        .withColumn(
            "spread", greatest(median(F.abs(deviation)).over(day_type_window), lit(1.0))
        )
        .withColumn("score", deviation / col("spread"))
        .filter(F.abs("score") > threshold)
    )


def decompose(series: DataFrame) -> DataFrame:
    """Decompose demand into ``trend``, weekly ``seasonal`` and ``remainder`` components.

    The trend is a one-week centred moving average, null for half a week at either end.
    """
    week = clock.HOURS_PER_WEEK
    half_week = clock.HOURS_PER_WEEK // 2
    time_window = zone_time_window()
    # Taking the running sum at each hour's midpoint gives the two boundary hours half weight.
    midpoint_sums = series.withColumn("so_far", running_sum("trips") - col("trips") / 2)
    trend = (
        lead("so_far", half_week).over(time_window)
        - lag("so_far", half_week).over(time_window)
    ) / week
    hour_of_week_window = Window.partitionBy(
        "locationid", clock.hour_of_week(col("hour_start"))
    )
    seasonal_means = midpoint_sums.withColumn("trend", trend).withColumns(
        {
            "cycle": avg(col("trips") - col("trend")).over(hour_of_week_window),
            "repeats": count("*").over(hour_of_week_window),
        }
    )
    offset = (
        F.sum(col("cycle") / col("repeats")).over(Window.partitionBy("locationid"))
        / week
    )
    components = seasonal_means.select(
        *series.columns, "trend", (col("cycle") - offset).alias("seasonal")
    )
    return components.withColumn(
        "remainder", col("trips") - col("trend") - col("seasonal")
    )


def weekly_profile(series: DataFrame) -> DataFrame:
    """Compute total demand, mean demand and weekly share per zone and hour of the week."""
    slot_keys = ["day_index", "hour_of_day"]
    means = (
        with_calendar(series, *slot_keys, time="hour_start")
        .groupBy("locationid", *slot_keys)
        .agg(F.sum("trips").alias("trips"), avg("trips").alias("mean_trips"))
    )
    weekly_total = F.sum("mean_trips").over(Window.partitionBy("locationid"))
    return means.withColumn("week_share", try_divide("mean_trips", weekly_total))


def _count_observed_trips(trips: DataFrame, period: Period) -> DataFrame:
    counts = hourly_counts(
        trips.filter(period.contains("request_datetime")), "pulocationid"
    )
    return counts.withColumnRenamed("pulocationid", "locationid")


def _build_zone_grid(zones: DataFrame, num_steps: int) -> DataFrame:
    """Return one row per zone and ``step`` from 0 to ``num_steps - 1``."""
    steps = explode(sequence(lit(0), lit(num_steps - 1)))
    return spread(zones.select("locationid"), "locationid").withColumn("step", steps)


def _zero_fill(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the grid's rows with their trip counts, filling missing counts with zero.

    A union takes one shuffle by zone, which later windows reuse; a join would need one more.
    """
    combined = spread(
        union_all([grid.withColumn("listed", lit(True)), counts]), "locationid"
    )
    aggregated = combined.groupBy(*grid.columns).agg(
        null_to_zero(F.sum("trips")).alias("trips"), bool_or("listed").alias("listed")
    )
    return aggregated.filter("listed").drop("listed")
