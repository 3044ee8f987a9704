"""Vehicle supply metrics: flow balance, rider wait times and concurrent rides."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from hailscope.functions import clock
from hailscope.functions.numeric import floor_div, null_to_zero
from hailscope.operators.cleaning import Limits
from hailscope.operators.demand import DAY_SLOT, hourly_counts, roll_up
from hailscope.operators.enrich import with_calendar
from hailscope.operators.frames import union_all, drop_null_keys
from hailscope.operators.frequencies import with_running_totals
from hailscope.operators.joins import join_lookup
from hailscope.operators.places import zone_labels
from hailscope.operators.quantiles import quantiles
from hailscope.period import Period
from hailscope.runtime import materialize

WAIT_PROBABILITIES = (0.5, 0.9, 0.99)

# The zone and timestamp columns for each trip endpoint.
_TRIP_ENDPOINTS = {
    "requests": ("pulocationid", "request_datetime"),
    "dropoffs": ("dolocationid", "dropoff_datetime"),
}

# Width of the per-borough time bucket that a single task sorts. Must divide an hour evenly.
_BUCKET_WIDTH = 15 * clock.MINUTE


def compute_flow_balance(trips: DataFrame, period: Period) -> DataFrame:
    """Count the period's ``requests`` and ``dropoffs`` per zone ID, day type and hour of day.

    A drop-off frees a vehicle, so ``surplus_per_day`` is drop-offs minus requests, averaged over
    the days of that type. A negative value means vehicles must be dispatched to the zone.
    """
    group_cols = ["locationid", *DAY_SLOT]
    endpoint_counts = []
    for name, (zone_col, time_col) in _TRIP_ENDPOINTS.items():
        period_trips = trips.filter(period.contains(time_col)).select(
            col(zone_col).alias("locationid"), time_col
        )
        hourly = hourly_counts(period_trips, "locationid", time=time_col)
        endpoint_counts.append(
            roll_up(hourly, *DAY_SLOT, by=["locationid"]).withColumnRenamed(
                "trips", name
            )
        )
    totals = (
        union_all(endpoint_counts)
        .groupBy(*group_cols)
        .agg(
            *(
                null_to_zero(F.sum(endpoint)).alias(endpoint)
                for endpoint in _TRIP_ENDPOINTS
            )
        )
    )
    surplus = col("dropoffs") - col("requests")
    return totals.withColumn(
        "surplus_per_day", surplus / period.days_of_type(col("weekend"))
    )


def compute_wait_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact quantiles of request-to-pickup wait time per borough, day type and hour.

    Waits are signed and truncated toward zero to whole seconds. ``early_trips`` counts negative
    waits, which are scheduled rides picked up early, or clock errors.
    """
    group_cols = ["borough", *DAY_SLOT]
    valid_trips = drop_null_keys(trips, "request_datetime", "pickup_datetime")
    wait_seconds = clock.elapsed(
        col("request_datetime"), col("pickup_datetime"), timedelta(seconds=1)
    )
    waits = with_calendar(valid_trips, *DAY_SLOT).select(
        "pulocationid", *DAY_SLOT, wait_seconds.cast("double").alias("value")
    )
    borough_waits = join_lookup(waits, zone_labels(zones, "borough"), ["pulocationid"])
    counts = materialize(
        borough_waits.groupBy(*group_cols, "value").agg(count("*").alias("n"))
    )
    early_count = null_to_zero(F.sum(when(col("value") < 0, col("n")))).alias(
        "early_trips"
    )
    wait_stats = quantiles(counts, WAIT_PROBABILITIES, group_cols).join(
        counts.groupBy(*group_cols).agg(early_count), group_cols
    )
    renamed = wait_stats.withColumnsRenamed({"n": "trips", "value": "wait_seconds"})
    return renamed.select(*group_cols, "p", "trips", "early_trips", "wait_seconds")


def count_concurrent_rides(
    trips: DataFrame, zones: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compute peak and mean concurrent rides, and the peak's start, per pickup borough and hour.

    A ride lasts ``trip_time`` seconds from pickup and must pass the duration rule. Each ride emits
    a +1 and a -1 event, whose running total is the number of active rides (a sweep line). The total
    is computed within time buckets and then across them, so no task sorts a whole borough or hour.
    """
    event_time = col("value")
    start = col("pickup_datetime")
    end = col("end")
    is_valid = (col("trip_time") > 0) & limits.rules()["duration"] & start.isNotNull()
    borough_trips = join_lookup(
        trips.filter(is_valid), zone_labels(zones, "borough"), ["pulocationid"]
    )
    rides = borough_trips.withColumn(
        "end", start + lit(timedelta(seconds=1)) * col("trip_time")
    )

    # Emit a zero delta at each hour boundary in a ride, so the hour starts with carried-over rides.
    hour_offsets = sequence(
        lit(0), clock.elapsed(clock.hour_start(start), end, clock.HOUR) + 1
    )
    offset = col("step")
    clamped_time = least(
        greatest(clock.add_hours(clock.hour_start(start), offset), start), end
    )
    delta = when(offset == 0, 1).when(
        clock.add_hours(clock.hour_start(start), offset) > end, -1
    )
    events = (
        rides.withColumn("step", explode(hour_offsets))
        .groupBy("borough", clamped_time.alias("value"))
        .agg(null_to_zero(F.sum(delta)).alias("change"))
    )

    active_before = col("change_below")
    peak = col("change_below") + col("rise")
    added_micros = F.sum("added").cast("double")
    totals = with_running_totals(
        materialize(_aggregate_time_buckets(events)), ["borough"], ["change"]
    )
    hourly = totals.groupBy(
        "borough", clock.hour_start(event_time).alias("hour_start")
    ).agg(
        F.max(peak).alias("peak_rides"),
        min_by("peak_at", struct(-peak, event_time)).alias("peak_at"),
        (
            min_by(active_before, event_time)
            + added_micros / (clock.HOUR / clock.MICROSECOND)
        ).alias("mean_rides"),
    )
    return hourly.filter(col("peak_rides") > 0)


def _aggregate_time_buckets(events: DataFrame) -> DataFrame:
    """Aggregate events per borough and time bucket; ``value`` is the earliest event time.

    ``change`` is the sum of the deltas, and ``rise`` is their maximum running total, first reached
    at ``peak_at``. ``added`` is the net ride time they add until the hour ends, in microseconds.
    """
    event_time = col("value")
    delta = col("change")
    running_total = col("so_far")
    epoch_micros = clock.elapsed(
        clock.timestamp_ntz_literal(clock.EPOCH), event_time, clock.MICROSECOND
    )
    bucket = floor_div(epoch_micros, _BUCKET_WIDTH // clock.MICROSECOND)
    bucket_window = Window.partitionBy("borough", "span").orderBy(event_time)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_micros = clock.elapsed(
        event_time, clock.add_hours(clock.hour_start(event_time), 1), clock.MICROSECOND
    )
    # Add the bucket column after the shuffle to keep the shuffled rows narrow.
    return (
        events.repartition("borough", bucket)
        .withColumn("span", bucket)
        .withColumn("so_far", F.sum(delta).over(running_window))
        .withColumn("added", delta.cast("decimal(20, 0)") * remaining_micros)
        .groupBy("borough", "span")
        .agg(
            F.min(event_time).alias("value"),
            F.sum(delta).alias("change"),
            F.max(running_total).alias("rise"),
            min_by(event_time, struct(-running_total, event_time)).alias("peak_at"),
            F.sum("added").alias("added"),
        )
    )
