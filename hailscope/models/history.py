"""Estimate each zone's baseline demand from its history.

Zones open, close and grow, and duplicate rows can greatly inflate a day's total. An unweighted mean
would stay biased by such days for weeks, so each historical day is weighted by its similarity to
the current level, as in similar-day forecasting. Counts are never modified or capped: the current
level is the median of the last three days, so it tracks any shift that lasts for two of them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    explode,
    get,
    greatest,
    hour,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from hailscope.functions import clock
from hailscope.functions.numeric import median_of_three, null_to_zero
from hailscope.operators.tasks import spread

# Standard deviation of the Gaussian kernel over the log-ratio of two daily totals. A day at 1.5x
# the current level gets a weight of 0.6, and a day at 10x gets nearly zero.
SIMILARITY_BANDWIDTH = 0.4

# Additive smoothing for both totals, so noise does not make a low-demand zone's days dissimilar.
DAY_PRIOR_TRIPS = 20.0

# Prior strength, in trips, for shrinking an hourly estimate toward the zone's other hours.
SLOT_PRIOR_TRIPS = 6.0


def before(cutoff: date) -> Column:
    """Return a predicate for hours that start before the cutoff."""
    return col("hour_start") < clock.timestamp_ntz_literal(cutoff)


def similarity_weight(
    day_total: Column, current_level: Column, width: float = SIMILARITY_BANDWIDTH
) -> Column:
    """Return a day's Gaussian kernel weight in [0, 1]. Infinite ``width`` gives uniform weights."""
    distance = (
        log((day_total + DAY_PRIOR_TRIPS) / (current_level + DAY_PRIOR_TRIPS)) / width
    )
    return exp(-distance * distance / 2)


def with_day_type_baselines(
    series: DataFrame,
    is_non_working: Column,
    lookback_days: int = 91,
    width: float = SIMILARITY_BANDWIDTH,
) -> DataFrame:
    """Add hourly baselines for working (``usual_working``) and non-working (``usual_free``) days.

    Both are weighted means of the same hour over the previous ``lookback_days``. With few trips,
    they shrink toward that hour's mean across all days, which in turn shrinks toward the zone mean.
    """
    by_zone_day = Window.partitionBy("locationid", to_date("hour_start"))
    day = struct(
        "hour_start",
        "day_total",
        is_non_working.alias("free"),
        struct("*").alias("row"),
    )
    hourly_history = (
        spread(series, "locationid")
        .withColumn("day_total", F.sum("trips").over(by_zone_day))
        .groupBy("locationid", hour("hour_start"))
        .agg(sort_array(collect_list(day)).alias("days"))
    )

    # Pair each day with earlier days by array index to avoid copying their data.
    index = col("number")
    lag1, lag2, lag3 = (
        get("days", greatest(index - lag, lit(0)))["day_total"] for lag in (1, 2, 3)
    )
    lookback_indices = sequence(greatest(index - lookback_days, lit(-1)), index - 1)
    day_pairs = (
        hourly_history.select("days", posexplode("days").alias("number", "day"))
        .withColumn("present", median_of_three(lag1, lag2, lag3))
        .withColumn("earlier", explode(lookback_indices))
    )
    past_day = get("days", "earlier")
    weighted_history = day_pairs.select(
        *(col("day.row")[name].alias(name) for name in series.columns),
        past_day["row"]["trips"].alias("seen"),
        past_day["day_total"].alias("day_total"),
        past_day["free"].alias("was_free"),
        similarity_weight(past_day["day_total"], col("present"), width).alias("weight"),
    )

    def weighted_sum(value: Column | int, condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("weight") * value)))

    def shrink_toward(prior: Column, condition: Column) -> Column:
        expected_trips = weighted_sum(1, condition) * prior + SLOT_PRIOR_TRIPS
        return (
            prior
            * (weighted_sum(col("seen"), condition) + SLOT_PRIOR_TRIPS)
            / expected_trips
        )

    all_days = lit(True)
    was_non_working = col("was_free")
    daily_mean = null_to_zero(
        try_divide(weighted_sum(col("day_total"), all_days), weighted_sum(1, all_days))
    )
    hourly_mean = shrink_toward(daily_mean / clock.HOURS_PER_DAY, all_days)
    return weighted_history.groupBy(*series.columns).agg(
        shrink_toward(hourly_mean, ~was_non_working).alias("usual_working"),
        shrink_toward(hourly_mean, was_non_working).alias("usual_free"),
    )
