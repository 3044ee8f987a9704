"""Prediction intervals for point forecasts, calibrated on historical residuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log2,
    sqrt,
    struct,
    transform,
)

from hailscope.models.history import before
from hailscope.operators.joins import with_totals
from hailscope.operators.quantiles import quantiles
from hailscope.operators.series import zone_time_window

LEVELS_PER_DOUBLING = 2
RECENT_HOURS = 72

_MIN_FORECAST = 0.01


def with_prediction_interval(
    forecasts: DataFrame,
    cutoff: date,
    lower: float = 0.1,
    upper: float = 0.9,
    min_hours: int = 50,
) -> DataFrame:
    """Return ``low`` and ``high`` demand quantiles, in whole trips, from the cutoff onward.

    Residuals before the cutoff are scaled by the square root of the forecast, and by the zone's
    recent volatility where it exceeds 1. They are bucketed by forecast level, because small counts
    are skewed and large ones are not. Each later hour uses the quantiles of the nearest bucket with
    at least ``min_hours`` observations, since smaller samples estimate the tails poorly. If no
    bucket is large enough, it falls back to the nearest bucket.
    """
    expected = greatest("forecast", lit(_MIN_FORECAST))
    residual = col("trips") - col("forecast")
    trailing_window = zone_time_window().rowsBetween(-RECENT_HOURS, -1)
    volatility = greatest(
        avg(F.abs(residual) / sqrt(expected)).over(trailing_window), lit(1.0)
    )
    forecast_level = floor(log2(expected) * LEVELS_PER_DOUBLING)
    bucketed_df = forecasts.withColumns(
        {"level": forecast_level, "unit": volatility * sqrt(expected)}
    )
    scaled_residual = (residual / col("unit")).alias("value")
    residual_counts = (
        bucketed_df.filter(before(cutoff))
        .groupBy("level", scaled_residual)
        .agg(count("*").alias("n"))
    )
    bounds = (
        quantiles(residual_counts, [lower, upper], ["level"])
        .groupBy("level", "n")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    # Buckets are logarithmic, so this list has at most about 140 entries for 64-bit counts.
    calibration_df = bounds.agg(
        collect_list(struct("level", "n", "low", "high")).alias("levels")
    )

    def bucket_sort_key(bucket: Column) -> Column:
        distance = F.abs(bucket["level"] - col("level"))
        return struct(bucket["n"] < min_hours, distance, bucket.alias("bounds"))

    def compute_bound(side: str) -> Column:
        trips = col("forecast") + col("nearest")[side] * col("unit")
        return greatest(F.round(trips), lit(0.0)).alias(side)

    nearest = array_min(transform("levels", bucket_sort_key))["bounds"]
    test_df = with_totals(
        bucketed_df.filter(~before(cutoff)), calibration_df
    ).withColumn("nearest", nearest)
    return test_df.select(
        "locationid", "hour_start", "trips", compute_bound("low"), compute_bound("high")
    )
