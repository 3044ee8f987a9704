"""Forecast evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide


def error_metrics() -> list[Column]:
    """Return aggregates of ``trips`` and ``forecast`` for total demand, MAE, RMSE and WAPE."""
    abs_error = F.abs(col("trips") - col("forecast"))
    return [
        F.sum("trips").alias("trips"),
        avg(abs_error).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        try_divide(F.sum(abs_error), F.sum("trips")).alias("wape"),
    ]


def errors_by_zone(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per zone, plus an overall row with a null ``locationid``."""
    return forecasts.rollup("locationid").agg(*error_metrics())


def coverage_by_zone(intervals: DataFrame) -> DataFrame:
    """Compute prediction interval coverage and mean interval width per zone."""
    is_covered = col("trips").between(col("low"), col("high"))
    return intervals.groupBy("locationid").agg(
        avg(is_covered.cast("double")).alias("coverage"),
        avg(col("high") - col("low")).alias("mean_width"),
    )
