"""A per-zone model with a linear trend and an intercept per hour of working and non-working days.

With one intercept per group of hours, least squares has a closed form: the slope is the pooled
within-group covariance over the pooled within-group variance. Fitting takes two aggregations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hour, regr_sxx, regr_sxy, try_divide, when

from hailscope.functions import clock
from hailscope.functions.numeric import null_to_zero
from hailscope.models.history import before
from hailscope.operators.features import with_holidays

_LEVEL_KEY = ["locationid", "free_day", "hour_of_day"]


def add_time_features(
    series: DataFrame, holidays: DataFrame, origin: date
) -> DataFrame:
    """Add ``free_day`` (weekend or holiday), ``hour_of_day`` and ``hour_number`` (0 at origin)."""
    time = col("hour_start")
    return with_holidays(series, holidays).select(
        *series.columns,
        (clock.is_weekend(time) | col("holiday")).alias("free_day"),
        hour(time).alias("hour_of_day"),
        clock.elapsed(clock.timestamp_ntz_literal(origin), time, clock.HOUR).alias(
            "hour_number"
        ),
    )


def fit(features_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a ``slope`` per zone and an intercept ``level`` per group (null without training data)."""
    x, y = (when(before(cutoff), col(name)) for name in ("hour_number", "trips"))
    group_stats = features_df.groupBy(*_LEVEL_KEY).agg(
        avg(x).alias("mean_number"),
        avg(y).alias("mean_trips"),
        regr_sxy(y, x).alias("co_movement"),
        regr_sxx(y, x).alias("movement"),
    )
    by_zone = Window.partitionBy("locationid")
    slope = null_to_zero(
        try_divide(F.sum("co_movement").over(by_zone), F.sum("movement").over(by_zone))
    )
    intercept = col("mean_trips") - col("slope") * col("mean_number")
    return group_stats.withColumn("slope", slope).select(
        *_LEVEL_KEY, "slope", intercept.alias("level")
    )


def forecast(features_df: DataFrame, model: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the hours from the cutoff onward, clipping negative predictions to 0."""
    prediction = col("level") + col("slope") * col("hour_number")
    clipped = when(prediction < 0, 0.0).otherwise(prediction).alias("forecast")
    test_df = features_df.filter(~before(cutoff)).join(model, _LEVEL_KEY, "left")
    return test_df.select("locationid", "hour_start", "trips", "slope", clipped)
