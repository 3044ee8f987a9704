"""Week-ahead forecasts that scale each zone's daily profile to its recent demand level."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, median, try_divide, when

from hailscope.functions import clock
from hailscope.functions.numeric import null_to_zero
from hailscope.models.history import SIMILARITY_BANDWIDTH, before, similarity_weight
from hailscope.operators.demand import DAY_SLOT
from hailscope.operators.enrich import with_calendar
from hailscope.operators.tasks import spread

LEVEL_HALF_LIFE_HOURS = 168

# Prior strength, in trips, for shrinking a zone's profile toward the citywide profile.
CITY_PRIOR_TRIPS = 100

# Pooling weight across day types, as a fallback when one has no observations at the current level.
ANY_DAY_SHARE = 0.001


def forecast_week(
    series: DataFrame, issued_at: datetime, likeness_width: float = SIMILARITY_BANDWIDTH
) -> DataFrame:
    """Return each zone's ``forecast`` for the 168 hours from ``issued_at``, using earlier hours.

    The profile (``shape``) is the mean hourly demand on weekdays and weekends, and the level is the
    ratio of recent demand to that profile. Both weight days by their similarity to the last three,
    so the forecast adapts when a zone opens, closes or grows. The series must contain at least one
    week of history before the issue time.
    """
    issue_time = clock.timestamp_ntz_literal(issued_at)
    age = clock.elapsed(col("hour_start"), issue_time, clock.HOUR)
    days_ago = ceil(age / clock.HOURS_PER_DAY)
    trips = col("trips")
    weight = col("weight")
    by_zone, by_zone_hour = (
        Window.partitionBy("locationid", *keys) for keys in ([], ["hour_of_day"])
    )
    current_level = median(when(days_ago <= 3, col("day_total"))).over(by_zone)
    weighted_history = (
        with_calendar(series.filter(before(issued_at)), *DAY_SLOT, time="hour_start")
        .transform(spread, "locationid")
        .withColumn(
            "day_total", F.sum(trips).over(Window.partitionBy("locationid", days_ago))
        )
        .withColumn(
            "weight", similarity_weight(col("day_total"), current_level, likeness_width)
        )
        .withColumn("recency", weight * F.pow(0.5, age / LEVEL_HALF_LIFE_HOURS))
    )
    slot_totals = weighted_history.groupBy("locationid", *DAY_SLOT).agg(
        F.sum(weight).alias("hours"),
        F.sum(weight * trips).alias("trips"),
        F.sum("recency").alias("recent_hours"),
        F.sum(col("recency") * trips).alias("recent_trips"),
    )
    smoothed_totals = slot_totals.withColumns(
        {
            name: col(name) + ANY_DAY_SHARE * F.sum(name).over(by_zone_hour)
            for name in ("hours", "trips")
        }
    )
    by_slot = Window.partitionBy(*DAY_SLOT)
    city_rate = try_divide(
        "city_trips", F.sum(col("city_trips") * col("hours")).over(by_zone)
    )
    level = try_divide(
        F.sum("recent_trips").over(by_zone),
        F.sum(col("shape") * col("recent_hours")).over(by_zone),
    )
    model = (
        smoothed_totals.withColumn(
            "city_trips", F.sum(trips / col("hours")).over(by_slot)
        )
        .withColumn("shape", trips / col("hours") + CITY_PRIOR_TRIPS * city_rate)
        .withColumn("forecast", null_to_zero(col("shape") * level))
    )

    horizon_df = series.sparkSession.range(
        0, clock.HOURS_PER_WEEK, numPartitions=1
    ).select(clock.add_hours(issue_time, col("id")).alias("hour_start"))
    forecasts = model.join(
        with_calendar(horizon_df, *DAY_SLOT, time="hour_start"), list(DAY_SLOT)
    )
    return forecasts.select(
        "locationid", "hour_start", issue_time.alias("issued_at"), "forecast"
    )
