"""Pre-aggregated totals for every filter combination of a demand dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, try_divide, when

from hailscope.functions.measures import DURATION, FARE, MILES, measure
from hailscope.operators.cleaning import Limits
from hailscope.operators.demand import hourly_counts
from hailscope.operators.enrich import with_calendar
from hailscope.operators.places import with_borough

DIMENSIONS = ("year_month", "borough", "day_index", "hour_of_day")

_MEANS = {"mean_miles": MILES, "mean_duration": DURATION, "mean_fare": FARE}


def dashboard_totals(
    trips: DataFrame, zones: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Build a cube of trip counts and clean-trip means over ``DIMENSIONS``.

    A null dimension means all values. Trips are pre-aggregated to the finest grain, so the cube
    expands only the aggregated rows.
    """
    is_clean = limits.stages()["c3"]
    zone_hours = hourly_counts(
        trips,
        "pulocationid",
        clean_trips=count_if(is_clean),
        **{name: F.sum(when(is_clean, measure(name))) for name in _MEANS.values()},
    )
    sums = [
        F.sum(name).alias(name) for name in ("trips", "clean_trips", *_MEANS.values())
    ]
    enriched = with_calendar(with_borough(zone_hours, zones), time="hour_start")
    totals = enriched.groupBy(*DIMENSIONS).agg(*sums).cube(*DIMENSIONS).agg(*sums)
    means = (
        try_divide(name, "clean_trips").alias(alias) for alias, name in _MEANS.items()
    )
    return totals.select(*DIMENSIONS, "trips", "clean_trips", *means)
