"""Demand by origin-destination zone pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from hailscope.functions.measures import DURATION, FARE, MILES, all_finite
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.cleaning import Limits, clean
from hailscope.operators.frames import drop_null_keys
from hailscope.operators.frequencies import count_measure_values
from hailscope.operators.joins import join_lookup
from hailscope.operators.quantiles import quantiles
from hailscope.runtime import materialize

ROUTE_KEY = ["pulocationid", "dolocationid"]

# A task can count and sort the measures of this many trips in memory, even if all are distinct.
TRIPS_PER_TASK = 100_000

_MEDIANS = {"median_miles": MILES, "median_duration": DURATION, "median_fare": FARE}
_BOROUGHS = {"pickup_borough": "pulocationid", "dropoff_borough": "dolocationid"}


def build_route_matrix(
    trips: DataFrame,
    zones: DataFrame,
    limits: Limits = Limits(),
    trips_per_task: int = TRIPS_PER_TASK,
) -> DataFrame:
    """Return each observed route's trip count, origin share and exact medians of its clean trips.

    A route with more than ``trips_per_task`` trips is never shuffled into a single task.
    """
    counts = materialize(
        drop_null_keys(trips, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("trips"))
    )
    valid_trips = clean(trips, limits).filter(all_finite())
    median_columns = (
        F.max(when(col("measure") == measure, col("value"))).alias(name)
        for name, measure in _MEDIANS.items()
    )
    medians = _compute_route_medians(valid_trips, counts, trips_per_task).groupBy(
        *ROUTE_KEY
    )
    routes = counts.join(
        medians.agg(F.max("n").alias("n"), *median_columns), ROUTE_KEY, "left"
    )
    for name, key in _BOROUGHS.items():
        routes = routes.join(
            zones.select("locationid", "borough").toDF(key, name), key, "left"
        )
    origin_total = F.sum("trips").over(Window.partitionBy("pulocationid"))
    return routes.select(
        *ROUTE_KEY,
        *_BOROUGHS,
        "trips",
        (col("trips") / origin_total).alias("origin_share"),
        null_to_zero("n").alias("clean_trips"),
        *_MEDIANS,
    )


def _compute_route_medians(
    trips: DataFrame, counts: DataFrame, trips_per_task: int
) -> DataFrame:
    """Compute the median per route and measure, using the trip ``counts`` to detect skewed routes.

    Most routes have few repeated values, so there are more value counts than trips. These trips
    are shuffled once by route, then counted and ranked within each partition. Skewed routes are
    counted in a separate scan and ranked in balanced ranges; Spark skips it if there are none.
    """
    skewed_routes = counts.filter(col("trips") > trips_per_task).select(
        *ROUTE_KEY, lit(True).alias("_busy")
    )
    flagged_trips = join_lookup(trips, skewed_routes, ROUTE_KEY, "left")
    total_trips = counts.agg(null_to_zero(F.sum("trips"))).first()[0]
    min_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(total_trips // trips_per_task + 1, min_partitions)
    non_skewed_trips = flagged_trips.filter(col("_busy").isNull()).repartition(
        num_partitions, *ROUTE_KEY
    )
    skewed_counts = count_measure_values(flagged_trips.filter("_busy"), ROUTE_KEY)
    return quantiles(
        skewed_counts,
        [0.5],
        [*ROUTE_KEY, "measure"],
        gathered=count_measure_values(non_skewed_trips, ROUTE_KEY),
    )
