"""Gaussian kernel density estimation (KDE) of the trip measures per zone name."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

from hailscope.functions.measures import all_finite
from hailscope.functions.numeric import null_to_zero, weighted_variance
from hailscope.operators.frequencies import count_measure_values
from hailscope.operators.joins import join_lookup
from hailscope.operators.places import zone_labels
from hailscope.runtime import materialize

GRID_POINTS = 200
GRID_MARGIN_BANDWIDTHS = 3

# Truncation radius. Beyond it, a kernel is under 1e-21 of its peak, far below double precision.
KERNEL_REACH_BANDWIDTHS = 10

# Zone names can be long, so each name's lowest location ID is its surrogate key until the last join.
_CURVE_KEY = ["name_id", "measure"]


def estimate_zone_densities(
    trips: DataFrame, zones: DataFrame, num_points: int = GRID_POINTS
) -> DataFrame:
    """Estimate a density curve for each zone name and measure with at least two distinct values.

    Each curve has ``num_points`` rows and is scaled by the zone name's share of the trips. The
    bandwidth follows Scott's rule. Each distinct value's kernel is evaluated at the grid points
    within its truncation radius and summed map-side, so no single task has to hold a whole zone.
    """
    location_counts = count_measure_values(trips.filter(all_finite()), ["pulocationid"])
    return estimate_densities_from_counts(location_counts, zones, num_points)


def estimate_densities_from_counts(
    location_counts: DataFrame, zones: DataFrame, num_points: int = GRID_POINTS
) -> DataFrame:
    """Compute the same curves as ``estimate_zone_densities`` from precomputed value counts.

    ``location_counts`` holds the value counts per pickup location of trips with finite measures.
    """
    name_id = F.min("pulocationid").over(Window.partitionBy("zone_name"))
    zone_names = zone_labels(zones, "zone_name").withColumn("name_id", name_id)
    counts = materialize(
        location_counts.join(zone_names, "pulocationid").select(
            *_CURVE_KEY, "value", "n"
        )
    )
    curve_params = materialize(_compute_curve_parameters(counts, num_points))

    x = col("first_x") + col("grid_index") * col("step")
    distance = (x - col("value")) / col("bandwidth")
    kernel_sums = (
        join_lookup(counts, curve_params, _CURVE_KEY)
        .withColumn("grid_index", explode(_kernel_support_indexes(num_points)))
        .groupBy(*_CURVE_KEY, "grid_index")
        .agg(F.sum(col("n") * exp(-0.5 * distance * distance)).alias("sum"))
    )
    grid = curve_params.withColumn(
        "grid_index", explode(sequence(lit(0), lit(num_points - 1)))
    )
    density = null_to_zero("sum") / (
        col("bandwidth") * col("all_trips") * math.sqrt(2 * math.pi)
    )
    return (
        grid.join(kernel_sums, [*_CURVE_KEY, "grid_index"], "left")
        .join(zone_names.select("name_id", "zone_name").distinct(), "name_id")
        .select(
            "zone_name", "measure", "grid_index", x.alias("x"), density.alias("density")
        )
    )


def _kernel_support_indexes(num_points: int) -> Column:
    """Return the grid indexes that cover the support of a value's truncated kernel."""
    grid_position = (col("value") - col("first_x")) / col("step")
    radius = KERNEL_REACH_BANDWIDTHS * col("bandwidth") / col("step")
    first_index = greatest(floor(grid_position - radius), lit(0))
    last_index = least(ceil(grid_position + radius), lit(num_points - 1))
    return sequence(first_index.cast("int"), last_index.cast("int"))


def _compute_curve_parameters(counts: DataFrame, num_points: int) -> DataFrame:
    """Compute each curve's bandwidth and grid, and the total trip count for its measure."""
    value, n = col("value"), col("n")
    means = counts.groupBy(*_CURVE_KEY).agg((F.sum(value * n) / F.sum(n)).alias("mean"))
    counts_with_mean = join_lookup(counts, materialize(means), _CURVE_KEY)
    curve_stats = counts_with_mean.groupBy(*_CURVE_KEY).agg(
        F.sum(n).alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (sqrt(weighted_variance(value, n, col("mean"))) * F.sum(n) ** -0.2).alias(
            "bandwidth"
        ),
    )
    margin = GRID_MARGIN_BANDWIDTHS * col("bandwidth")
    return curve_stats.select(
        *_CURVE_KEY,
        F.sum(n).over(Window.partitionBy("measure")).alias("all_trips"),
        "bandwidth",
        (col("min") - margin).alias("first_x"),
        ((col("max") - col("min") + 2 * margin) / (num_points - 1)).alias("step"),
    ).filter(col("bandwidth") > 0)
