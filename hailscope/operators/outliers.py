"""Outlier detection using quantile thresholds instead of fixed limits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, when

from hailscope.functions.measures import FARE, MEASURES, measure
from hailscope.functions.numeric import is_finite
from hailscope.operators.frames import records
from hailscope.operators.frequencies import count_measure_values
from hailscope.operators.joins import join_lookup
from hailscope.operators.quantiles import quantiles
from hailscope.runtime import materialize


@dataclass(frozen=True, eq=False)
class QuantileThreshold:
    """An upper limit on one measure, with the filter for this and all preceding thresholds."""

    measure: str
    upper_limit: float | None
    survives: Column


def compute_quantile_thresholds(
    trips: DataFrame, p: float = 0.999, min_fare: float = 0.0
) -> list[QuantileThreshold]:
    """Compute distance, duration and fare thresholds sequentially, each on the remaining trips.

    Each filter keeps finite values up to its limit. The fare must also exceed ``min_fare``.
    """
    thresholds, is_valid = [], lit(True)
    for name in MEASURES:
        limit = quantiles(
            count_measure_values(trips.filter(is_valid), measures=[name]), [p]
        ).first()
        value = measure(name)
        is_valid &= is_finite(value) & (value <= lit(limit["floor_value"]))
        if name == FARE:
            is_valid &= value > min_fare
        thresholds.append(QuantileThreshold(name, limit["value"], is_valid))
    return thresholds


def build_threshold_report(
    trips: DataFrame, thresholds: list[QuantileThreshold]
) -> DataFrame:
    """Return one row per threshold with its limit and trip counts before and after filtering."""
    row_counts = [
        count("*"),
        *(count_if(threshold.survives) for threshold in thresholds),
    ]
    steps = records(
        {
            "step": step,
            "measure": threshold.measure,
            "upper_limit": lit(threshold.upper_limit).cast("double"),
            "rows_in": row_counts[step - 1],
            "rows_kept": row_counts[step],
        }
        for step, threshold in enumerate(thresholds, start=1)
    )
    return trips.agg(steps.alias("steps")).select(inline("steps"))


def find_zone_outliers(trips: DataFrame, p: float = 0.99) -> DataFrame:
    """Return one row per trip and measure whose value exceeds its pickup zone's ``p`` quantile."""
    limits = (
        quantiles(
            count_measure_values(trips, ["pulocationid"]),
            [p],
            ["pulocationid", "measure"],
        )
        .groupBy("pulocationid")
        .pivot("measure", list(MEASURES))
        .agg(F.max("value").alias("limit"), F.max("floor_value").alias("floor"))
    )
    is_outlier = {
        name: is_finite(measure(name)) & (measure(name) > col(f"{name}_floor"))
        for name in MEASURES
    }
    outlier_records = records(
        {
            "measure": name,
            "request_datetime": col("request_datetime"),
            "value": when(is_outlier[name], measure(name)),
            "zone_limit": col(f"{name}_limit"),
        }
        for name in MEASURES
    )
    trips_with_limits = join_lookup(trips, materialize(limits), ["pulocationid"])
    outliers = trips_with_limits.filter(reduce(or_, is_outlier.values()))
    return outliers.select("pulocationid", inline(outlier_records)).dropna(
        subset="value"
    )
