"""Approximate quantiles and distinct counts using sketches of near-constant size.

A KLL quantile sketch is exact until it holds more values than its size. Beyond that it uses
randomized compaction, so its estimates can differ slightly between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hailscope.functions.clock import month_start
from hailscope.functions.measures import CORE_TRIP_COLUMNS, MEASURES, measure
from hailscope.functions.numeric import finite_or_null, null_to_zero
from hailscope.operators.enrich import with_calendar
from hailscope.operators.frames import is_null_or_nan, records, drop_null_keys
from hailscope.operators.quantiles import TAIL_PROBABILITIES
from hailscope.runtime import materialize, session_setting

# Sketch sizes, for normalized rank errors below 0.019% and 0.14% at 99% confidence.
TAIL_SKETCH_SIZE = 16384
DAILY_SKETCH_SIZE = 2048

# 2**15 HyperLogLog registers, for a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

MONTHLY_PROBABILITIES = (0.5, 0.95, 0.99)

TASKS_PER_MERGE_GROUP = 512

# A task keeps sketches for this many keys in memory before falling back to sort-based aggregation.
MAX_OPEN_SKETCHES = 320

_SORT_FALLBACK_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def approximate_zone_quantiles(
    trips: DataFrame,
    probabilities: Sequence[float] = TAIL_PROBABILITIES,
    size: int = TAIL_SKETCH_SIZE,
) -> DataFrame:
    """Estimate quantiles ``(p, n, value)`` of each measure's finite values per pickup zone."""
    estimates = _estimate_quantiles(
        _build_sketches(trips, "pulocationid", size), "pulocationid", probabilities
    )
    with session_setting(
        trips.sparkSession, _SORT_FALLBACK_CONF, str(MAX_OPEN_SKETCHES)
    ):
        return materialize(estimates)


def daily_sketches(trips: DataFrame, size: int = DAILY_SKETCH_SIZE) -> DataFrame:
    """Build a binary ``sketch`` and count ``n`` of finite values per request date and measure."""
    return _build_sketches(with_calendar(trips, "request_date"), "request_date", size)


def monthly_quantiles(
    sketches: DataFrame, probabilities: Sequence[float] = MONTHLY_PROBABILITIES
) -> DataFrame:
    """Estimate quantiles per month and measure by merging the output of ``daily_sketches``."""
    sketches_with_month = sketches.withColumn(
        "year_month", month_start(col("request_date"))
    )
    return _estimate_quantiles(
        _merge_sketches(sketches_with_month, "year_month"), "year_month", probabilities
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str] = CORE_TRIP_COLUMNS
) -> DataFrame:
    """Return each column's exact non-missing count (``present``) and approximate distinct count."""
    hashes = df.select(
        _merge_group_id(),
        *(when(~is_null_or_nan(df, c), xxhash64(c)).alias(c) for c in columns),
    )

    def summarize_column(name: str) -> Column:
        sketch = hll_sketch_agg(name, DISTINCT_SKETCH_BITS)
        return struct(count(name).alias("n"), sketch.alias("sketch")).alias(name)

    profiles = records(
        {
            "column_name": name,
            "present": null_to_zero(F.sum(f"{name}.n")),
            "distinct_values": hll_sketch_estimate(hll_union_agg(f"{name}.sketch")),
        }
        for name in columns
    )
    partial_sketches = hashes.groupBy("bundle").agg(*map(summarize_column, columns))
    return partial_sketches.agg(profiles.alias("profiles")).select(inline("profiles"))


def _merge_group_id() -> Column:
    """Assign scan tasks to merge groups, so no single task has to merge every partial sketch."""
    return floor(spark_partition_id() / TASKS_PER_MERGE_GROUP).alias("bundle")


def _build_sketches(trips: DataFrame, key: str, size: int) -> DataFrame:
    """Build one sketch per non-null key and measure that has finite values."""
    values = drop_null_keys(trips, key).select(
        key,
        _merge_group_id(),
        *(finite_or_null(measure(name)).alias(name) for name in MEASURES),
    )
    per_measure = records(
        {"measure": name, "n": count(name), "sketch": kll_sketch_agg_double(name, size)}
        for name in MEASURES
    )
    partial_sketches = values.groupBy(key, "bundle").agg(per_measure.alias("measures"))
    return _merge_sketches(
        partial_sketches.select(key, inline("measures")).filter(col("n") > 0), key
    )


def _merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    return sketches.groupBy(key, "measure").agg(
        F.sum("n").alias("n"), kll_merge_agg_double("sketch").alias("sketch")
    )


def _estimate_quantiles(
    sketches: DataFrame, key: str, probabilities: Sequence[float]
) -> DataFrame:
    probability_array = lit([float(p) for p in probabilities])
    quantile_map = map_from_arrays(
        probability_array, kll_sketch_get_quantile_double("sketch", probability_array)
    )
    estimates = sketches.select(
        key, "measure", "n", explode(quantile_map).alias("p", "value")
    )
    return estimates.select(key, "measure", "p", "n", "value")
