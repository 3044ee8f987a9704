"""Exact quantiles and summary statistics from value counts.

The quantile ``p`` of ``n`` finite values lies at the zero-based sorted position ``(n - 1) * p`` and
is interpolated linearly between the two adjacent values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, sqrt, when

from hailscope.functions.numeric import (
    floor_div,
    is_finite,
    null_to_zero,
    weighted_variance,
)
from hailscope.operators.frames import records, union_all
from hailscope.operators.frequencies import with_running_totals
from hailscope.runtime import literal_rows

TAIL_PROBABILITIES = (0.95, 0.99, 0.999)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Probabilities are converted to fractions with at most this denominator.
_MAX_DENOMINATOR = 10**6


def quantiles(
    counts: DataFrame,
    probabilities: Sequence[float] = TAIL_PROBABILITIES,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    gathered: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quantiles as one ``(p, n, value, floor_value)`` row per group and probability.

    ``floor_value`` is the highest observed value that does not exceed the quantile. Comparing
    observations with it is exact, whereas the interpolated ``value`` is rounded. Keys listed in
    ``groups`` are reported even without finite values, with ``n`` 0 and null quantiles.
    ``gathered`` holds the counts of additional groups, each small enough to be ranked in one task.
    """
    group_size = null_to_zero(F.max("n_total"))
    results = records(
        {"p": float(p), "n": group_size, **_quantile_aggregates(p)}
        for p in probabilities
    )
    is_finite_value = is_finite(col("value"))
    ranked = with_running_totals(counts.filter(is_finite_value), by, ["n"])
    if gathered is not None:
        locally_ranked = with_running_totals(
            gathered.filter(is_finite_value), by, ["n"], small_groups=True
        )
        # Rebalance the few remaining rows so later steps use few tasks that hold no sort buffers.
        quantile_rows = locally_ranked.filter(_in_quantile_range(probabilities)).hint(
            "rebalance", *by
        )
        ranked = union_all([ranked, quantile_rows])
    if groups is not None:
        ranked = union_all([ranked, groups])
    return (
        ranked.groupBy(*by).agg(results.alias("results")).select(*by, inline("results"))
    )


def stage_quantiles(
    stage_counts: DataFrame,
    measure_stages: Sequence[tuple[str, str]],
    probabilities: Sequence[float] = TAIL_PROBABILITIES,
) -> DataFrame:
    """Compute quantiles of ``stage_value_counts``, including every pair in ``measure_stages``."""
    groups = literal_rows(
        stage_counts.sparkSession, measure_stages, "measure string, stage string"
    )
    return quantiles(stage_counts, probabilities, groups.columns, groups).drop(
        "floor_value"
    )


def describe(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles by group."""
    value, n = col("value"), col("n")
    finite_counts = counts.filter(is_finite(value)).withColumn("sum", value * n)
    ranked = with_running_totals(finite_counts, by, ["n", "sum"])
    mean = col("sum_total") / col("n_total")
    return ranked.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.max(mean).alias("mean_value"),
        sqrt(weighted_variance(value, n, mean)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            _quantile_aggregates(p)["value"].alias(name)
            for name, p in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )


def _quantile_aggregates(p: float) -> dict[str, Column]:
    """Build a quantile's ``value`` and ``floor_value`` aggregates over rows with running totals."""
    position, fraction = _quantile_position(p)
    lower, upper = (
        F.max(when(col("n_below") <= index, col("value")))
        for index in (position, position + 1)
    )
    return {"value": lower + F.max(fraction) * (upper - lower), "floor_value": lower}


def _in_quantile_range(probabilities: Sequence[float]) -> Column:
    """Match the rows from just below a group's lowest quantile to just above its highest."""
    first, last = (
        _quantile_position(p)[0] for p in (min(probabilities), max(probabilities))
    )
    return (col("n_below") + col("n") > first) & (col("n_below") <= last + 1)


def _quantile_position(p: float) -> tuple[Column, Column]:
    """Return the integer and fractional parts of a quantile's position among ``n_total`` values.

    Integer arithmetic prevents rounding errors from selecting the wrong value.
    """
    if not 0 <= p <= 1:
        raise ValueError(f"A probability lies between 0 and 1, not {p}")
    numerator, denominator = (
        Fraction(p).limit_denominator(_MAX_DENOMINATOR).as_integer_ratio()
    )
    scaled = (col("n_total") - 1) * numerator
    return floor_div(scaled, denominator), scaled % denominator / denominator
