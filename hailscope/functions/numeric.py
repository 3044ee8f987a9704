"""Numeric expressions that treat NaN as missing and return null for undefined results."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    covar_pop,
    greatest,
    isnan,
    least,
    lit,
    reflect,
    stddev_pop,
    try_divide,
    when,
)


def is_missing(value: Column) -> Column:
    """Return true if the value is null or NaN."""
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    """Return true if the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three values."""
    return greatest(least(a, b), least(greatest(a, b), c))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer. The result is exact for all 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def weighted_variance(value: Column, weight: Column, mean: Column) -> Column:
    """Aggregate values to their frequency-weighted sample variance around a precomputed mean.

    Returns exactly zero for constant values, even if the mean has rounding error, and null for
    fewer than two observations.
    """
    observed = when(weight > 0, value)
    sum_sq = F.sum(weight * (observed - mean) * (observed - mean))
    n = F.sum(weight)
    return when(
        n > 1, when(F.min(observed) < F.max(observed), sum_sq).otherwise(0) / (n - 1)
    )


def normal_upper_tail(z: Column) -> Column:
    """Return the standard normal survival function P(Z > z), accurate far into the tail.

    Spark SQL has no error function, so this calls the one in Commons Math, which ships with Spark.
    """
    erfc = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), z / math.sqrt(2)
    )
    return when(z.isNotNull(), erfc.cast("double") / 2)
