"""Shapiro-Wilk test using the approximation of Royston (1992), Statistics and Computing 2."""

from __future__ import annotations

import math
from statistics import NormalDist

from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, log, row_number, var_pop, when

from hailscope.functions.numeric import normal_upper_tail

MIN_DAYS, MAX_DAYS = 12, 5000

# Royston's polynomial coefficients, lowest power first: the corrections to the two outermost
# weights, in 1 / sqrt(n), and the mean and log standard deviation of ln(1 - W), in ln(n).
_LAST_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_LAST_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LOG_DEVIATION = (-0.4803, -0.082676, 0.0030302)

# Derived constants are rounded to their quoted precision.
_DECIMALS = 8


def shapiro_wilk(daily: DataFrame, days: int, alpha: float = 0.05) -> DataFrame:
    """Test each zone's ``days`` daily counts for normality; results are null for constant zones."""
    if not MIN_DAYS <= days <= MAX_DAYS:
        raise ValueError(
            f"The test needs between {MIN_DAYS} and {MAX_DAYS} days, not {days}"
        )
    rank = row_number().over(Window.partitionBy("locationid").orderBy("trips"))
    weighted = daily.withColumn("weight", element_at(lit(royston_weights(days)), rank))
    weighted_sum = F.sum(col("weight") * col("trips"))
    w = when(
        F.min("trips") < F.max("trips"),
        weighted_sum * weighted_sum / (var_pop("trips") * days),
    )
    statistics = weighted.groupBy("locationid").agg(w.alias("w_statistic"))

    mean = _round_constant(polyval(math.log(days), _MEAN))
    stddev = _round_constant(math.exp(polyval(math.log(days), _LOG_DEVIATION)))
    one_minus_w = 1 - col("w_statistic")
    p_value = when(one_minus_w <= 0, 1.0).otherwise(
        normal_upper_tail((log(one_minus_w) - mean) / stddev)
    )
    results = statistics.withColumn("p_value", p_value)
    return results.withColumn("normal_rejected", col("p_value") < alpha)


def royston_weights(n: int) -> list[float]:
    """Return the weights for ``n`` sorted observations, normalized so their squares sum to one."""
    scores = [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    norm = math.hypot(*scores)
    last = scores[-1] / norm + polyval(n**-0.5, _LAST_WEIGHT)
    second_last = scores[-2] / norm + polyval(n**-0.5, _SECOND_LAST_WEIGHT)
    inner = scores[2:-2]
    scale = _round_constant(
        math.hypot(*inner) / math.sqrt(1 - 2 * last**2 - 2 * second_last**2)
    )
    last = _round_constant(last)
    second_last = _round_constant(second_last)
    return [-last, -second_last, *(score / scale for score in inner), second_last, last]


def _round_constant(constant: float) -> float:
    return round(float(constant), _DECIMALS)
