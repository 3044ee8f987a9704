"""Autocorrelation and stationarity tests for hourly demand per zone."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, sqrt

from hailscope.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.tasks import apply_per_zone, shipped

Z_95 = 1.96

# The Dickey-Fuller test's large-sample critical values at the 5% level.
ADF_CRITICAL_VALUES = {"constant": -2.86, "trend": -3.41}

_CORRELOGRAM = "hours int, lag_hours int, value double"
_UNIT_ROOT_TEST = "model string, adf_statistic double"


def autocorrelation(series: DataFrame, max_lag: int = HOURS_PER_WEEK) -> DataFrame:
    """Compute the ``acf`` and Bartlett's 95% ``band`` per zone and lag, omitting constant zones."""
    correlogram = apply_per_zone(
        series, partial(_correlogram, max_lag=max_lag), _CORRELOGRAM
    )
    acf = col("value")
    preceding_lags = (
        Window.partitionBy("locationid")
        .orderBy("lag_hours")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band = Z_95 * sqrt(
        (1 + 2 * null_to_zero(F.sum(acf * acf).over(preceding_lags))) / col("hours")
    )
    acf_with_band = correlogram.select(
        "locationid", "lag_hours", acf.alias("acf"), band.alias("band")
    )
    return acf_with_band.withColumn("significant", F.abs("acf") > col("band"))


def partial_autocorrelation(
    series: DataFrame, max_lag: int = HOURS_PER_WEEK
) -> DataFrame:
    """Compute the Yule-Walker ``pacf`` per zone and lag, omitting constant zones."""
    correlogram = apply_per_zone(
        series, partial(_partial_correlogram, max_lag=max_lag), _CORRELOGRAM
    )
    is_significant = F.abs("value") > Z_95 / sqrt("hours")
    return correlogram.select(
        "locationid",
        "lag_hours",
        col("value").alias("pacf"),
        is_significant.alias("significant"),
    )


def run_adf_test(series: DataFrame, lags: int = HOURS_PER_DAY) -> DataFrame:
    """Run the augmented Dickey-Fuller test per zone with the ``constant`` and ``trend`` models.

    The results are null where the regression has no unique solution or fits perfectly.
    """
    results = apply_per_zone(
        series, partial(_dickey_fuller, lags=lags), _UNIT_ROOT_TEST
    )
    critical_values = create_map(
        *(lit(item) for pair in ADF_CRITICAL_VALUES.items() for item in pair)
    )
    return results.withColumn(
        "stationary", col("adf_statistic") < critical_values[col("model")]
    )


@shipped
def _correlogram(counts: np.ndarray, max_lag: int) -> pd.DataFrame:
    """Return the autocorrelation at each lag from 1, or no rows if the counts are constant."""
    centred = counts - counts.mean()
    lags = np.arange(1, min(max_lag + 1, len(counts)) if np.ptp(counts) else 1)
    products = np.array([centred[:-lag] @ centred[lag:] for lag in lags])
    return pd.DataFrame(
        {
            "hours": len(counts),
            "lag_hours": lags,
            "value": products / (centred @ centred),
        }
    )


@shipped
def _partial_correlogram(counts: np.ndarray, max_lag: int) -> pd.DataFrame:
    """Compute the PACF with the Durbin-Levinson recursion, solving each AR order in turn."""
    correlogram = _correlogram(counts, max_lag)
    acf = correlogram["value"].to_numpy()
    pacf = np.empty_like(acf)
    coefficients = np.empty(0)
    error_variance = 1.0
    for order, rho in enumerate(acf):
        pacf[order] = reflection = (
            rho - coefficients @ acf[:order][::-1]
        ) / error_variance
        coefficients = np.append(
            coefficients - reflection * coefficients[::-1], reflection
        )
        error_variance *= 1 - reflection * reflection
    return correlogram.assign(value=pacf)


@shipped
def _dickey_fuller(counts: np.ndarray, lags: int) -> pd.DataFrame:
    """Compute each model's ADF statistic, the t-value of the previous hour's demand."""
    diffs = sliding_window_view(np.diff(counts), lags + 1)
    num_rows = len(diffs)
    model_terms = {
        "constant": [np.ones(num_rows)],
        "trend": [np.ones(num_rows), np.arange(num_rows)],
    }
    statistics = [
        _last_t_value(
            np.column_stack([*terms, diffs[:, :-1], counts[lags:-1]]), diffs[:, -1]
        )
        for terms in model_terms.values()
    ]
    return pd.DataFrame({"model": list(model_terms), "adf_statistic": statistics})


def _last_t_value(regressors: np.ndarray, target: np.ndarray) -> float | None:
    """Return the least-squares t-value of the last regressor, for integer-valued data.

    Zones with very few trips give near-singular systems that look singular in floating point, so
    the other regressors are eliminated in exact integer arithmetic using the Bareiss algorithm.
    """
    num_rows, num_regressors = regressors.shape
    augmented = np.column_stack([regressors, target]).astype(np.int64)
    if int(np.abs(augmented).max()) ** 2 * num_rows > np.iinfo(np.int64).max:
        augmented = augmented.astype(object)
    gram = (augmented.T @ augmented).astype(object)
    divisor = 1
    while len(gram) > 2:
        pivot, pivot_row = gram[0, 0], gram[0, 1:]
        if pivot == 0:
            return None
        gram = (gram[1:, 1:] * pivot - np.outer(pivot_row, pivot_row)) // divisor
        divisor = pivot
    (xx, xy), (_, yy) = gram
    scaled_rss = xx * yy - xy * xy
    if scaled_rss == 0:
        return None
    return (1 if xy > 0 else -1) * (
        xy * xy * (num_rows - num_regressors) / scaled_rss
    ) ** 0.5
