"""A multiplicative seasonal ARIMA model for every zone.

Each model has a mean and up to three ARMA(1, 1) factors, at hourly, daily and weekly lags. It is
fitted by conditional least squares, and the number of factors is selected per zone by AIC.
There is no fixed differencing, which would double the noise in low-demand zones; stable
seasonality yields an autoregressive coefficient close to one instead.

The model assumes a single regime. If a daily total differs sharply from the zone's current level
(after an opening, closure, growth or duplicate records), a second model is fitted to the hours
after that day. It is used if it forecasts those hours clearly better, in which case
``fitted_hours`` reports the shorter training window.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, posexplode, when

from hailscope.functions import clock
from hailscope.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from hailscope.models.history import DAY_PRIOR_TRIPS, before
from hailscope.operators.tasks import apply_per_zone, shipped
from hailscope.period import Period

SEASONS = (1, HOURS_PER_DAY, HOURS_PER_WEEK)
MAX_STEPS = 60

# A daily total this many times above or below the current level may indicate a regime change.
REGIME_RATIO = 3.0

# The latest regime's model must reduce squared error below this fraction of the full model's.
REGIME_ERROR_SHARE = 0.8

_INITIAL_COEFFICIENTS = (0.8, 0.6)
_FIT_SCHEMA = """
    status string, orders string, mean double, ar array<double>, ma array<double>,
    residual_std double, fitted_hours int, forecasts array<double>
"""


def fit_zones(
    series: DataFrame, training_period: Period, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return one row per zone with its model and one-step ``forecasts`` after ``training_period``.

    ``status`` is ``fitted``, ``unconverged`` (the optimizer reached ``max_steps``), ``constant`` or
    ``failed``. Factor ``i`` has the AR polynomial ``1 - ar[i] * B**s`` and the MA polynomial
    ``1 - ma[i] * B**s``, where ``s`` is ``SEASONS[i]``.
    """
    fit_fn = partial(
        _fit_zone, training_hours=training_period.hours, max_steps=max_steps
    )
    return apply_per_zone(series, fit_fn, _FIT_SCHEMA)


def build_forecast_rows(series: DataFrame, fits: DataFrame, cutoff: date) -> DataFrame:
    """Join demand to forecasts from the cutoff onward. Unfitted zones use their training mean."""
    steps = fits.select("locationid", posexplode("forecasts").alias("step", "forecast"))
    forecasts = steps.withColumn(
        "hour_start", clock.add_hours(clock.timestamp_ntz_literal(cutoff), col("step"))
    )
    mean = avg(when(before(cutoff), col("trips"))).over(
        Window.partitionBy("locationid")
    )
    test_df = series.withColumn("training_mean", mean).where(~before(cutoff))
    forecast = greatest(coalesce("forecast", "training_mean"), lit(0.0)).alias(
        "forecast"
    )
    return test_df.join(forecasts, ["locationid", "hour_start"], "left").select(
        *series.columns, forecast
    )


class _Fit(NamedTuple):
    """A model fitted from hour ``start``, conditional on the first ``lead_in`` observations."""

    start: int
    lead_in: int
    mean: float
    factors: np.ndarray
    converged: bool = True

    def errors(self, counts: np.ndarray) -> np.ndarray:
        return _residuals(counts[self.start :] - self.mean, self.factors)

    def loss(self, y_train: np.ndarray) -> float:
        return np.mean(self.errors(y_train)[self.lead_in :] ** 2)

    def criterion(self, y_train: np.ndarray, hours: int) -> float:
        """Return the AIC over the last ``hours``, on the scale of a mean squared error."""
        return np.mean(self.errors(y_train)[-hours:] ** 2) * np.exp(
            2 * self.factors.size / hours
        )


@shipped
def _fit_zone(counts: np.ndarray, training_hours: int, max_steps: int) -> pd.DataFrame:
    y_train = counts[:training_hours]
    row = dict.fromkeys(("orders", "ar", "ma", "residual_std", "forecasts"))
    row |= {"mean": y_train.mean(), "fitted_hours": training_hours}
    if not np.ptp(y_train):
        return pd.DataFrame([row | {"status": "constant"}])
    try:
        fit = _select_training_window(y_train, max_steps)
    except np.linalg.LinAlgError:
        return pd.DataFrame([row | {"status": "failed"}])
    row |= {
        "status": "fitted" if fit.converged else "unconverged",
        "orders": "".join(f"(1,0,1)[{lag}]" for lag in SEASONS[: len(fit.factors)])
        or "(0,0,0)",
        "mean": fit.mean,
        "ar": fit.factors[:, 0],
        "ma": fit.factors[:, 1],
        "residual_std": np.sqrt(fit.loss(y_train)),
        "fitted_hours": training_hours - fit.start,
        "forecasts": (counts[fit.start :] - fit.errors(counts))[
            training_hours - fit.start :
        ],
    }
    return pd.DataFrame([row])


def _select_training_window(y_train: np.ndarray, max_steps: int) -> _Fit:
    full_fit = _select_orders(y_train, 0, max_steps)
    daily_totals = y_train.reshape(-1, HOURS_PER_DAY).sum(axis=1) + DAY_PRIOR_TRIPS
    is_outlier = np.abs(np.log(daily_totals / np.median(daily_totals[-3:]))) > np.log(
        REGIME_RATIO
    )
    if not is_outlier[:-2].any():
        return full_fit
    start = (np.flatnonzero(is_outlier[:-2])[-1] + 1) * HOURS_PER_DAY
    recent_fit = _select_orders(y_train, start, max_steps)
    hours = len(y_train) - start - recent_fit.lead_in
    use_recent = recent_fit.criterion(
        y_train, hours
    ) <= REGIME_ERROR_SHARE * full_fit.criterion(y_train, hours)
    return recent_fit if use_recent else full_fit


def _select_orders(y_train: np.ndarray, start: int, max_steps: int) -> _Fit:
    """Add factors one at a time, warm-starting from the previous fit, and select the best by AIC."""
    segment = y_train[start:]
    seasons = [lag for lag in SEASONS if 2 * lag <= len(segment)]
    fits = [_Fit(start, seasons[-1], segment.mean(), np.empty((0, 2)))]
    while len(fits) <= len(seasons) and fits[-1].loss(y_train):
        initial_fit = fits[-1]._replace(
            factors=np.vstack([fits[-1].factors, _INITIAL_COEFFICIENTS])
        )
        fits.append(_fit_least_squares(y_train, initial_fit, max_steps))
    return min(fits, key=lambda fit: fit.criterion(y_train, len(segment) - fit.lead_in))


def _fit_least_squares(y_train: np.ndarray, fit: _Fit, max_steps: int) -> _Fit:
    """Run Levenberg-Marquardt on ``arctanh`` of the coefficients, which keeps the model stable."""
    damping, loss = 0.01, fit.loss(y_train)
    for _ in range(max_steps):
        residuals = fit.errors(y_train)
        jacobian = np.array(
            [
                sign
                * (1 - coef**2)
                * _solve_recurrence(_lag(residuals, lag), coef, lag)
                for lag, factor in zip(SEASONS, fit.factors)
                for sign, coef in zip((-1, 1), factor)
            ]
        )[:, fit.lead_in :]
        hessian = jacobian @ jacobian.T + damping * loss * len(residuals) * np.eye(
            len(jacobian)
        )
        step = np.linalg.solve(hessian, -jacobian @ residuals[fit.lead_in :]).reshape(
            -1, 2
        )
        candidate = fit._replace(
            factors=np.tanh(np.clip(np.arctanh(fit.factors) + step, -5, 5))
        )
        improvement = loss - candidate.loss(y_train)
        if improvement > 0:
            fit, loss, damping = candidate, loss - improvement, damping / 4
        else:
            damping *= 8
        if abs(improvement) <= 1e-5 * loss:
            return fit._replace(converged=True)
    return fit._replace(converged=False)


def _residuals(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the one-step-ahead forecast errors."""
    for lag, (ar, ma) in zip(SEASONS, factors):
        values = _solve_recurrence(values - ar * _lag(values, lag), ma, lag)
    return values


def _solve_recurrence(values: np.ndarray, coef: float, lag: int) -> np.ndarray:
    """Solve ``y[t] = values[t] + coef * y[t - lag]``, doubling the lag to avoid a per-hour loop."""
    while lag < len(values):
        values = values + coef * _lag(values, lag)
        coef, lag = coef * coef, 2 * lag
    return values


def _lag(values: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros(lag), values])[: len(values)]
