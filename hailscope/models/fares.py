"""Huber regression of fare on distance and duration, fitted for all boroughs at once.

Each pass over the trips is one aggregation that returns the per-borough statistics needed for a
damped Newton step. Trip rows are never shuffled, so the fit tolerates data skew across boroughs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    element_at,
    least,
    lit,
    signum,
    when,
)

from hailscope.functions.measures import (
    DURATION,
    FARE,
    MEASURES,
    MILES,
    all_finite,
    measure,
)
from hailscope.operators.joins import join_lookup
from hailscope.operators.places import zone_labels
from hailscope.runtime import literal_rows

HUBER_DELTA = 2.0
MAX_PASSES = 200

# A borough converges when a full Newton step's predicted relative loss reduction falls below this.
RELATIVE_TOLERANCE = 1e-6
ABSOLUTE_TOLERANCE = 1e-10

_MIN_DAMPING = 1e-9
_UPPER_TRIANGLE = np.triu_indices(3)
_COEFFICIENTS = "intercept double, per_mile double, per_minute double"


def fit_fare_model(
    trips: DataFrame, zones: DataFrame, delta: float = HUBER_DELTA
) -> DataFrame:
    """Return ``trips``, ``intercept``, ``per_mile``, ``per_minute`` and ``mean_loss`` per borough.

    The loss is linear for residuals beyond ``delta`` dollars, limiting the effect of outlier fares.
    """
    spark = trips.sparkSession
    train_df = join_lookup(
        trips.filter(all_finite()), zone_labels(zones, "borough"), ["pulocationid"]
    )
    train_df = train_df.select(
        "borough", *(measure(name).alias(name) for name in MEASURES)
    )

    # With an infinite delta, one Newton step from zero gives the least-squares fit.
    initial_df = train_df.withColumns(
        dict.fromkeys(("intercept", "per_mile", "per_minute"), lit(0.0))
    )
    states = {
        stats["borough"]: _OptimizerState(trial=_newton_step(stats, 0.0))
        for stats in _aggregate_loss_terms(initial_df, np.inf)
    }
    for _ in range(MAX_PASSES):
        trials = [
            (borough, *state.trial)
            for borough, state in states.items()
            if not state.done
        ]
        if not trials:
            rows = [
                (borough, state.sums["trips"], *state.best, state.sums["loss"])
                for borough, state in states.items()
            ]
            schema = f"borough string, trips bigint, {_COEFFICIENTS}, mean_loss double"
            return literal_rows(spark, rows, schema)
        for stats in _aggregate_loss_terms(_with_coefficients(train_df, trials), delta):
            states[stats["borough"]].advance(stats)
    raise RuntimeError(f"The fare fit did not converge in {MAX_PASSES} passes")


@dataclass
class _OptimizerState:
    """One borough's best coefficients, their loss statistics, and the next trial coefficients."""

    trial: np.ndarray
    best: np.ndarray = field(default_factory=lambda: np.zeros(3))
    sums: Row | None = None
    damping: float = 0.1
    done: bool = False

    def advance(self, stats: Row) -> None:
        """Accept or reject ``trial`` based on its loss statistics, then compute the next trial."""
        if self.sums is None or stats["loss"] < self.sums["loss"]:
            self.best, self.sums = self.trial, stats
            self.damping = max(self.damping / 10, _MIN_DAMPING)
            predicted_decrease = _newton_step(stats, _MIN_DAMPING) @ stats["pull"]
            self.done = (
                predicted_decrease
                <= RELATIVE_TOLERANCE * stats["loss"] + ABSOLUTE_TOLERANCE
            )
        else:
            # A fully damped step lowers the loss unless the loss is already at its minimum.
            self.done = self.damping == 1
            self.damping = min(self.damping * 30, 1)
        self.trial = self.best + _newton_step(self.sums, self.damping)


def _with_coefficients(df: DataFrame, trials: list[tuple]) -> DataFrame:
    """Filter to the boroughs in ``trials`` and add their coefficients as query plan literals."""
    boroughs, *coef_arrays = (lit(list(column)) for column in zip(*trials, strict=True))
    indexed_df = df.withColumn(
        "trial", array_position(boroughs, col("borough")).cast("int")
    )
    values = (element_at(coef_array, col("trial")) for coef_array in coef_arrays)
    names = ("intercept", "per_mile", "per_minute")
    return indexed_df.filter(col("trial") > 0).withColumns(
        dict(zip(names, values, strict=True))
    )


def _aggregate_loss_terms(df: DataFrame, delta: float) -> list[Row]:
    """Collect the mean Huber loss, negative gradient (``pull``) and Hessian terms per borough.

    ``near`` is the exact Hessian, from residuals within ``delta``. ``far`` is what iteratively
    reweighted least squares would add for the other residuals, and serves as the damping term.
    """
    terms = [lit(1.0), col(MILES), col(DURATION)]
    fitted = (
        col("intercept") + col("per_mile") * terms[1] + col("per_minute") * terms[2]
    )
    error, abs_error = col("error"), F.abs("error")
    clipped = least(abs_error, lit(delta))
    weights = {
        "near": (abs_error <= delta).cast("double"),
        "far": when(abs_error > delta, delta / abs_error).otherwise(0.0),
    }
    products = [terms[i] * terms[j] for i, j in zip(*_UPPER_TRIANGLE, strict=True)]
    borough_stats = (
        df.withColumn("error", col(FARE) - fitted)
        .groupBy("borough")
        .agg(
            count("*").alias("trips"),
            avg(clipped * (abs_error - clipped / 2)).alias("loss"),
            array(*(avg(signum(error) * clipped * term) for term in terms)).alias(
                "pull"
            ),
            *(
                array(*(avg(weight * product) for product in products)).alias(name)
                for name, weight in weights.items()
            ),
        )
    )
    return borough_stats.collect()


def _newton_step(stats: Row, damping: float) -> np.ndarray:
    """Compute the damped Newton step, using the minimum-norm solution if it is not unique."""
    upper = np.zeros((3, 3))
    upper[_UPPER_TRIANGLE] = np.add(stats["near"], damping * np.array(stats["far"]))
    hessian = upper + np.triu(upper, 1).T
    scales = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
    inverse = np.linalg.pinv(
        hessian / np.outer(scales, scales), rcond=1e-13, hermitian=True
    )
    return inverse @ (stats["pull"] / scales) / scales
