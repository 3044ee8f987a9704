"""Helpers for running small NumPy functions in Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Routine = TypeVar("Routine", bound=Callable)


def shipped(routine: Routine) -> Routine:
    """Register the routine's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[routine.__module__])
    return routine


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with the default parallelism to use all cores.

    AQE sizes partitions by bytes, so it would coalesce small but compute-heavy input into one task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def apply_per_zone(
    series: DataFrame, routine: Callable[[np.ndarray], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``routine`` to each zone's time-ordered ``trips`` and add ``locationid`` to the result.

    Each group has one row per hour of the period, so busy zones cause no data skew.
    """

    def apply_to_zone(zone_pdf: pd.DataFrame) -> pd.DataFrame:
        result = routine(
            zone_pdf.sort_values("hour_start")["trips"].to_numpy(dtype=float)
        )
        return result.assign(locationid=zone_pdf["locationid"].iloc[0])

    partitioned = spread(
        series.select("locationid", "hour_start", "trips"), "locationid"
    )
    return partitioned.groupBy("locationid").applyInPandas(
        apply_to_zone, f"locationid bigint, {schema}"
    )
