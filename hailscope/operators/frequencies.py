"""Value counts and distributed running totals.

Exact quantiles, ranks and distribution tests all need the number of values below each value.
Aggregating to value counts first removes skew from frequent values, and ``with_running_totals``
then distributes the remaining work instead of sorting a whole group in one window partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    spark_partition_id,
)

from hailscope.functions.measures import MEASURES, measure
from hailscope.functions.numeric import is_missing, null_to_zero
from hailscope.operators.cleaning import STAGES, Limits, clean
from hailscope.operators.frames import drop_null_keys
from hailscope.runtime import materialize


def count_measure_values(
    trips: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
    samples: Mapping[str, Column] | None = None,
    null_keys: bool = False,
) -> DataFrame:
    """Count trips per ``by`` keys, ``measure`` and ``value``, for all measures in one pass.

    Null and NaN values are dropped, as are null keys unless ``null_keys`` is set. The count column
    is ``n``; with ``samples``, there is instead one count column per named filter condition.
    """
    samples = samples or {"n": lit(True)}
    # Group by each measure's index, which hashes faster than its name.
    exploded = (trips if null_keys else drop_null_keys(trips, *by)).select(
        *by,
        *(condition.alias(name) for name, condition in samples.items()),
        posexplode(array(*map(measure, measures))).alias("measure", "value"),
    )
    counts = (
        exploded.filter(~is_missing(col("value")))
        .groupBy(*by, "measure", "value")
        .agg(*(count_if(name).alias(name) for name in samples))
    )
    return counts.withColumn("measure", get(lit(list(measures)), "measure"))


def stage_value_counts(
    trips: DataFrame,
    measures: Sequence[str] = MEASURES,
    stages: Sequence[str] = STAGES,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compute value counts ``(measure, value, stage, n)`` for the cleaning stages in one pass."""
    earliest_stage_trips = clean(trips, limits, min(stages, key=STAGES.index))
    conditions = limits.stages()
    counts = count_measure_values(
        earliest_stage_trips,
        (),
        measures,
        {stage: conditions[stage] for stage in stages},
    )
    return unpivot_stage_counts(counts, stages)


def unpivot_stage_counts(
    counts: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Unpivot per-stage count columns to ``(measure, value, stage, n)`` rows, dropping zeros."""
    return counts.unpivot(["measure", "value"], list(stages), "stage", "n").filter(
        col("n") > 0
    )


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Count ``trips`` per distinct value of a numeric column, excluding null and NaN."""
    non_missing = df.filter(~is_missing(col(column)))
    return non_missing.groupBy(column).agg(count("*").alias("trips"))


def group_sizes(frequencies: DataFrame) -> DataFrame:
    """Return the distribution of group sizes in a frequency table as ``(value, n)`` rows."""
    group_size = col("trips").cast("double").alias("value")
    return frequencies.groupBy(group_size).agg(count("*").alias("n"))


def with_running_totals(
    counts: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Add ``<column>_below``, the sum over a group's lower values, and ``<column>_total``.

    ``counts`` must have one row per non-null ``by`` keys and ``value``. It is range-partitioned
    into roughly equal partitions regardless of skew. A row's running total is the group's offset
    from earlier partitions plus a window sum within its own partition. The partitioned data is
    checkpointed, because Spark would resample the range boundaries on each recomputation.

    Set ``small_groups`` only if every group fits in one task. This skips range partitioning, and
    counts that are already partitioned by a subset of the ``by`` keys are not shuffled at all.
    """
    if small_groups:
        return counts.withColumns(_totals(by, "value", columns))

    partitioned = counts.repartitionByRange(*by, "value")
    checkpointed = materialize(partitioned.withColumn("_range", spark_partition_id()))

    range_keys = [*by, "_range"]
    range_totals = checkpointed.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = range_totals.withColumns(_totals(by, "_range", columns)).drop(*columns)

    preceding_window = (
        Window.partitionBy(*range_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"{name}_below": col(f"{name}_below")
        + null_to_zero(F.sum(name).over(preceding_window))
        for name in columns
    }
    return (
        checkpointed.join(offsets, range_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def _totals(
    by: Sequence[str], order_col: str, columns: Sequence[str]
) -> dict[str, Column]:
    """Build window expressions for each column's exclusive running total and group total."""
    window = Window.partitionBy(*by).orderBy(order_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = {
        f"{name}_below": null_to_zero(F.sum(name).over(preceding_window))
        for name in columns
    }
    return running_totals | {
        f"{name}_total": F.sum(name).over(full_window) for name in columns
    }
