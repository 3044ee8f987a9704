"""Equal-width histograms in one and two dimensions.

Bins span the minimum to the maximum, both moved out by a half if they are equal. A bin includes
its lower edge, and the last one also the maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from hailscope.functions.measures import MEASURE_PAIRS, MEASURES, all_finite, measure
from hailscope.functions.numeric import is_finite, null_to_zero
from hailscope.operators.frames import records
from hailscope.operators.joins import with_totals
from hailscope.operators.places import zone_labels
from hailscope.runtime import materialize

BINS = 50


def histogram(counts: DataFrame, by: Sequence[str] = (), bins: int = BINS) -> DataFrame:
    """Bin the finite values of each group over its own range, as rows ``(bin, lo, hi, n)``.

    Empty bins are kept, and a group without values has no rows.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    number = col("bin")
    finite = materialize(counts.filter(is_finite(value)))
    ranges = finite.groupBy(*by).agg(*_range(F.min(value), F.max(value)))
    filled = (
        with_totals(finite, ranges, by)
        .groupBy(*by, low, high, bin_number(value, low, high, bins).alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*by, low, high)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled"))
    )
    every_bin = filled.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return every_bin.select(
        *by,
        number,
        _bin_edge(number, low, high, bins).alias("lo"),
        when(number < bins - 1, _bin_edge(number + 1, low, high, bins))
        .otherwise(high)
        .alias("hi"),
        null_to_zero(try_element_at("filled", number)).alias("n"),
    )


def pair_grid(
    trips: DataFrame,
    zones: DataFrame,
    bins: int = BINS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Trips per zone name, pair of measures and non-empty cell ``(x_bin, y_bin)``.

    Trips need a named zone and finite measures. All zones share each measure's range, so their
    panels can be laid over one another. Finding the ranges takes a pass of its own, unless the
    value ``counts`` of those trips per pickup key are at hand.
    """
    names = zone_labels(zones, "zone_name")
    values = trips.filter(all_finite()).select(
        "pulocationid", *(measure(name).alias(name) for name in MEASURES)
    )
    counted = (
        when(col("measure") == name, col("value")).alias(name) for name in MEASURES
    )
    seen = values if counts is None else counts.select("pulocationid", *counted)
    ranges = _collect_measure_ranges(seen, names)
    numbers = (
        bin_number(col(name), *ranges[name], bins).alias(name) for name in MEASURES
    )
    cubes = values.groupBy("pulocationid", *numbers).agg(count("*").alias("n"))
    cells = records(
        {"x_name": x, "y_name": y, "x_bin": col(x), "y_bin": col(y)}
        for x, y in MEASURE_PAIRS
    )
    return (
        cubes.join(names, "pulocationid")
        .select("zone_name", inline(cells), "n")
        .groupBy("zone_name", "x_name", "y_name", "x_bin", "y_bin")
        .agg(F.sum("n").alias("n"))
    )


def bin_number(value: Column, low: Column, high: Column, bins: int) -> Column:
    """The bin of a value between ``low`` and ``high``.

    Scaling can round a value that lies on an edge into the neighbouring bin, so the estimate is
    checked against the edges themselves.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    last = lit(bins - 1)
    estimate = least(floor(try_divide(value - low, high - low) * bins), last)
    return (
        when(value < _bin_edge(estimate, low, high, bins), estimate - 1)
        .when(
            value >= _bin_edge(estimate + 1, low, high, bins), least(estimate + 1, last)
        )
        .otherwise(estimate)
        .cast("int")
    )


def _collect_measure_ranges(
    values: DataFrame, names: DataFrame
) -> dict[str, list[Column]]:
    """Each measure's range over the named zones. Known up front, it is compiled into the scan."""
    per_zone = values.groupBy("pulocationid").agg(
        *(
            struct(F.min(m).alias("min"), F.max(m).alias("max")).alias(m)
            for m in MEASURES
        )
    )
    ranges = (
        struct(*_range(F.min(f"{m}.min"), F.max(f"{m}.max"))).alias(m) for m in MEASURES
    )
    found = per_zone.join(names, "pulocationid").agg(*ranges).first()
    return {name: [lit(end).cast("double") for end in found[name]] for name in MEASURES}


def _range(minimum: Column, maximum: Column) -> list[Column]:
    margin = when(minimum == maximum, 0.5).otherwise(0.0)
    return [(minimum - margin).alias("low"), (maximum + margin).alias("high")]


def _bin_edge(number: Column, low: Column, high: Column, bins: int) -> Column:
    return low + number * ((high - low) / bins)
