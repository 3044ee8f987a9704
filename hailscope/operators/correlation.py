"""Pearson and Spearman correlations. Tied values are assigned their average rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, sqrt, try_divide

from hailscope.functions.measures import MEASURE_PAIRS, MEASURES, all_finite, measure
from hailscope.functions.numeric import correlation
from hailscope.operators.frames import records
from hailscope.operators.frequencies import count_measure_values, with_running_totals
from hailscope.operators.joins import join_lookup
from hailscope.runtime import materialize


def compute_measure_correlations(trips: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures.

    Only trips where all three measures are finite are included. Ranks are computed per distinct
    value and joined back in a second scan, which avoids sorting the trips.
    """
    finite_trips = trips.filter(all_finite())
    mid_rank = col("n_below") + (col("n") + 1) / 2
    totals = with_running_totals(count_measure_values(finite_trips), ["measure"], ["n"])
    ranks = materialize(totals.select("measure", "value", mid_rank.alias("rank")))

    ranked = finite_trips.select(*(measure(name).alias(name) for name in MEASURES))
    for name in MEASURES:
        measure_ranks = ranks.filter(col("measure") == name)
        lookup = measure_ranks.select(
            col("value").alias(name), col("rank").alias(f"{name}_rank")
        )
        ranked = join_lookup(ranked, lookup, [name])
    pair_stats = records(
        {
            "x_name": x,
            "y_name": y,
            "trips": count("*"),
            "pearson": correlation(col(x), col(y)),
            "spearman": correlation(col(f"{x}_rank"), col(f"{y}_rank")),
        }
        for x, y in MEASURE_PAIRS
    )
    return ranked.agg(pair_stats.alias("pairs")).select(inline("pairs"))


def compute_feature_correlations(
    feature_table: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute Spearman's ``rho`` between ``trips`` and each hourly feature, per zone.

    Hours where the feature is null are excluded from the ranking, and ``pairs`` counts the rest.
    """
    group_keys = ["locationid", "feature"]
    feature_values = records(
        {"feature": name, "x": col(name).cast("double")} for name in features
    )
    # Demand and most features have low cardinality, so rank each distinct pair only once.
    pair_counts = (
        feature_table.select(
            "locationid", col("trips").alias("y"), inline(feature_values)
        )
        .groupBy(*group_keys, "x", "y")
        .agg(count("x").alias("n"))
    )

    def centred_rank(name: str) -> Column:
        window = Window.partitionBy(*group_keys).orderBy(name)
        running_count = F.sum("n").over(window)
        tie_count = F.sum("n").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (running_count - tie_count / 2 - F.sum("n").over(full_window) / 2).alias(
            name
        )

    n, x, y = col("n"), col("x"), col("y")
    ranked = pair_counts.select(*group_keys, n, centred_rank("x"), centred_rank("y"))
    rho = try_divide(F.sum(n * x * y), sqrt(F.sum(n * x * x) * F.sum(n * y * y)))
    return ranked.groupBy(*group_keys).agg(F.sum(n).alias("pairs"), rho.alias("rho"))
