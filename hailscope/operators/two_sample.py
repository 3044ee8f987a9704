"""Two-sample statistical tests: Mann-Whitney, Welch and Kolmogorov-Smirnov.

All tests operate on value counts with one count column per sample, so pairs of observations are
counted without a cross join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    percentile,
    row_number,
    signum,
    sqrt,
    try_divide,
    when,
)

from hailscope.functions import clock
from hailscope.functions.measures import MEASURES
from hailscope.functions.numeric import (
    is_finite,
    normal_upper_tail,
    null_to_zero,
    weighted_variance,
)
from hailscope.operators.cleaning import Limits, clean
from hailscope.operators.frequencies import count_measure_values, with_running_totals
from hailscope.operators.joins import join_lookup
from hailscope.operators.places import trips_per_period
from hailscope.period import Period
from hailscope.runtime import literal_rows, materialize


def compare_weekend_weekday(daily: DataFrame) -> DataFrame:
    """Run a two-sided Mann-Whitney test of weekend versus weekday daily demand per zone.

    ``z_score`` is corrected for ties and continuity, and is null if all counts are equal.
    """
    is_weekend = clock.is_weekend(col("request_date"))
    counts = daily.groupBy("locationid", col("trips").alias("value")).agg(
        count_if(is_weekend).alias("weekend"), count_if(~is_weekend).alias("weekday")
    )
    running_total = F.sum("weekday").over(
        Window.partitionBy("locationid").orderBy("value")
    )
    ranked = counts.withColumn("weekday_below", running_total - col("weekday"))
    u, u_centered, u_stddev = _mann_whitney("weekend", "weekday")
    results = ranked.groupBy("locationid").agg(
        percentile("value", 0.5, col("weekend")).alias("weekend_median"),
        percentile("value", 0.5, col("weekday")).alias("weekday_median"),
        u.alias("u_statistic"),
        try_divide(u_centered - signum(u_centered) / 2, u_stddev).alias("z_score"),
    )
    return results.withColumn("p_value", 2 * normal_upper_tail(F.abs("z_score")))


def compare_busy_quiet_zones(
    trips: DataFrame,
    zones: DataFrame,
    ranking_period: Period,
    test_period: Period,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compare demand and each trip measure between the top and bottom demand quartiles of zones.

    Zones are ranked on one period and tested on another to avoid selection bias. The unit of
    observation is a zone for the ``trips`` measure, and a clean trip for the others.
    """
    demand = trips_per_period(
        trips, zones, {"ranking": ranking_period, "test": test_period}
    )
    rank = row_number().over(Window.orderBy(desc("ranking_trips"), "locationid"))
    zone_count = count("*").over(Window.partitionBy())
    quartile_size = floor(zone_count / 4)
    tiers = demand.select(
        col("locationid").alias("pulocationid"),
        "test_trips",
        (rank <= quartile_size).alias("busy"),
        (rank > zone_count - quartile_size).alias("quiet"),
    )
    tiers = materialize(tiers.filter(col("busy") | col("quiet")))

    samples = {name: col(name) for name in ("busy", "quiet")}
    zone_value_counts = tiers.groupBy(
        lit("trips").alias("measure"), col("test_trips").cast("double").alias("value")
    ).agg(*(count_if(name).alias(name) for name in samples))
    test_trips = clean(trips, limits).filter(test_period.contains("request_datetime"))
    trip_value_counts = count_measure_values(
        join_lookup(test_trips, tiers, ["pulocationid"]), samples=samples
    )
    measure_rows = [(name,) for name in ("trips", *MEASURES)]
    measures = literal_rows(trips.sparkSession, measure_rows, "measure string")
    return compare_samples(
        trip_value_counts.unionByName(zone_value_counts), measures, *samples
    )


def compare_samples(
    counts: DataFrame, groups: DataFrame, first: str, second: str
) -> DataFrame:
    """Compute sample sizes, means, Welch's t and Mann-Whitney U for each row of ``groups``.

    ``counts`` holds the grouping columns, ``value``, and one count column named after each sample.
    ``z_score`` is corrected for ties but not for continuity. Undefined statistics are null.
    """
    value, group_cols = col("value"), groups.columns
    sums = {f"{name}_sum": value * col(name) for name in (first, second)}
    finite_counts = counts.filter(is_finite(value)).withColumns(sums)
    ranked = with_running_totals(finite_counts, group_cols, [first, second, *sums])

    def mean(name: str) -> Column:
        return try_divide(f"{name}_sum_total", f"{name}_total")

    def variance_of_mean(name: str) -> Column:
        return try_divide(weighted_variance(value, col(name), mean(name)), F.sum(name))

    mean_diff = F.max(mean(first)) - F.max(mean(second))
    standard_error = sqrt(variance_of_mean(first) + variance_of_mean(second))
    u, u_centered, u_stddev = _mann_whitney(first, second)
    return (
        ranked.unionByName(groups, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(null_to_zero(F.sum(name)).alias(f"{name}_n") for name in (first, second)),
            *(F.max(mean(name)).alias(f"{name}_mean") for name in (first, second)),
            try_divide(mean_diff, standard_error).alias("welch_t"),
            u.alias("u_statistic"),
            try_divide(u_centered, u_stddev).alias("z_score"),
        )
    )


def compute_distribution_shift(
    trips: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between two periods per pickup zone and measure.

    Only zones with trips in both periods are returned. ``<name>_trips`` is each period's count.
    """
    first, second = periods
    samples = {
        name: period.contains("request_datetime") for name, period in periods.items()
    }
    period_trips = trips.filter(samples[first] | samples[second])
    group_cols = ["pulocationid", "measure"]
    ranked = with_running_totals(
        count_measure_values(period_trips, group_cols[:1], samples=samples),
        group_cols,
        list(samples),
    )

    def empirical_cdf(name: str) -> Column:
        return try_divide(col(f"{name}_below") + col(name), f"{name}_total")

    distances = ranked.groupBy(*group_cols).agg(
        *(F.sum(name).alias(f"{name}_trips") for name in periods),
        F.max(F.abs(empirical_cdf(first) - empirical_cdf(second))).alias(
            "ks_statistic"
        ),
    )
    return distances.filter(col("ks_statistic").isNotNull())


def _mann_whitney(first: str, second: str) -> tuple[Column, Column, Column]:
    """Return aggregates for the first sample's U, U - E[U] and tie-corrected standard deviation.

    Counts are cast to double because their products overflow 64 bits at a few million observations.
    """
    first_count = col(first).cast("double")
    second_count = col(second).cast("double")
    tie_count = first_count + second_count
    n_pairs = F.sum(first_count) * F.sum(second_count)
    n = F.sum(tie_count)
    u = null_to_zero(F.sum(first_count * (col(f"{second}_below") + second_count / 2)))
    variance = (
        n_pairs
        / 12
        * (n + 1 - try_divide(F.sum(tie_count**3 - tie_count), n * (n - 1)))
    )
    return u, u - n_pairs / 2, when(count_if(tie_count > 0) > 1, sqrt(variance))
