"""Queries on distance, duration and fare distributions before and after each cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.functions.measures import DURATION, FARE, MEASURES, MILES
from hailscope.operators import (
    density,
    histograms,
    profiling,
    quantiles,
    sampling,
    sketches,
)
from hailscope.operators.cleaning import clean
from hailscope.operators.enrich import with_calendar, with_duration
from hailscope.operators.frequencies import (
    frequency_table,
    group_sizes,
    count_measure_values,
    stage_value_counts,
)
from hailscope.plans.study import Study


def duration_frequency(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count raw trips by duration in whole minutes."""
    return frequency_table(
        with_duration(Study(spark, data_dir, **settings).trips), DURATION
    )


def distance_frequency(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count raw trips by exact distance."""
    return frequency_table(Study(spark, data_dir, **settings).trips, MILES)


def distance_quantiles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute exact upper quantiles of raw distances, to help set the distance limit."""
    return _compute_tail_quantiles(Study(spark, data_dir, **settings), MILES, "raw")


def duration_quantiles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute exact upper quantiles of duration before cleaning and after the first two rules."""
    return _compute_tail_quantiles(
        Study(spark, data_dir, **settings), DURATION, "raw", "c1", "c2"
    )


def fare_quantiles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute exact upper quantiles of fares just before the fare rule, to help set its limit."""
    return _compute_tail_quantiles(Study(spark, data_dir, **settings), FARE, "c2")


def distance_histogram(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Group distances into 50 equal-width bins after the distance rule."""
    return _compute_stage_histograms(
        Study(spark, data_dir, **settings), MILES, "c1"
    ).drop("stage")


def duration_histogram(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Group durations into 50 equal-width bins after the distance and duration rules."""
    return _compute_stage_histograms(
        Study(spark, data_dir, **settings), DURATION, "c2"
    ).drop("stage")


def fare_histogram(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build 50-bin fare histograms before and after the fare rule, each over its own range."""
    return _compute_stage_histograms(
        Study(spark, data_dir, **settings), FARE, "c2", "c3"
    )


def duration_frequency_histogram(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build a histogram of per-duration trip counts to show skew across durations."""
    return histograms.histogram(
        group_sizes(duration_frequency(spark, data_dir, **settings))
    )


def distance_frequency_histogram(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build a histogram of per-distance trip counts to show skew across distances."""
    return histograms.histogram(
        group_sizes(distance_frequency(spark, data_dir, **settings))
    )


def short_trip_share(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the share of raw trips under both 15 miles and 30 minutes."""
    return profiling.short_trip_share(Study(spark, data_dir, **settings).trips)


def trip_characteristics(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute mean, dispersion and exact quartiles of clean trip measures per zone and day type."""
    trips = with_calendar(Study(spark, data_dir, **settings).clean_trips, "weekend")
    group_cols = ["pulocationid", "weekend"]
    return quantiles.describe(
        count_measure_values(trips, group_cols), [*group_cols, "measure"]
    )


def pair_grid(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count clean trips per zone name in 2D bins, for a pair plot's scatter panels."""
    study = Study(spark, data_dir, **settings)
    return histograms.pair_grid(study.clean_trips, study.zones)


def zone_density(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate each measure's density curve per zone name, for a pair plot's diagonal panels."""
    study = Study(spark, data_dir, **settings)
    return density.estimate_zone_densities(study.clean_trips, study.zones)


def pair_plot_sample(
    spark: SparkSession, data_dir: str, *, size: int = sampling.SAMPLE_SIZE, **settings
) -> DataFrame:
    """Draw a small, reproducible random sample of each zone's clean trips for scatter plots."""
    study = Study(spark, data_dir, **settings)
    plot_cols = ("request_datetime", *MEASURES)
    trips = with_duration(clean(study.files.tagged(), study.limits))
    sampled = sampling.sample_per_zone(
        trips.select("pulocationid", "row_tag", *plot_cols), size
    )
    return sampled.select("pulocationid", "sample_no", "zone_trips", *plot_cols)


def approx_tail_quantiles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Approximate the upper quantiles of each measure per pickup zone, using bounded memory."""
    return sketches.approximate_zone_quantiles(Study(spark, data_dir, **settings).trips)


def daily_quantile_summaries(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Write ``daily_sketches`` of each measure, and derive monthly quantiles from them alone."""
    study = Study(spark, data_dir, **settings)
    stored_sketches = study.table("daily_sketches").replace(
        sketches.daily_sketches(study.trips)
    )
    return sketches.monthly_quantiles(stored_sketches)


def _compute_tail_quantiles(study: Study, measure: str, *stages: str) -> DataFrame:
    counts = stage_value_counts(study.trips, [measure], stages, study.limits)
    return quantiles.stage_quantiles(
        counts, [(measure, stage) for stage in stages]
    ).drop("measure")


def _compute_stage_histograms(study: Study, measure: str, *stages: str) -> DataFrame:
    counts = stage_value_counts(study.trips, [measure], stages, study.limits)
    return histograms.histogram(counts, ["stage"])
