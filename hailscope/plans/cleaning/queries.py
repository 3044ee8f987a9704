"""Queries that filter out implausible trips and measure the impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.functions.measures import MEASURES
from hailscope.jobs import trips as trip_jobs
from hailscope.operators import cleaning, outliers
from hailscope.operators.enrich import enrich
from hailscope.plans.study import Study


def filter_distance(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return trips that pass the distance rule, regardless of duration and fare."""
    return _filter_by_rule(Study(spark, data_dir, **settings), "distance")


def filter_duration(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return trips that pass the duration rule, regardless of distance and fare."""
    return _filter_by_rule(Study(spark, data_dir, **settings), "duration")


def filter_fare(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return trips that pass the fare rule, regardless of distance and duration."""
    return _filter_by_rule(Study(spark, data_dir, **settings), "fare")


def clean_trips(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write the clean trips, the rejected trips and the row count after each rule.

    The tables keep all columns; the result has only the clean trips' time, location and measures.
    """
    study = Study(spark, data_dir, **settings)
    stored_trips = trip_jobs.clean(
        study.trips, study.zones, study.output, study.limits
    )["trips"]
    valid_trips = stored_trips.filter(stored_trips["outcome"] == cleaning.KEPT)
    return valid_trips.select(
        "request_datetime", "pulocationid", "day_of_week", *MEASURES, "zone_name"
    )


def trip_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the day name, measures and zone name of every clean trip, without writing output."""
    study = Study(spark, data_dir, **settings)
    return enrich(study.clean_trips, study.zones).select(
        "day_of_week", *MEASURES, "zone_name"
    )


def cleaning_rule_overlap(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count overlapping rule failures, distinguishing limit violations from missing values."""
    study = Study(spark, data_dir, **settings)
    return cleaning.count_rule_overlap(study.trips, study.limits)


def cleaning_impact_by_zone(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Measure how cleaning changes each pickup zone's trip count and rank."""
    study = Study(spark, data_dir, **settings)
    return cleaning.compute_impact_by_zone(study.trips, study.limits)


def quantile_threshold_cleaning(
    spark: SparkSession, data_dir: str, *, p: float = 0.999, **settings
) -> DataFrame:
    """Clean trips with quantile-based limits, and write the retained trips and the limits."""
    study = Study(spark, data_dir, **settings)
    return trip_jobs.clean_by_quantiles(study.trips, study.output, p)


def zone_outlier_trips(
    spark: SparkSession, data_dir: str, *, p: float = 0.99, **settings
) -> DataFrame:
    """Find outlier trips within each pickup zone, which citywide limits misclassify."""
    return outliers.find_zone_outliers(Study(spark, data_dir, **settings).trips, p)


def _filter_by_rule(study: Study, rule: str) -> DataFrame:
    return study.trips.filter(study.limits.rules()[rule])
