"""Demand by pickup zone and borough.

Trips are aggregated by zone key before names are joined, so joins and rankings process one row per
zone regardless of trip volume.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, rank, row_number, try_divide

from hailscope.operators.demand import DAY_SLOT, roll_up
from hailscope.period import Period


def zone_counts(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ``pulocationid``, including the null key if present."""
    return trips.groupBy("pulocationid").agg(F.count("*").alias("trips"))


def zone_labels(zones: DataFrame, label: str) -> DataFrame:
    """Return zones with a non-null ``label``, such as a borough, keyed by ``pulocationid``."""
    labelled = zones.filter(col(label).isNotNull())
    return labelled.select(col("locationid").alias("pulocationid"), label)


def with_borough(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``borough`` to counts per pickup zone, dropping keys without a borough."""
    return counts.join(zone_labels(zones, "borough"), "pulocationid")


def rank_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank boroughs by descending trip count; ties share a ``demand_rank``."""
    return rank_borough_counts(zone_counts(trips), zones)


def rank_borough_counts(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``rank_boroughs`` from pre-aggregated ``trips`` counts that have the pickup key."""
    boroughs = (
        with_borough(counts, zones)
        .groupBy("borough")
        .agg(F.sum("trips").alias("trips"))
    )
    ranked = boroughs.withColumn(
        "demand_rank", rank().over(Window.orderBy(desc("trips")))
    )
    return ranked.orderBy("demand_rank", "borough")


def top_zones(trips: DataFrame, zones: DataFrame, count: int = 10) -> DataFrame:
    """Return the busiest pickup zones with their names, if any, breaking ties by lowest key."""
    order = [desc("trips"), "pulocationid"]
    top_counts = zone_counts(trips).dropna().orderBy(*order).limit(count)
    enriched = top_counts.join(zones, col("pulocationid") == col("locationid"), "left")
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return enriched.select(position, "pulocationid", "borough", "zone_name", "trips")


def compute_demand_concentration(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank all zones by descending trip count, with their share and cumulative share of demand."""
    counts = zone_counts(trips).withColumnRenamed("pulocationid", "locationid")
    all_zones = (
        zones.select("locationid").join(counts, "locationid", "left").fillna(0, "trips")
    )
    rank_window = Window.orderBy(desc("trips"), "locationid")
    total = F.sum("trips").over(Window.partitionBy())
    return all_zones.withColumns(
        {
            "position": row_number().over(rank_window),
            "share": try_divide("trips", total),
            "cumulative_share": try_divide(F.sum("trips").over(rank_window), total),
        }
    )


def trips_per_period(
    trips: DataFrame, zones: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Return all zones with a zero-filled ``<name>_trips`` count for each named period."""
    counts = trips.groupBy(col("pulocationid").alias("locationid")).agg(
        *(
            count_if(period.contains("request_datetime")).alias(f"{name}_trips")
            for name, period in periods.items()
        )
    )
    all_zones = zones.select("locationid").join(counts, "locationid", "left")
    return all_zones.fillna(0, [f"{name}_trips" for name in periods])


def compare_periods(
    trips: DataFrame, zones: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Return each zone's trips and rank in two named periods, and the ratio of trips per day."""
    earlier_rate, later_rate = (
        col(f"{name}_trips") / period.days for name, period in periods.items()
    )
    ranks = {
        f"{name}_rank": rank().over(Window.orderBy(desc(f"{name}_trips")))
        for name in periods
    }
    counts = trips_per_period(trips, zones, periods)
    return counts.withColumns(
        {"daily_ratio": try_divide(later_rate, earlier_rate), **ranks}
    )


def top_zones_by_hour(
    zone_hourly: DataFrame, zones: DataFrame, count: int = 3
) -> DataFrame:
    """Return the busiest zones per borough, day type and hour, with their share of that group."""
    slot_keys = ["borough", *DAY_SLOT]
    counts = roll_up(zone_hourly, *DAY_SLOT, by=["pulocationid"])
    slot_window = Window.partitionBy(*slot_keys)
    ranked = with_borough(counts, zones).select(
        *slot_keys,
        row_number()
        .over(slot_window.orderBy(desc("trips"), "pulocationid"))
        .alias("position"),
        col("pulocationid").alias("locationid"),
        "trips",
        (col("trips") / F.sum("trips").over(slot_window)).alias("slot_share"),
    )
    return ranked.filter(col("position") <= count)
