"""Cluster zones by their weekday and weekend demand profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from hailscope.functions.clock import HOURS_PER_DAY
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.demand import DAY_SLOT, hourly_counts, roll_up
from hailscope.period import Period

CLUSTERS = 4
PROFILE_LENGTH = 2 * HOURS_PER_DAY
MAX_ITERATIONS = 500
MAX_STARTS = 20


def build_zone_profiles(
    trips: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Return total ``trips`` and hourly shares (weekday, then weekend) per zone with demand."""
    hourly = hourly_counts(
        trips.filter(period.contains("request_datetime")), "pulocationid"
    )
    slot_counts = roll_up(hourly, *DAY_SLOT, by=["pulocationid"])
    slot = col("weekend").cast("int") * HOURS_PER_DAY + col("hour_of_day")
    totals = slot_counts.groupBy(col("pulocationid").alias("locationid")).agg(
        F.sum("trips").alias("trips"),
        map_from_entries(collect_list(struct(slot, "trips"))).alias("slots"),
    )
    profile = transform(
        sequence(lit(0), lit(PROFILE_LENGTH - 1)),
        lambda index: null_to_zero(try_element_at("slots", index)) / col("trips"),
    )
    matched_df = totals.join(zones.select("locationid"), "locationid")
    return matched_df.select("locationid", "trips", profile.alias("profile"))


def assign_clusters(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Add ``cluster_id`` using trip-weighted k-means, run until the assignments converge.

    Clusters are numbered by their lowest zone ID. With too few distinct profiles, each becomes
    its own cluster. ``profiles`` is read many times and should be checkpointed.
    """
    if profiles.select("profile").distinct().count() <= num_clusters:
        labelled_df = profiles.withColumn("label", col("profile"))
    else:
        labelled_df = _fit_k_means(profiles, num_clusters)
    min_zone_ids = labelled_df.groupBy("label").agg(F.min("locationid").alias("lowest"))
    cluster_id = (row_number().over(Window.orderBy("lowest")) - 1).alias("cluster_id")
    return labelled_df.join(min_zone_ids.select("label", cluster_id), "label").drop(
        "label"
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's trip-weighted mean ``share`` per day type and hour."""
    mean = F.sum(col("own_share") * col("trips")) / F.sum("trips")
    return (
        _explode_shares(assignments)
        .groupBy("cluster_id", *DAY_SLOT)
        .agg(mean.alias("share"))
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute the Euclidean ``distance`` from each zone's profile to its cluster centroid."""
    joined_df = _explode_shares(assignments).join(centroids, ["cluster_id", *DAY_SLOT])
    distance = sqrt(F.sum((col("own_share") - col("share")) ** 2))
    return joined_df.groupBy("locationid", "trips", "cluster_id").agg(
        distance.alias("distance")
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add the k-means ``label``, retrying with a new seed on non-convergence or an empty cluster."""
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(MAX_STARTS):
        model = KMeans(
            predictionCol="label",
            weightCol="trips",
            k=num_clusters,
            tol=1e-12,
            maxIter=MAX_ITERATIONS,
            initSteps=2 + seed,
            seed=seed,
        ).fit(features_df)
        if model.summary.numIter < MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"K-means found no {num_clusters} stable clusters in {MAX_STARTS} starts"
    )


def _explode_shares(assignments: DataFrame) -> DataFrame:
    exploded_df = assignments.select(
        "*", posexplode("profile").alias("slot", "own_share")
    )
    slot = col("slot")
    slot_cols = {"weekend": slot >= HOURS_PER_DAY, "hour_of_day": slot % HOURS_PER_DAY}
    return exploded_df.withColumns(slot_cols)
