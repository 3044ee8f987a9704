"""Deterministic stratified sampling with a fixed sample size per pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, row_number, xxhash64

from hailscope.operators.frames import drop_null_keys
from hailscope.operators.joins import join_lookup
from hailscope.operators.places import zone_counts
from hailscope.runtime import materialize

SAMPLE_SIZE = 200


def sample_per_zone(
    trips: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample ``size`` trips per pickup zone without replacement, or all trips if there are fewer.

    Each zone's rows with the lowest hash over all columns are selected, so reruns and task retries
    return the same sample. Duplicate rows need a distinguishing column, such as ``row_tag``, to be
    sampled independently. Adds ``sample_no`` and ``zone_trips``, the zone's population size.

    Only rows within a hash cutoff are sorted. If any zone is undersampled, the cutoff is raised
    and sampling is retried, so the result matches a full sort.
    """
    valid_trips = drop_null_keys(trips, "pulocationid")
    totals = materialize(
        zone_counts(valid_trips).withColumnRenamed("trips", "zone_trips")
    )
    expected_count = totals.agg(F.sum(least("zone_trips", lit(size)))).first()[0] or 0

    row_hash = xxhash64(lit(seed), *valid_trips.columns)
    estimated_rank = (row_hash / 2.0**64 + 0.5) * col("zone_trips")
    sample_no = row_number().over(Window.partitionBy("pulocationid").orderBy(row_hash))
    candidates = join_lookup(valid_trips, totals, ["pulocationid"])
    rank_cutoff = 2 * size
    while True:
        ranked = candidates.filter(estimated_rank <= rank_cutoff).withColumn(
            "sample_no", sample_no
        )
        sample = materialize(ranked.filter(col("sample_no") <= size))
        if sample.count() == expected_count:
            return sample
        rank_cutoff *= 4
