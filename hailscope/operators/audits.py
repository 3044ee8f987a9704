"""Data quality audits for out-of-period trips, unknown keys, duplicates and duration mismatches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from hailscope.functions import clock
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.cleaning import Limits
from hailscope.operators.joins import apply_bloom_filter
from hailscope.operators.places import zone_counts
from hailscope.period import Period


def audit_out_of_period_trips(trips: DataFrame, period: Period) -> DataFrame:
    """Count trips requested outside the period by month, with first and last request times."""
    out_of_period_df = trips.filter(~period.contains("request_datetime"))
    return out_of_period_df.groupBy(
        clock.month_start(col("request_datetime")).alias("year_month")
    ).agg(
        count("*").alias("trips"),
        F.min("request_datetime").alias("first_request"),
        F.max("request_datetime").alias("last_request"),
    )


def audit_zone_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count and borough lookup status of every key in ``trips`` or ``zones``."""
    trip_key = col("pulocationid")
    lookup_key = col("locationid")
    key = coalesce(trip_key, lookup_key)
    status = (
        when(key.isNull(), "null_key")
        .when(lookup_key.isNull(), "unknown_key")
        .when(trip_key.isNull(), "unused")
        .when(col("borough").isNull(), "no_borough")
        .otherwise("ok")
    )
    joined_df = zone_counts(trips).join(zones, trip_key == lookup_key, "full")
    return joined_df.select(
        key.alias("locationid"),
        status.alias("status"),
        null_to_zero("trips").alias("trips"),
    )


def find_duplicate_rows(
    sources: Mapping[str, DataFrame], hash_fn: Callable[..., Column] = xxhash64
) -> DataFrame:
    """Find groups of duplicate rows, comparing the columns common to all named sources.

    Each group reports those columns, a ``<name>_rows`` count per source and ``surplus_rows``.
    Nearly all rows are unique, so only their hashes are shuffled. Candidate duplicates are then
    compared in full, so the result is exact regardless of collisions in ``hash_fn``.
    """
    dfs = list(sources.values())
    common_cols = [
        name for name in dfs[0].columns if all(name in df.columns for df in dfs)
    ]
    tagged_dfs = (
        df.select(*common_cols, lit(i).alias("_file")) for i, df in enumerate(dfs)
    )
    count_cols = [f"{name}_rows" for name in sources]
    hashed_df = reduce(DataFrame.unionByName, tagged_dfs).withColumn(
        "_hash", hash_fn(*common_cols)
    )
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    group_counts = (
        apply_bloom_filter(hashed_df, duplicate_hashes)
        .groupBy(*common_cols)
        .agg(
            *(
                count_if(col("_file") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
    )
    duplicate_count = reduce(add, map(col, count_cols)) - 1
    return group_counts.withColumn("surplus_rows", duplicate_count).filter(
        col("surplus_rows") > 0
    )


def audit_duration_mismatches(
    trips: DataFrame, limits: Limits = Limits(), tolerance_seconds: int = 60
) -> DataFrame:
    """Count mismatches between metered duration and pickup-to-drop-off time per dispatching base.

    ``long_trips`` counts the compared trips that the duration rule filters out.
    """
    micros = clock.elapsed(
        col("pickup_datetime"), col("dropoff_datetime"), clock.MICROSECOND
    )
    flagged_df = trips.filter(col("base_code").isNotNull()).select(
        "base_code",
        (F.abs(micros / 1e6 - col("trip_time")) > tolerance_seconds).alias("mismatch"),
        (~limits.rules()["duration"]).alias("long"),
    )
    is_mismatch = col("mismatch")
    is_long = col("long")
    return flagged_df.groupBy("base_code").agg(
        count("*").alias("trips"),
        count(is_mismatch).alias("compared"),
        count_if(is_mismatch).alias("mismatched"),
        count_if(is_long & is_mismatch.isNotNull()).alias("long_trips"),
        count_if(is_long & is_mismatch).alias("long_mismatched"),
    )
