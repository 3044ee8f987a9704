"""Streaming jobs for the trip feed, whose messages may be redelivered, corrected or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, stack, struct, when

from hailscope.operators import feed
from hailscope.operators.cleaning import Limits
from hailscope.operators.feed import QUALITY_FLAGS, RIDE_KEY, RIDE_VERSION
from hailscope.operators.frames import union_all
from hailscope.operators.versions import get_latest_per_key
from hailscope.sources.table import Table
from hailscope.streaming.runner import batch_marker, is_batch_committed, run

_ZONE_DATE_KEY = ["pulocationid", "request_date"]


def track_quality(
    deliveries: DataFrame,
    counts: Table,
    seen_ids: Table,
    limits: Limits = Limits(),
    every: str | None = None,
) -> None:
    """Maintain totals of ``messages`` and of each quality issue per hour of receipt in ``counts``.

    ``seen_ids`` stores the ID of every counted message for deduplication, so executors hold no
    state. It is written after ``counts``, so a batch replayed after a restart finds either the
    counts already committed or its messages not yet marked as seen.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(seen_ids, batch_id):
            return
        incoming_df = batch_df.distinct().persist()
        try:
            if not is_batch_committed(counts, batch_id):
                new_df = incoming_df.join(
                    _stored(seen_ids, incoming_df, "message_id"),
                    "message_id",
                    "left_anti",
                )
                issue_counts = (count_if(name).alias(name) for name in QUALITY_FLAGS)
                deltas = new_df.groupBy("hour_start").agg(
                    count("*").alias("messages"), *issue_counts
                )
                counts.add_counts(deltas, ["hour_start"], batch_marker(batch_id))
            message_ids = incoming_df.select(
                "message_id", lit(batch_id).cast("long").alias("batch")
            )
            seen_ids.upsert(
                message_ids, ["message_id"], ["batch"], batch_marker(batch_id)
            )
        finally:
            incoming_df.unpersist()

    run(feed.flag_quality_issues(deliveries, limits), process_batch, counts, every)


def track_corrected_demand(
    messages: DataFrame, counts: Table, rides: Table, every: str | None = None
) -> None:
    """Maintain ``trips`` per zone and date in ``counts``, reassigning rides as corrections arrive.

    ``rides`` stores each ride's current zone and date. It is written after ``counts``, so a batch
    replayed after a restart finds either the counts already committed or the rides still unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(rides, batch_id):
            return
        incoming_df = get_latest_per_key(batch_df, RIDE_KEY, RIDE_VERSION).persist()
        try:
            if not is_batch_committed(counts, batch_id):
                deltas = _compute_count_deltas(
                    incoming_df, _stored(rides, incoming_df, "trip_ref")
                )
                counts.add_counts(deltas, _ZONE_DATE_KEY, batch_marker(batch_id))
            rides.upsert(incoming_df, RIDE_KEY, RIDE_VERSION, batch_marker(batch_id))
        finally:
            incoming_df.unpersist()

    run(feed.ride_placements(messages), process_batch, counts, every)


def _stored(table: Table, incoming_df: DataFrame, key: str) -> DataFrame:
    """Return the existing rows of ``table`` whose ``key`` appears in ``incoming_df``.

    Ride and message IDs increase roughly with time and recur within days, so filtering on the
    incoming key range lets Parquet skip nearly all of a long history. Any other ID order affects
    only performance.
    """
    if not table.exists:
        return incoming_df.limit(0)
    min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
    return table.read(keys=incoming_df.select(key)).filter(
        col(key).between(min_key, max_key)
    )


def _compute_count_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return ``trips`` deltas per ride: -1 for its previous zone and date, +1 for its latest."""
    versions = union_all([incoming_df, existing_df.withColumn("known", lit(True))])
    zone_date = struct(*_ZONE_DATE_KEY)
    transitions = versions.groupBy(*RIDE_KEY).agg(
        F.max(when(col("known"), zone_date)).alias("source"),
        max_by(zone_date, struct(*RIDE_VERSION)).alias("target"),
    )
    deltas = stack(lit(2), "source", lit(-1), "target", lit(1)).alias("cell", "trips")
    return (
        transitions.select(deltas).select("cell.*", col("trips").cast("long")).dropna()
    )
