"""Streaming jobs for incoming trip files. Their state is one count per location and time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from hailscope.functions.numeric import null_to_zero
from hailscope.operators.cleaning import Limits, outcome
from hailscope.operators.demand import DAY_SLOT, hourly_counts, roll_up
from hailscope.operators.enrich import with_calendar, with_duration
from hailscope.operators.joins import join_lookup
from hailscope.operators.places import zone_labels
from hailscope.period import Period
from hailscope.sources.table import Table
from hailscope.streaming.runner import batch_marker, is_batch_committed, run

SURGE_FACTOR = 2
SURGE_MIN_TRIPS = 3


def track_zone_hours(trips: DataFrame, table: Table, every: str | None = None) -> None:
    """Maintain the ``trips`` count per pickup zone and ``hour_start`` in the table."""
    counts = hourly_counts(trips, "pulocationid")
    _upsert_monotonic_counts(counts, ["pulocationid", "hour_start"], table, every)


def track_borough_windows(
    trips: DataFrame, zones: DataFrame, table: Table, every: str | None = None
) -> None:
    """Maintain the ``trips`` count per borough over 60-minute windows sliding every 15 minutes."""
    boroughs = zone_labels(zones, "borough")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        bucket_start = window("request_datetime", "15 minutes")["start"]
        bucket_counts = (
            batch_df.withColumn("quarter", bucket_start)
            .groupBy("pulocationid", "quarter")
            .count()
        )
        sliding_window = window("quarter", "60 minutes", "15 minutes")
        windowed_df = bucket_counts.join(boroughs, "pulocationid").withColumn(
            "span", sliding_window
        )
        deltas = windowed_df.select(
            "borough",
            col("span.start").alias("span_start"),
            col("span.end").alias("span_end"),
            col("count").alias("trips"),
        )
        table.add_counts(
            deltas, ["borough", "span_start", "span_end"], batch_marker(batch_id)
        )

    run(trips.select("pulocationid", "request_datetime"), process_batch, table, every)


def usual_hourly_demand(trips: DataFrame, period: Period) -> DataFrame:
    """Return ``usual_trips``, the period's mean count per pickup zone, day type and hour of day."""
    hourly = hourly_counts(
        trips.filter(period.contains("request_datetime")), "pulocationid"
    )
    totals = roll_up(hourly, *DAY_SLOT, by=["pulocationid"])
    num_days = period.days_of_type(col("weekend"))
    return totals.withColumn("usual_trips", col("trips") / num_days).drop("trips")


def track_surges(
    trips: DataFrame, baseline: DataFrame, table: Table, every: str | None = None
) -> None:
    """Maintain an alert for each zone and hour with requests well above ``usual_hourly_demand``.

    Counts only increase, so an alert is updated as more rows arrive but never has to be retracted.
    """
    counts = with_calendar(
        hourly_counts(trips, "pulocationid"), *DAY_SLOT, time="hour_start"
    )
    joined_df = counts.join(baseline, ["pulocationid", *DAY_SLOT], "left").select(
        "pulocationid",
        "hour_start",
        "trips",
        null_to_zero("usual_trips").alias("usual_trips"),
    )
    requests = col("trips")
    is_surge = (requests >= SURGE_MIN_TRIPS) & (
        requests > SURGE_FACTOR * col("usual_trips")
    )
    _upsert_monotonic_counts(
        joined_df.filter(is_surge), ["pulocationid", "hour_start"], table, every
    )


def route_trips(
    trips: DataFrame,
    zones: DataFrame,
    table: Table,
    limits: Limits = Limits(),
    every: str | None = None,
) -> None:
    """Enrich trips with their borough and append them to the table, partitioned by ``outcome``.

    ``outcome=kept`` holds the valid trips, and the other partitions hold quarantined rows.
    """
    enriched_df = join_lookup(
        trips, zone_labels(zones, "borough"), ["pulocationid"], "left"
    )
    classified_df = with_duration(enriched_df).withColumn("outcome", outcome(limits))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            table.append(batch_df, batch_marker(batch_id), partition_by=["outcome"])

    run(classified_df, process_batch, table, every)


def _upsert_monotonic_counts(
    counts: DataFrame, key: Sequence[str], table: Table, every: str | None
) -> None:
    """Upsert counts by key. The highest count is always the latest, so replays are idempotent."""
    run(
        counts, lambda batch_df, _: table.upsert(batch_df, key, ["trips"]), table, every
    )
