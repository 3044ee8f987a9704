"""Jobs that build and update the demand tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from hailscope.operators import demand, feed
from hailscope.operators.frames import union_all
from hailscope.runtime import materialize
from hailscope.sources.schemas import InputError
from hailscope.sources.table import Table, store_all
from hailscope.sources.trips import file_label, read_trips


def build_chart_tables(hourly: DataFrame) -> dict[str, DataFrame]:
    """Build a sorted ``demand_by_<grain>`` table per grain from one materialized DataFrame."""
    df = materialize(demand.build_chart_rows(hourly))
    return {
        f"demand_by_{grain}": df.filter(col("grain") == grain)
        for grain in demand.GRAINS
    }


def write_chart_tables(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write the tables from ``build_chart_tables`` and return their union."""
    tables = store_all(build_chart_tables(demand.hourly_counts(trips)), output_dir)
    return union_all(tables.values())


def merge_monthly_file(spark: SparkSession, trip_path: str, table: Table) -> bool:
    """Merge a file's trip counts by date and zone into ``table``; return False if already merged.

    The file name and content fingerprint are committed atomically with the counts, so an
    interrupted run leaves no partial update. Raises ``InputError`` if a file with the same name but
    different rows was already merged, because its counts cannot be rolled back.
    """
    label = file_label(trip_path)
    trips = read_trips(spark, trip_path)
    fingerprint = _compute_fingerprint(trips)
    if label in table.marks:
        if table.marks[label] != fingerprint:
            raise InputError(
                f"A different file named {label} is already in {table.path}"
            )
        return False
    hourly = demand.hourly_counts(trips, "pulocationid")
    daily = demand.roll_up(hourly, "request_date", by=["pulocationid"])
    increments = daily.withColumn("source_files", lit(1))
    table.add_counts(
        increments, ["request_date", "pulocationid"], marks={label: fingerprint}
    )
    return True


def publish_file_demand(trips: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``file_trips`` in the daily demand table with counts from the monthly files."""
    daily = demand.roll_up(demand.hourly_counts(trips), "request_date")
    return _replace_source_counts(
        table, daily, replaced="file_trips", kept="feed_trips"
    )


def publish_feed_demand(messages: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``feed_trips`` in the daily demand table with the feed's current ride counts."""
    return _replace_source_counts(
        table,
        feed.count_daily_rides(messages),
        replaced="feed_trips",
        kept="file_trips",
    )


def _compute_fingerprint(df: DataFrame) -> int:
    """Sum the row hashes into a fingerprint that is independent of row and column order."""
    columns = [col(f"`{name}`") for name in sorted(df.columns)]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return int(df.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0] or 0)


def _replace_source_counts(
    table: Table, daily: DataFrame, replaced: str, kept: str
) -> DataFrame:
    """Idempotently overwrite one source's counts while preserving the other's."""
    counts = daily.withColumnRenamed("trips", replaced)
    if table.exists:
        existing = table.read().select("request_date", kept)
        counts = counts.join(existing, "request_date", "full").fillna(0)
    else:
        counts = counts.withColumn(kept, lit(0).cast("long"))
    total_col = (col("file_trips") + col("feed_trips")).alias("trips")
    totals = counts.select("request_date", "file_trips", "feed_trips", total_col)
    return table.replace(totals.filter(col("trips") > 0))
