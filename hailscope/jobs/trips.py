"""Jobs that ingest and clean trip data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hailscope.operators import cleaning, outliers
from hailscope.operators.cleaning import Limits
from hailscope.operators.enrich import enrich, with_duration
from hailscope.sources.table import Table, store, store_all, write_plain
from hailscope.sources.trips import TripFiles
from hailscope.sources.zones import require_unique_keys


def ingest(
    spark: SparkSession, trip_paths: Sequence[str], zones: DataFrame, output_dir: str
) -> DataFrame:
    """Enrich all input rows and write them to the ``trips`` table, partitioned by request month.

    Trips outside their file's month go to their own month's partition, and trips with no request
    time go to the null partition. Rows are written without repartitioning, since a shuffle by month
    would send each month to a single task.
    """
    files = TripFiles(spark, trip_paths)
    require_unique_keys(zones)
    trips = enrich(files.labelled(), zones)
    return store(trips, f"{output_dir}/trips", partition_by=["year_month"])


def clean(
    trips: DataFrame, zones: DataFrame, output_dir: str, limits: Limits = Limits()
) -> dict[str, DataFrame]:
    """Atomically publish the tables from ``write_cleaned`` under ``cleaning`` and return them."""
    require_unique_keys(zones)
    with Table(
        trips.sparkSession, f"{output_dir}/cleaning"
    ).replace_together() as folder:
        return write_cleaned(trips, zones, folder, limits)


def write_cleaned(
    trips: DataFrame,
    zones: DataFrame,
    folder: str,
    limits: Limits,
    counts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the enriched ``trips``, partitioned by ``outcome``, and the ``cleaning_report``.

    A single pass writes clean trips to ``outcome=kept`` and partitions rejected trips by the first
    rule they fail. The report lists the row count after each rule. It is computed from the written
    rows unless ``counts`` provides pre-aggregated ``trips`` counts by ``outcome``.
    """
    labelled = enrich(trips, zones).withColumn("outcome", cleaning.outcome(limits))
    written = write_plain(labelled, f"{folder}/trips", partition_by=["outcome"])
    if counts is None:
        report = cleaning.count_trips_by_stage(written)
    else:
        report = cleaning.count_trips_by_stage(counts, counts["trips"])
    return {
        "trips": written,
        "cleaning_report": write_plain(report, f"{folder}/cleaning_report"),
    }


def clean_by_quantiles(
    trips: DataFrame, output_dir: str, p: float = 0.999
) -> DataFrame:
    """Write ``quantile_clean_trips`` and the applied ``quantile_limits``, and return the limits."""
    thresholds = outliers.compute_quantile_thresholds(trips, p)
    tables = {
        "quantile_clean_trips": with_duration(trips.filter(thresholds[-1].survives)),
        "quantile_limits": outliers.build_threshold_report(trips, thresholds),
    }
    return store_all(tables, output_dir)["quantile_limits"]
