"""End-to-end exploratory analysis job that builds reports from trip files and a zone lookup."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
)

from hailscope.functions import clock
from hailscope.functions.measures import DURATION, FARE, MILES, all_finite
from hailscope.jobs import trips as trip_jobs
from hailscope.jobs.demand import build_chart_tables
from hailscope.operators import demand, frequencies, places, profiling
from hailscope.operators.cleaning import KEPT, STAGES, Limits, clean, outcome
from hailscope.operators.density import estimate_densities_from_counts
from hailscope.operators.frames import union_all
from hailscope.operators.histograms import histogram, pair_grid
from hailscope.operators.quantiles import stage_quantiles
from hailscope.runtime import run_concurrently, materialize
from hailscope.sources.table import Table, write_plain
from hailscope.sources.trips import TripFiles
from hailscope.sources.zones import read_zones, require_unique_keys

# The (measure, cleaning stage) pairs included in the tail quantile and histogram reports.
QUANTILE_VIEWS = (
    (MILES, "raw"),
    (DURATION, "raw"),
    (DURATION, "c1"),
    (DURATION, "c2"),
    (FARE, "c2"),
)
HISTOGRAM_VIEWS = ((MILES, "c1"), (DURATION, "c2"), (FARE, "c2"), (FARE, "c3"))

# Quantiles used to choose each cleaning threshold, taken just before the measure's rule applies.
HEADLINE_QUANTILES = {
    "miles_quantile": (MILES, "raw"),
    "duration_quantile": (DURATION, "c1"),
    "fare_quantile": (FARE, "c2"),
}

PREVIEW_ROWS = 5

Tables = Mapping[str, DataFrame]


def explore(
    spark: SparkSession,
    trip_paths: Sequence[str],
    zones_path: str,
    output_dir: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Publish all reports and the cleaned trips to ``exploration`` and return headline metrics.

    Inputs are validated before any write. Each run writes to its own directory and publishes it in
    one atomic commit, so readers always see the tables of a single completed run, even after a
    failure. The trip files are scanned four times: to count by hour, by value and by bin, and to
    write the trips.
    """
    files = TripFiles(spark, trip_paths)
    zones = read_zones(spark, zones_path)
    require_unique_keys(zones)
    trips = files.combined()
    hour_col = clock.hour_start(col("request_datetime")).alias("hour_start")
    group_keys = ("pulocationid", hour_col, outcome(limits).alias("outcome"))
    cells = materialize(profiling.count_missing_values(trips, *group_keys))
    with Table(spark, f"{output_dir}/exploration").replace_together() as folder:
        write_tasks = [
            partial(_write_trips, files.by_label, trips, cells, zones, folder, limits),
            partial(_write_counts, cells, zones, folder),
            partial(_write_measures, trips, zones, folder, limits),
        ]
        tables = ChainMap(*run_concurrently(spark, write_tasks))
        return write_plain(
            _build_headline_metrics(tables), f"{folder}/headline_figures"
        )


def _write_trips(
    files: Tables,
    trips: DataFrame,
    cells: DataFrame,
    zones: DataFrame,
    folder: str,
    limits: Limits,
) -> Tables:
    """Write the cleaned trips, cleaning report, column types and a preview of the earliest rows."""
    cleaned_tables = trip_jobs.write_cleaned(trips, zones, folder, limits, counts=cells)
    earliest_trips = cleaned_tables["trips"].filter(_preview_date_filter(cells))
    tables = {
        "column_types": profiling.column_types(trips, files),
        "preview": profiling.preview(earliest_trips, limits, PREVIEW_ROWS),
    }
    return {**cleaned_tables, **_write_all(tables, folder)}


def _preview_date_filter(cells: DataFrame) -> Column:
    """Build a predicate for the earliest dates that contain enough clean trips for the preview.

    Matches all rows if there are too few. Filters on ``request_date`` because Parquet predicate
    pushdown works for dates but not for ``timestamp_ntz``.
    """
    clean_cells = cells.filter((col("outcome") == KEPT) & col("hour_start").isNotNull())
    days = clean_cells.select(unix_date(to_date("hour_start")).alias("day"))
    earliest_days = days.orderBy("day").take(PREVIEW_ROWS)
    if len(earliest_days) < PREVIEW_ROWS:
        return lit(True)
    return col("request_date") <= date_from_unix_date(lit(earliest_days[-1]["day"]))


def _write_counts(cells: DataFrame, zones: DataFrame, folder: str) -> Tables:
    """Write missing-value and demand reports, reusing counts by pickup zone, hour and outcome."""
    timestamped = cells.filter(col("hour_start").isNotNull())
    hourly = materialize(
        timestamped.groupBy("hour_start").agg(F.sum("trips").alias("trips"))
    )
    tables = {
        **build_chart_tables(hourly),
        "missing_values": profiling.sum_missing_counts(cells),
        "demand_by_borough": places.rank_borough_counts(cells, zones),
        "daily_demand_by_month": demand.roll_up(
            hourly, "month_of_year", "request_date"
        ),
        "daily_summary": demand.daily_summary(hourly),
        "daily_summary_by_month": demand.daily_summary_by_month(hourly),
    }
    return _write_all(tables, folder)


def _write_measures(
    trips: DataFrame, zones: DataFrame, folder: str, limits: Limits
) -> Tables:
    """Write the distribution reports. Univariate reports share counts by pickup zone and value."""
    filters = {**limits.stages(), "n": limits.stages()["c3"] & all_finite()}
    counts = materialize(
        frequencies.count_measure_values(
            trips, ["pulocationid"], samples=filters, null_keys=True
        )
    )
    plot_counts = counts.filter(col("n") > 0)
    builders = [
        partial(_build_distribution_tables, counts),
        lambda: {
            "pair_grid": pair_grid(clean(trips, limits), zones, counts=plot_counts)
        },
        lambda: {"zone_density": estimate_densities_from_counts(plot_counts, zones)},
    ]
    write_tasks = [
        lambda builder=builder: _write_all(builder(), folder) for builder in builders
    ]
    return ChainMap(*run_concurrently(trips.sparkSession, write_tasks))


def _build_distribution_tables(zone_counts: DataFrame) -> Tables:
    citywide = zone_counts.groupBy("measure", "value").agg(
        *(F.sum(s).alias(s) for s in STAGES)
    )
    counts = materialize(frequencies.unpivot_stage_counts(citywide))
    tables = {
        "tail_quantiles": stage_quantiles(
            counts.filter(_matches_views(*QUANTILE_VIEWS)), QUANTILE_VIEWS
        ),
        "histograms": histogram(
            counts.filter(_matches_views(*HISTOGRAM_VIEWS)), ["measure", "stage"]
        ),
    }
    for name, measure, dtype in (
        ("distance", MILES, "double"),
        ("duration", DURATION, "long"),
    ):
        frequency = counts.filter(_matches_views((measure, "raw"))).select(
            col("value").cast(dtype).alias(measure), col("n").alias("trips")
        )
        tables[f"{name}_frequency"] = frequency
        tables[f"{name}_frequency_histogram"] = histogram(
            frequencies.group_sizes(frequency)
        )
    return tables


def _write_all(tables: Tables, folder: str) -> Tables:
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_plain, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def _build_headline_metrics(tables: Tables) -> DataFrame:
    """Combine metrics from the written reports into one ``value`` per ``section`` and ``item``."""
    sources = {
        "rows": tables["cleaning_report"].select("stage", "trips"),
        "month": tables["demand_by_year_month"].select("bucket", "trips"),
        "weekend_hour": tables["demand_by_weekend_hour"].select("bucket", "trips"),
        "weekday_hour": tables["demand_by_weekday_hour"].select("bucket", "trips"),
        "borough": tables["demand_by_borough"].select("borough", "trips"),
    }
    for section, view in HEADLINE_QUANTILES.items():
        sources[section] = (
            tables["tail_quantiles"].filter(_matches_views(view)).select("p", "value")
        )
    sections = (
        df.select(
            lit(section).alias("section"),
            df[0].cast("string").alias("item"),
            df[1].cast("double").alias("value"),
        )
        for section, df in sources.items()
    )
    return union_all(sections).hint("rebalance").sortWithinPartitions("section", "item")


def _matches_views(*views: tuple[str, str]) -> Column:
    """Return true for rows matching any of the given ``(measure, stage)`` pairs."""
    return concat_ws("/", "measure", "stage").isin(*map("/".join, views))
