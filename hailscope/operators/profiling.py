"""Data profiling for trip tables: schema, missing values and row previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    row_number,
    struct,
    try_divide,
)

from hailscope.functions.measures import (
    CORE_TRIP_COLUMNS,
    DURATION,
    MILES,
    SECONDS_PER_MINUTE,
)
from hailscope.functions.numeric import null_to_zero
from hailscope.operators.cleaning import Limits, clean
from hailscope.operators.enrich import with_calendar, with_duration, with_zones
from hailscope.operators.frames import is_null_or_nan, union_all
from hailscope.runtime import literal_rows, materialize

PROFILED_CALENDAR_FIELDS = ("hour_of_day", "day_of_week", "weekend", "request_date")


def column_types(trips: DataFrame, files: Mapping[str, DataFrame]) -> DataFrame:
    """List each column's type in the combined trips and, as ``<name>_type``, in each file."""
    file_types = [dict(file.dtypes) for file in files.values()]
    combined_types = with_calendar(trips, *PROFILED_CALENDAR_FIELDS).dtypes
    rows = [
        (name, position, *(types.get(name) for types in file_types), dtype)
        for position, (name, dtype) in enumerate(combined_types, start=1)
    ]
    file_columns_ddl = "".join(f"`{name}_type` string, " for name in files)
    schema = f"column_name string, position int, {file_columns_ddl}data_type string"
    return literal_rows(trips.sparkSession, rows, schema)


def missing_values(trips: DataFrame) -> DataFrame:
    """Count null or NaN values in every column and calendar field in a single pass."""
    return sum_missing_counts(count_missing_values(trips))


def count_missing_values(trips: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``trips`` and each column's ``missing`` values per group, including null keys."""
    enriched = with_calendar(trips, *PROFILED_CALENDAR_FIELDS)
    counts = (
        count_if(is_null_or_nan(enriched, name)).alias(name)
        for name in enriched.columns
    )
    return enriched.groupBy(*by).agg(
        F.count("*").alias("trips"), struct(*counts).alias("missing")
    )


def sum_missing_counts(counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_missing_values`` across groups, returning one row per column."""
    names = counts.schema["missing"].dataType.names
    sums = array(*(null_to_zero(F.sum(col("missing")[name])) for name in names))
    totals = counts.agg(
        sums.alias("sums"), null_to_zero(F.sum("trips")).alias("total_rows")
    )
    per_column = explode(map_from_arrays(lit(names), "sums"))
    return totals.select(per_column.alias("column_name", "missing"), "total_rows")


def first_rows(
    df: DataFrame, order_by: Sequence[str] = CORE_TRIP_COLUMNS, count: int = 5
) -> DataFrame:
    """Return the first rows in ascending order with nulls last, numbered by ``position``."""
    order = [asc_nulls_last(name) for name in order_by]
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(count).select(position, "*")


def preview(trips: DataFrame, limits: Limits = Limits(), count: int = 5) -> DataFrame:
    """Return the earliest trips' core columns before (``raw``) and after (``clean``) cleaning."""
    core = trips.select(*CORE_TRIP_COLUMNS)
    raw_preview, clean_preview = (
        first_rows(df, count=count).select(lit(stage).alias("stage"), "*")
        for stage, df in (("raw", core), ("clean", clean(core, limits)))
    )
    return raw_preview.unionByName(clean_preview)


def build_previews(
    trips: DataFrame, zones: DataFrame, limits: Limits = Limits(), count: int = 5
) -> DataFrame:
    """Return the first ``trips``, ``zones`` and ``joined`` rows, and one ``clean`` trip.

    All columns are included. Trips are sorted by their core columns and then by all others, so the
    output is deterministic. Only the selected rows are joined with the lookup.
    """
    order = [*CORE_TRIP_COLUMNS, *sorted(set(trips.columns) - set(CORE_TRIP_COLUMNS))]

    def with_stage(stage: str, df: DataFrame) -> DataFrame:
        return df.select(lit(stage).alias("stage"), "*")

    first_trips = materialize(first_rows(trips, order, count))
    first_clean = with_duration(first_rows(clean(trips, limits), order, 1))
    to_join = union_all(
        [with_stage("joined", first_trips), with_stage("clean", first_clean)]
    )
    joined = with_zones(
        with_calendar(to_join, *PROFILED_CALENDAR_FIELDS, "month_of_year"), zones
    )
    first_zones = first_rows(zones, ["locationid"], count)
    previews = union_all(
        [with_stage("trips", first_trips), with_stage("zones", first_zones), joined]
    )
    derived_columns = (
        *PROFILED_CALENDAR_FIELDS,
        *zones.columns,
        "month_of_year",
        DURATION,
    )
    return previews.select(
        *dict.fromkeys(("stage", "position", *trips.columns, *derived_columns))
    )


def short_trip_share(
    trips: DataFrame, miles: float = 15, minutes: int = 30
) -> DataFrame:
    """Compute the share of all trips under both limits; trips missing a measure are not short."""
    is_short = (col(MILES) < miles) & (col("trip_time") < minutes * SECONDS_PER_MINUTE)
    counts = trips.agg(
        F.count("*").alias("trips"), count_if(is_short).alias("short_trips")
    )
    return counts.withColumn("share", try_divide("short_trips", "trips"))
