"""Inputs and settings shared by the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hailscope.operators import cleaning, demand, series
from hailscope.operators.cleaning import Limits
from hailscope.period import Period
from hailscope.runtime import scratch_dir
from hailscope.sources import schemas
from hailscope.sources.table import Table
from hailscope.sources.trips import TripFiles
from hailscope.sources.zones import read_zones
from hailscope.streaming.runner import read_file_stream


@dataclass
class Study:
    """A directory of Parquet tables named ``<table>.parquet``, and the settings to analyse them.

    ``monthly_tables`` lists the trip files, ``period`` is their expected date range and ``limits``
    holds the cleaning thresholds. Tables are published to ``output_dir``, which defaults to a new
    directory under ``spark.checkpoint.dir``. Inputs are loaded lazily. A trip input can also be a
    published table named ``<table>``, such as the one written by ingestion.

    ``files_per_batch`` or ``bytes_per_batch`` limits the size of a streaming micro-batch.
    If neither is set, micro-batches are sized to use all cores.
    """

    spark: SparkSession
    data_dir: str
    monthly_tables: Sequence[str] = ("trips_jan", "trips_feb")
    period: Period = Period(date(2024, 1, 1), date(2024, 3, 1))
    limits: Limits = Limits()
    output_dir: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{table}.parquet"

    @cached_property
    def output(self) -> str:
        """The output directory for published tables."""
        return self.output_dir or scratch_dir(self.spark)

    def table(self, name: str) -> Table:
        """Return a handle to the named table in the output directory."""
        return Table(self.spark, f"{self.output}/{name}")

    def trip_path(self, table: str) -> str:
        """Return the path of a published trip table, falling back to the Parquet input."""
        published_table = Table(self.spark, f"{self.data_dir}/{table}")
        return published_table.path if published_table.exists else self.path(table)

    @cached_property
    def trip_paths(self) -> list[str]:
        return [self.trip_path(table) for table in self.monthly_tables]

    @cached_property
    def files(self) -> TripFiles:
        return TripFiles(self.spark, self.trip_paths)

    @property
    def files_by_short_name(self) -> dict[str, DataFrame]:
        """Monthly DataFrames keyed by file label without the ``trips_`` prefix, e.g. ``jan``."""
        return {
            name.removeprefix("trips_"): df for name, df in self.files.by_label.items()
        }

    @cached_property
    def trips(self) -> DataFrame:
        """The union of all monthly files, without cleaning or deduplication."""
        return self.files.combined()

    @property
    def clean_trips(self) -> DataFrame:
        return cleaning.clean(self.trips, self.limits)

    @cached_property
    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("zones"))

    @property
    def feed(self) -> DataFrame:
        return self._read("trip_feed", schemas.FEED_SCHEMA)

    @property
    def weather(self) -> DataFrame:
        return self._read("weather_readings", schemas.WEATHER_SCHEMA)

    @property
    def holidays(self) -> DataFrame:
        return self._read("holidays", schemas.HOLIDAYS_SCHEMA)

    @property
    def events(self) -> DataFrame:
        return self._read("venue_events", schemas.EVENTS_SCHEMA)

    @property
    def city_hours(self) -> DataFrame:
        """Trip counts per observed hour, not filtered to the period."""
        return demand.hourly_counts(self.trips)

    @property
    def zone_hours(self) -> DataFrame:
        """Trip counts per observed pickup zone key and hour, not filtered to the period."""
        return demand.hourly_counts(self.trips, "pulocationid")

    @property
    def hourly_series(self) -> DataFrame:
        """Trip counts for every zone in the lookup table and every hour of the period."""
        return series.hourly_series(self.trips, self.zones, self.period)

    @property
    def daily_series(self) -> DataFrame:
        """Trip counts for every zone in the lookup table and every date of the period."""
        return series.daily_series(self.trips, self.zones, self.period)

    @property
    def compared_months(self) -> dict[str, Period]:
        """The period's last two months in chronological order, keyed by name, e.g. ``jan``."""
        months = self.period.months()[-2:]
        if len(months) < 2:
            raise ValueError(
                "Comparing months needs a period that reaches into two of them."
            )
        return {month.start.strftime("%b").lower(): month for month in months}

    @property
    def training_period(self) -> Period:
        """The period excluding its last week, which is the forecast holdout."""
        return Period(self.period.start, self.period.last_weeks(1)[0].start)

    def stream(
        self,
        tables: Sequence[str],
        schema: str,
        inbox: str | None = None,
        polling: bool = False,
    ) -> DataFrame:
        """Return a streaming DataFrame over ``inbox`` if set, otherwise over the given tables."""
        path = inbox or self.path("{" + ",".join(tables) + "}")
        return read_file_stream(
            self.spark,
            path,
            schema,
            self.files_per_batch,
            self.bytes_per_batch,
            polling,
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
