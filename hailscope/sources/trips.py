"""Read monthly trip files, handling schema drift in column order, integer widths and extra columns."""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    unix_micros,
    when,
    xxhash64,
)

from hailscope.functions.clock import from_epoch_micros
from hailscope.functions.measures import CORE_TRIP_COLUMNS
from hailscope.functions.numeric import floor_div
from hailscope.functions.text import is_blank
from hailscope.operators.frames import union_all
from hailscope.runtime import run_concurrently
from hailscope.sources.files import Storage
from hailscope.sources.schemas import InputError, require_columns
from hailscope.sources.table import Table, load
from hailscope.sources.zones import CSV_COLUMNS

# (stored, requested) type pairs that Spark's Parquet reader widens automatically.
_READER_WIDENINGS = {
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("float", "double"),
}

# All part files from one Spark write share a schema and have the same UUID in their names.
_WRITE_ID = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


class TripFiles:
    """A reader for trips in any number of Parquet files, folders or committed tables.

    Schemas may differ between files, even within a folder. Column names are lowercased and
    ``*_datetime`` columns converted to wall-clock timestamps; others pass through. A committed table
    supplies its current rows without the stored zone names, since jobs look these up again.
    Raises ``InputError`` on construction if a file lacks a core column or two paths share a name.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        labels = [file_label(path) for path in paths]
        if not labels or len(set(labels)) < len(labels):
            raise InputError(
                f"Expected one or more trip files with different names, got {labels}"
            )
        self._spark, self._paths = spark, paths
        self._published = {path: _published(spark, path) for path in paths}
        source_dfs = run_concurrently(
            spark, [partial(self._open, path) for path in paths]
        )
        self._stored = dict(zip(labels, source_dfs, strict=True))

    @cached_property
    def by_label(self) -> dict[str, DataFrame]:
        """One DataFrame per path, keyed by label, in input order."""
        return {
            label: union_all(map(_normalize_schema, dfs))
            for label, dfs in self._stored.items()
        }

    def combined(self) -> DataFrame:
        """Union all files by column name, keeping duplicates and filling missing columns with null.

        If the Parquet reader can align the schemas itself, the files are read in a single scan. That
        is much faster than a union, and its plan does not grow with the number of files.
        """
        union_df = union_all(self.by_label.values())
        target_types = dict(union_df.dtypes)
        conversions = {
            (dtype, target_types[name.lower()])
            for df in chain(*self._stored.values())
            for name, dtype in df.dtypes
            if dtype != target_types[name.lower()]
        }
        all_plain_files = all(df is None for df in self._published.values())
        if all_plain_files and conversions <= _READER_WIDENINGS:
            reader = self._spark.read.schema(union_df.schema)
            return reader.parquet(*self._paths, recursiveFileLookup=True)
        return union_df

    def labelled(self) -> DataFrame:
        """Return the combined rows with a leading ``source_file`` column naming each row's file."""
        return union_all(
            (
                df
                if "source_file" in df.columns
                else df.select(lit(label).alias("source_file"), "*")
            )
            for label, df in self.by_label.items()
        )

    def tagged(self) -> DataFrame:
        """Return the combined rows with ``row_tag``, a hash of the file name and row index.

        Trips have no ID. The tag distinguishes duplicates and is independent of scan partitioning.
        """
        tag = xxhash64("_metadata.file_name", "_metadata.row_index")
        tagged_dfs = (
            df.withColumn("row_tag", tag) for df in chain(*self._stored.values())
        )
        return union_all(map(_normalize_schema, tagged_dfs))

    def _open(self, path: str) -> list[DataFrame]:
        """Return one DataFrame per distinct schema at ``path``."""
        if self._published[path] is not None:
            dfs = [self._published[path].drop(*CSV_COLUMNS.values())]
        else:
            dfs = self._by_schema(
                self._spark.read.parquet(path, recursiveFileLookup=True)
            )
        for df in dfs:
            require_columns(df.columns, CORE_TRIP_COLUMNS, path)
        return dfs

    def _by_schema(self, folder: DataFrame) -> list[DataFrame]:
        """Group files by schema, sampling one per write, since Spark samples only one per folder."""
        files_by_write = defaultdict(list)
        for file in sorted(map(unquote, folder.inputFiles())):
            match = _WRITE_ID.search(file)
            files_by_write[match[1] if match else file].append(
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
            )
        if len(files_by_write) < 2:
            return [folder]
        reads = [
            partial(self._spark.read.parquet, files[0])
            for files in files_by_write.values()
        ]
        files_by_schema = defaultdict(list)
        for sample, files in zip(
            run_concurrently(self._spark, reads), files_by_write.values(), strict=True
        ):
            files_by_schema[sample.schema] += files
        return [
            self._spark.read.schema(schema).parquet(*files)
            for schema, files in files_by_schema.items()
        ]


def read_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more monthly trip files into a single DataFrame."""
    return TripFiles(spark, paths).combined()


def file_label(path: str) -> str:
    """The name that a file goes by in results: ``data/trips_jan.parquet`` is ``trips_jan``."""
    return posixpath.basename(path.rstrip("/")).removesuffix(".parquet")


def _published(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the current rows if ``path`` points to or inside a committed table, else ``None``."""
    if Storage(spark, path).exists(path) and not Table(spark, path).exists:
        return None
    try:
        return load(spark, path)
    except FileNotFoundError:
        return None


def _normalize_schema(file: DataFrame) -> DataFrame:
    trips = file.toDF(*(name.lower() for name in file.columns))
    timestamp_cols = {
        name: _to_wall_clock(name, dtype)
        for name, dtype in trips.dtypes
        if name.endswith("_datetime") and dtype != "timestamp_ntz"
    }
    return trips.withColumns(timestamp_cols) if timestamp_cols else trips


def _to_wall_clock(name: str, dtype: str) -> Column:
    """Convert epoch nanoseconds, instants (in UTC) or text to ``timestamp_ntz``; invalid text raises."""
    value = col(name)
    if dtype == "bigint":
        return from_epoch_micros(floor_div(value, 1000))
    if dtype == "timestamp":
        return from_epoch_micros(unix_micros(value))
    text = value.cast("string")
    parse_error = raise_error(concat(lit(f"Unreadable {name}: "), text))
    return when(~is_blank(text), coalesce(text.try_cast("timestamp_ntz"), parse_error))
