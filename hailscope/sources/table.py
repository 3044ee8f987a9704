"""Parquet tables with atomic commits, safe against interrupted or retried jobs.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode
duplicates rows when a job is retried. Each write here therefore goes to a new subfolder and then
adds a numbered commit file to ``_commits`` recording which subfolders now make up the table.
Uncommitted writes are invisible to readers, and no file is ever modified or deleted.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from hailscope.operators.joins import semi_join
from hailscope.operators.versions import get_latest_per_key
from hailscope.runtime import run_concurrently, session_setting
from hailscope.session import SQL_DEFAULTS
from hailscope.sources.files import Storage

MAX_UPSERT_FOLDERS = 16

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

CommitMarkers = Mapping[str, int]


@dataclass(frozen=True)
class _Commit:
    """A commit log entry. An append also includes the folders of commits from ``since`` onward."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    newest: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    since: int | None = None


class Table:
    """A snapshot of the table at ``path``, taken on open and advanced by this instance's writes.

    Writes accept ``marks``, named integer markers that are committed atomically with the rows and
    carried forward. Jobs use them to track which files or batches the table already contains.
    A write raises ``FileExistsError`` if another writer has committed since the table was opened.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._storage = Storage(spark, path)
        self._head = self._latest_commit()

    @property
    def exists(self) -> bool:
        return self._head.number > 0

    @property
    def marks(self) -> CommitMarkers:
        return self._head.marks

    @property
    def folders(self) -> list[str]:
        """The Parquet folders that hold the current rows."""
        return [f"{self.path}/{name}" for name in self._folder_names()]

    @property
    def superseded_folders(self) -> list[str]:
        """The folders of earlier versions, which may be removed once no job reads them."""
        commits = map(self._note, range(1, self._head.number))
        names = {name for commit in commits for name in commit.folders} - set(
            self._folder_names()
        )
        return [f"{self.path}/{name}" for name in sorted(names)]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys`` before any shuffle."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        head = self._head
        if not head.schema:
            names = ", ".join(self._storage.names_in(self.folders[0]))
            raise ValueError(
                f"{self.path} holds several tables; add to it one of: {names}"
            )
        df = self._scan(self.folders)
        if keys is not None:
            df = semi_join(df, keys)
        if head.key and len(head.folders) > 1:
            df = get_latest_per_key(df, head.key, head.newest)
        return df

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        marks: CommitMarkers | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self._write(rows, marks, partition_by)
        return self.read()

    @contextmanager
    def replace_together(self) -> Iterator[str]:
        """Yield a new folder to write several tables into, then commit them all atomically."""
        folder = self._new_folder()
        yield f"{self.path}/{folder}"
        self._publish([folder], None)

    def append(
        self,
        rows: DataFrame,
        marks: CommitMarkers | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows to the table. The cost is independent of the number of earlier appends."""
        self._write(
            rows,
            marks,
            partition_by,
            since=self._head.since or max(self._head.number, 1),
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        newest: Sequence[str],
        marks: CommitMarkers | None = None,
    ) -> None:
        """Insert or update rows by ``key``, keeping the row with the highest ``newest`` values.

        This is merge-on-read: only the given rows are written, and reads deduplicate by key. At
        ``MAX_UPSERT_FOLDERS`` folders, the small recent ones are compacted into this write.
        """
        retained = self._folder_names()
        if len(retained) >= MAX_UPSERT_FOLDERS:
            num_large = self._count_large_folders()
            rows = self._scan(self.folders[num_large:]).unionByName(rows)
            retained = retained[:num_large]
        latest_df = get_latest_per_key(rows, key, newest)
        self._write(latest_df, marks, kept=retained, key=list(key), newest=list(newest))

    def add_counts(
        self, deltas: DataFrame, key: Sequence[str], marks: CommitMarkers
    ) -> None:
        """Add ``deltas`` to the stored counts by ``key`` and drop rows whose counts are all zero.

        This rewrites the table, so use it for calendar and zone aggregates, not trip-level rows.
        """
        count_cols = [name for name in deltas.columns if name not in key]
        df = self.read().unionByName(deltas) if self.exists else deltas
        totals = df.groupBy(*key).agg(
            *(
                F.sum(name).cast(df.schema[name].dataType).alias(name)
                for name in count_cols
            )
        )
        self.replace(
            totals.filter(F.exists(array(*count_cols), lambda n: n != 0)), marks=marks
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(self._head.schema))
        # Each folder is a separate partition root, which Spark's partition discovery would reject.
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)

    def _count_large_folders(self) -> int:
        """Count the oldest folders that compaction skips, each larger than all later ones combined."""
        sizes = [self._storage.size(folder) for folder in self.folders]
        max_count = len(sizes) // 2
        return next(
            (i for i in range(max_count) if sizes[i] <= sum(sizes[i + 1 :])), max_count
        )

    def _folder_names(self) -> list[str]:
        """List the current folders. Appends take one listing, plus a commit read per retried write."""
        head = self._head
        if head.since in (None, head.number):
            return head.folders
        names = list(self._note(head.since).folders)
        versions = {
            f"v{version:08d}": version
            for version in range(head.since + 1, head.number + 1)
        }
        for prefix, attempts in groupby(
            self._storage.names_in(self.path), _parse_version
        ):
            if prefix in versions:
                first, *others = attempts
                names += self._note(versions[prefix]).folders if others else [first]
        return names

    def _latest_commit(self) -> _Commit:
        """Find the latest commit by binary search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._storage.exists(self._note_path(version))

        if not self._storage.is_folder(self.path):
            return _Commit()
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return self._note(latest) if latest else _Commit()

    def _note(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._storage.read_text(self._note_path(version))))

    def _note_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _new_folder(self) -> str:
        return f"v{self._head.number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        rows: DataFrame,
        marks: CommitMarkers | None,
        partition_by: Sequence[str] = (),
        kept: Sequence[str] = (),
        **commit_fields,
    ) -> None:
        folder = self._new_folder()
        _write_parquet(rows, f"{self.path}/{folder}", partition_by)
        self._publish(
            [*kept, folder], marks, schema=rows.schema.jsonValue(), **commit_fields
        )

    def _publish(
        self, folders: list[str], marks: CommitMarkers | None, **commit_fields
    ) -> None:
        version = self._head.number + 1
        commit = _Commit(
            version, folders, marks={**self.marks, **(marks or {})}, **commit_fields
        )
        self._storage.create_text(self._note_path(version), json.dumps(asdict(commit)))
        self._head = commit


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, path).replace(rows, partition_by)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Return the current rows of the table at ``path``.

    The path may also point inside a table: to a partition, such as ``trips/outcome=kept``, or
    to one of several tables that were committed together.
    """
    parent = posixpath.dirname(path.rstrip("/"))
    candidates = (path, parent, posixpath.dirname(parent))
    tables = (
        Table(spark, root) for root in candidates if root.strip("/") and root[-1] != ":"
    )
    table = next((table for table in tables if table.exists), None)
    if table is None:
        raise FileNotFoundError(f"No table has been published at {path}")
    subpath = path.removeprefix(table.path).strip("/")
    if not subpath:
        return table.read()
    data_paths = (f"{folder}/{subpath}" for folder in table.folders)
    if not (existing_paths := list(filter(Storage(spark, path).exists, data_paths))):
        raise FileNotFoundError(f"{table.path} holds no {subpath}")
    return spark.read.parquet(*existing_paths)


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """``store`` several independent tables concurrently, each under its name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(store, df, f"{folder}/{name}") for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def write_plain(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write one table within a ``Table.replace_together`` block and read it back."""
    _write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet with one open writer per output partition to avoid Spark's per-task sort.

    A task only sorts its remaining rows if it exceeds the concurrent writer limit. A limit already
    set on the session takes precedence.
    """
    if not partition_by:
        rows.write.parquet(path)
        return
    spark = rows.sparkSession
    max_writers = spark.conf.get(
        _MAX_FILE_WRITERS_CONF, SQL_DEFAULTS[_MAX_FILE_WRITERS_CONF]
    )
    with session_setting(spark, _MAX_FILE_WRITERS_CONF, max_writers):
        rows.write.partitionBy(*partition_by).parquet(path)


def _parse_version(folder: str) -> str:
    return folder.partition("-")[0]
