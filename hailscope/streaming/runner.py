"""Helpers for reading file streams and processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailscope.sources.files import Storage
from hailscope.sources.table import CommitMarkers, Table

BatchHandler = Callable[[DataFrame, int], None]

BATCH_BYTES_PER_CORE = 128 * 2**20
MIN_BACKLOG_BATCHES = 3

_BATCH_MARKER_KEY = "batch"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    polling: bool = False,
) -> DataFrame:
    """Stream the Parquet files under a folder or glob, using an explicit schema.

    Batch size is limited by ``bytes_per_batch`` if given, otherwise by ``files_per_batch``.
    If neither is set, ``default_batch_bytes`` applies.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if bytes_per_batch is None and files_per_batch is None:
        bytes_per_batch = default_batch_bytes(spark, path, polling)
    if bytes_per_batch is not None:
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def default_batch_bytes(spark: SparkSession, path: str, polling: bool = False) -> int:
    """Return a batch size that keeps every core busy, since each batch has seconds of overhead.

    An ``availableNow`` stream splits even a small backlog into a few batches, so an interruption
    does not lose all progress. A ``polling`` stream cannot know its input size in advance.
    """
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if polling:
        return max_bytes
    backlog_batch_bytes = (
        Storage(spark, path).size_of_matches(path) // MIN_BACKLOG_BATCHES
    )
    return max(1, min(max_bytes, backlog_batch_bytes))


def run(
    stream: DataFrame, handler: BatchHandler, table: Table, every: str | None = None
) -> None:
    """Pass each micro-batch's new or updated rows to ``handler``, checkpointing under ``table``.

    Without ``every``, this returns once all available files are processed. With a trigger interval
    such as ``"1 minute"``, it polls for new files until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(handler)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table already contains a batch, which Spark may replay after a restart."""
    return table.marks.get(_BATCH_MARKER_KEY, -1) >= batch_id


def batch_marker(batch_id: int) -> CommitMarkers:
    """Return the marker to commit with a batch's rows, as checked by ``is_batch_committed``."""
    return {_BATCH_MARKER_KEY: batch_id}
