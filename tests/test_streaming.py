"""Streaming results must match batch results regardless of batching, arrival order or restarts."""

from __future__ import annotations

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hailscope.plans.catalog import load_expected_sql
from hailscope.plans.streams import queries
from hailscope.sources import schemas
from hailscope.streaming import runner
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.event_log import recorded
from tests.made_up import make_message, trip, write
from tests.stopping import stop_before_commit

STREAMED_TABLES = {
    queries.stream_zone_hour_demand: ["trips_feb", "trips_jan"],
    queries.stream_sliding_borough_demand: ["trips_feb", "trips_jan"],
    queries.stream_clean_trips: ["trips_feb", "trips_jan"],
    queries.stream_surge_alerts: ["trips_feb"],
    queries.stream_feed_quality: ["trip_feed"],
    queries.stream_corrected_demand: ["trip_feed"],
}


@pytest.fixture
def folders(tmp_path, set_option):
    set_option("spark.sql.shuffle.partitions", 2)
    (tmp_path / "inbox").mkdir()
    return {"inbox": str(tmp_path / "inbox"), "output_dir": str(tmp_path)}


@pytest.fixture
def many_files(odd_tables, tmp_path):
    """Create a data directory where each monthly table has six identical two-trip files."""
    for name in ("trips_jan", "trips_feb"):
        for index in range(6):
            path = tmp_path / "data" / f"{name}.parquet" / f"{index}.parquet"
            write(path, [trip(), trip(trip_miles=99.0)])
    shutil.copy(f"{odd_tables}/zones.parquet", tmp_path / "data")
    return str(tmp_path / "data")


def split_into_four_batches(data_dir, table_names):
    for name in table_names:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        step = 4 // len(table_names)
        yield from (
            table.take(list(range(offset, len(table), step))) for offset in range(step)
        )


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_stream_handles_restarts_replays_and_late_files(
    spark, odd_tables, folders, tmp_path, query
):
    *initial_batches, late_batch = split_into_four_batches(
        odd_tables, STREAMED_TABLES[query]
    )
    for index, batch in enumerate(initial_batches):
        pq.write_table(batch, tmp_path / "inbox" / f"{index}.parquet")

    with stop_before_commit(2), pytest.raises(StreamingQueryException, match="Stopped"):
        query(spark, odd_tables, **folders)
    query(spark, odd_tables, **folders)

    # Simulate a crash after the last batch was written but before Spark's checkpoint commit.
    (commit_file,) = tmp_path.glob("*/_checkpoint/commits/2")
    commit_file.unlink()
    commit_file.with_name(".2.crc").unlink(missing_ok=True)
    pq.write_table(late_batch, tmp_path / "inbox" / "late.parquet")
    os.utime(tmp_path / "inbox" / "late.parquet", (1e9, 1e9))

    assert_matches_sql(
        query(spark, odd_tables, **folders), load_expected_sql(query), odd_tables
    )


def test_correction_retracts_ride_from_previous_count(
    spark, odd_tables, folders, tmp_path
):
    def ingest(*messages):
        path = tmp_path / "inbox" / f"{messages[0]['message_id']}.parquet"
        write(path, messages, schemas.FEED_SCHEMA)
        return collect_sorted_tuples(
            queries.stream_corrected_demand(spark, odd_tables, **folders)
        )

    assert ingest(make_message(1, 7, "2024-01-06", "2024-01-05 10:00:00")) == [
        (1, date(2024, 1, 5), 1)
    ]
    correction = make_message(2, 7, "2024-01-07", "2024-01-04 10:00:00", zone=2)
    assert ingest(correction, correction) == [(2, date(2024, 1, 4), 1)]
    assert (
        ingest(
            make_message(3, 7, "2024-01-08", "2024-01-04 10:00:00", voided=True),
            correction,
        )
        == []
    )


@pytest.mark.parametrize(
    ("setting", "batches"),
    [({}, 4), ({"files_per_batch": 3}, 2), ({"bytes_per_batch": 2**30}, 1)],
)
def test_batches_respect_size_options_and_are_read_once(
    spark, odd_tables, folders, tmp_path, open_table, setting, batches
):
    for index in range(4):
        write(
            tmp_path / "inbox" / f"{index}.parquet",
            [trip(), trip(trip_miles=99.0)] * 500,
        )
    with recorded(spark, tmp_path) as metrics:
        routed_trips = queries.stream_clean_trips(
            spark, odd_tables, **folders, **setting
        )
    assert len(open_table("live_trips").folders) == batches
    assert routed_trips.count() == 4000 <= metrics.rows_read < 5000


def test_zone_hour_demand_batches_small_files(spark, many_files, tmp_path, open_table):
    counts = queries.stream_zone_hour_demand(
        spark, many_files, output_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(counts, "trips") == [(24,)]
    assert len(open_table("live_zone_hours").folders) == 3


def test_borough_windows_are_not_rewritten_per_file(
    spark, many_files, tmp_path, open_table
):
    windows = queries.stream_sliding_borough_demand(
        spark, many_files, output_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(windows, "trips") == [(24,)] * 4
    assert len(open_table("live_borough_spans").superseded_folders) == 2


def test_clean_trips_batches_small_files_without_sorting(
    plain_spark, many_files, tmp_path, open_table
):
    with recorded(plain_spark, tmp_path) as metrics:
        routed_trips = queries.stream_clean_trips(
            plain_spark, many_files, output_dir=str(tmp_path)
        )
    assert collect_sorted_tuples(routed_trips.groupBy("outcome").count()) == [
        ("distance", 12),
        ("kept", 12),
    ]
    assert metrics.sorts_by("outcome") == 0
    assert len(open_table("live_trips").folders) == 3


def test_default_batch_size_is_bounded_and_polling_ignores_backlog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 100)
    max_bytes = 100 * spark.sparkContext.defaultParallelism
    for backlog_bytes, expected_bytes in (
        (0, 1),
        (90, 30),
        (50 * max_bytes, max_bytes),
    ):
        (tmp_path / "waiting").write_bytes(bytes(backlog_bytes))
        assert runner.default_batch_bytes(spark, str(tmp_path)) == expected_bytes
        assert (
            runner.default_batch_bytes(spark, str(tmp_path), polling=True) == max_bytes
        )


def test_feed_quality_stream_uses_no_state_store(spark, odd_tables, tmp_path):
    queries.stream_feed_quality(spark, odd_tables, output_dir=str(tmp_path))
    assert (tmp_path / "feed_quality" / "_checkpoint" / "commits").exists()
    assert not list(tmp_path.glob("*/_checkpoint/state"))


def test_polling_stream_processes_new_files_until_stopped(
    spark, odd_tables, folders, tmp_path, open_table
):
    staged_path = write(tmp_path / "draft.parquet", [trip(), trip()])
    with ThreadPoolExecutor(1) as pool:
        query = queries.stream_zone_hour_demand
        future = pool.submit(query, spark, odd_tables, every="1 second", **folders)
        try:
            wait_until(lambda: spark.streams.active or future.done())
            os.link(staged_path, tmp_path / "inbox" / "new.parquet")
            wait_until(lambda: open_table("live_zone_hours").exists or future.done())
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
        assert collect_sorted_tuples(future.result(), "trips") == [(2,)]


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)
