"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from hailscope.jobs import demand, feed, trips
from hailscope.jobs.exploration import explore
from hailscope.operators.profiling import preview
from hailscope.plans.catalog import load_expected_sql, discover_queries
from hailscope.sources import schemas
from hailscope.sources.schemas import InputError
from hailscope.sources.table import load
from hailscope.sources.trips import read_trips
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.event_log import recorded
from tests.made_up import NAN, create_df, make_message, trip, write
from tests.stopping import Stopped, stop_before_commit

JAN_8, FEB_2 = date(2024, 1, 8), date(2024, 2, 2)


@pytest.fixture
def monthly_files(spark, tmp_path):
    return [
        write(
            tmp_path / "jan.parquet",
            [trip(), trip(), trip(None), trip("2023-12-31", None)],
        ),
        write(tmp_path / "feb.parquet", [trip(), trip("2024-02-02", 999)]),
    ]


def test_ingest_partitions_by_request_month_and_is_idempotent(
    spark, monthly_files, zones, tmp_path, open_table
):
    for _ in range(2):
        assert trips.ingest(spark, monthly_files, zones, str(tmp_path)).count() == 6
    (data_dir,) = open_table("trips").folders
    months = sorted(
        path.name.split("=")[1] for path in Path(data_dir).glob("year_month=*")
    )
    assert months == [
        "2023-12-01",
        "2024-01-01",
        "2024-02-01",
        "__HIVE_DEFAULT_PARTITION__",
    ]


def test_ingested_table_round_trips_and_supports_partition_pruning(
    spark, odd_tables, tmp_path
):
    queries = discover_queries()
    data_dir = str(shutil.copytree(odd_tables, tmp_path / "data"))
    for _ in range(2):
        queries["trip_ingest"](spark, data_dir, output_dir=data_dir)
    ingested = read_trips(spark, f"{data_dir}/trips")
    assert ingested.count() == queries["union_months"](spark, data_dir).count()

    for name in ("filter_month", "trip_slice_export"):
        (tmp_path / name).mkdir()
        with recorded(spark, tmp_path / name) as event_log:
            row_count = queries[name](spark, data_dir, monthly_tables=["trips"]).count()
        scans = [node["metadata"] for node in event_log.operators() if node["metadata"]]
        assert any("month(year_month" in scan["PartitionFilters"] for scan in scans)
        assert row_count == queries[name](spark, data_dir).count()
    cleaned = queries["clean_trips"](spark, data_dir, monthly_tables=["trips"])
    assert_matches_sql(cleaned, load_expected_sql(queries["clean_trips"]), odd_tables)


def test_ingest_adds_missing_airport_fee_as_null_column(spark, odd_tables):
    ingested = discover_queries()["trip_ingest"](
        spark, odd_tables, monthly_tables=["trips_jan"]
    )
    assert dict(ingested.dtypes)["airport_fee"] == "double"
    assert set(collect_sorted_tuples(ingested, "airport_fee")) == {(None,)}


def test_ingest_rejects_duplicate_lookup_keys(spark, monthly_files, zones, tmp_path):
    with pytest.raises(InputError, match="repeated key"):
        trips.ingest(spark, monthly_files, zones.union(zones), str(tmp_path))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_monthly_files_merge_exactly_once_despite_interruption(
    spark, monthly_files, open_table, order
):
    first, second = (monthly_files[i] for i in order)
    assert demand.merge_monthly_file(spark, first, open_table())
    with stop_before_commit(), pytest.raises(Stopped):
        demand.merge_monthly_file(spark, second, open_table())
    retry_paths = (second, first, second)
    merged = [
        demand.merge_monthly_file(spark, path, open_table()) for path in retry_paths
    ]

    assert merged == [True, False, False]
    assert collect_sorted_tuples(open_table().read()) == [
        (JAN_8, 1, 3, 2),
        (FEB_2, 999, 1, 1),
    ]


def test_merge_rejects_modified_file_of_same_size(spark, monthly_files, open_table):
    demand.merge_monthly_file(spark, monthly_files[0], open_table())
    size = Path(monthly_files[0]).stat().st_size
    write(
        Path(monthly_files[0]), [trip(), trip(), trip(None), trip("2023-12-30", None)]
    )
    assert Path(monthly_files[0]).stat().st_size == size
    with pytest.raises(InputError, match="different file named jan"):
        demand.merge_monthly_file(spark, monthly_files[0], open_table())


def test_restatement_applies_feed_changes_and_is_idempotent(spark, open_table):
    ride_messages = [
        make_message(1, 7, "2024-02-03", "2024-02-02 10:00:00"),
        make_message(2, 8, "2024-02-03", "2024-01-08 10:00:00"),
    ]
    void_message = make_message(3, 7, "2024-02-04", None, voided=True)

    def restate(messages):
        return collect_sorted_tuples(
            demand.publish_feed_demand(
                create_df(spark, messages, schemas.FEED_SCHEMA), open_table()
            )
        )

    demand.publish_file_demand(create_df(spark, [trip()]), open_table())
    assert (
        restate(ride_messages)
        == restate(ride_messages)
        == [(JAN_8, 1, 1, 2), (FEB_2, 0, 1, 1)]
    )
    assert restate([*ride_messages, void_message]) == [(JAN_8, 1, 1, 2)]


def test_malformed_messages_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, open_table
):
    # The second timestamp is deliberately malformed.
    raw_timestamps = ["2024-01-05T10:00:00", " 05/01/2024 ", "  ", None]
    rows = [
        make_message(message_id, 1, "2024-01-06", text)
        for message_id, text in enumerate(raw_timestamps)
    ]
    feed_df = create_df(spark, rows * 2, schemas.FEED_SCHEMA)

    with pytest.raises(InputError, match="Message 1 "):
        feed.load_messages(feed_df, str(tmp_path), strict=True)
    assert not open_table("feed_messages").exists

    feed.load_messages(feed_df, str(tmp_path))
    valid_df = open_table("feed_messages").read()
    quarantine_df = open_table("feed_quarantine").read()
    assert collect_sorted_tuples(valid_df, "message_id", "status") == [
        (0, "ok"),
        (2, "missing"),
        (3, "missing"),
    ]
    assert collect_sorted_tuples(quarantine_df, "message_id", "request_text") == [
        (1, raw_timestamps[1])
    ]


def test_only_newer_message_restores_voided_ride(spark, open_table):
    def apply_messages(*messages):
        feed.apply_batch(create_df(spark, messages, schemas.FEED_SCHEMA), open_table())
        return collect_sorted_tuples(
            feed.get_current_rides(open_table()), "message_id", "trip_miles"
        )

    initial_message = make_message(5, 1, "2024-01-02", None)
    assert apply_messages(initial_message) == [(5, 3.0)]
    assert apply_messages(make_message(6, 1, "2024-01-02", None, voided=True)) == []
    assert apply_messages(initial_message, make_message(9, 1, "2024-01-01", None)) == []
    newer_message = make_message(2, 1, "2024-01-03", None, trip_miles=None)
    assert apply_messages(newer_message) == apply_messages(newer_message) == [(2, None)]


def test_cleaning_partitions_trips_by_outcome_without_sorting(
    plain_spark, odd_tables, tmp_path
):
    query = discover_queries()["clean_trips"]
    with recorded(plain_spark, tmp_path) as event_log:
        cleaned = query(plain_spark, odd_tables)
    assert event_log.sorts_by("outcome") == 0
    assert (
        plain_spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    )
    assert_matches_sql(cleaned, load_expected_sql(query), odd_tables)


def test_exploration_writes_trips_without_sorting(plain_spark, odd_tables, tmp_path):
    query = discover_queries()["trip_exploration_run"]
    with recorded(plain_spark, tmp_path) as event_log:
        metrics = query(plain_spark, odd_tables)
    assert event_log.sorts_by("outcome") == 0
    assert_matches_sql(metrics, load_expected_sql(query), odd_tables)


def test_exploration_reads_few_rows_beyond_four_full_scans(spark, odd_tables, tmp_path):
    january_trips = [
        trip(f"2024-01-0{day}", trip_miles=99.0 if day < 4 else 3.0)
        for day in range(1, 10)
    ]
    paths = [
        write(tmp_path / "jan.parquet", january_trips),
        write(tmp_path / "feb.parquet", [trip("2024-02-02")] * 5000),
    ]
    with recorded(spark, tmp_path) as event_log:
        explore(spark, paths, f"{odd_tables}/zones.parquet", str(tmp_path))
    assert event_log.rows_read < 4.2 * 5000
    stored_preview = load(spark, f"{tmp_path}/exploration/preview")
    assert collect_sorted_tuples(stored_preview) == collect_sorted_tuples(
        preview(read_trips(spark, *paths))
    )


def test_exploration_counts_and_previews_duplicates_and_null_timestamps(
    spark, odd_tables, tmp_path
):
    invalid_trips = [
        trip(trip_miles=NAN),
        trip(None, trip_time=None),
        trip(base_passenger_fare=0.0),
    ]
    path = write(
        tmp_path / "jan.parquet",
        [trip(), trip(zone=None), trip(None), *invalid_trips] * 2,
    )
    metrics = explore(spark, [path], f"{odd_tables}/zones.parquet", str(tmp_path))
    row_counts = collect_sorted_tuples(
        metrics.filter("section = 'rows'"), "item", "value"
    )
    assert row_counts == [("c1", 10), ("c2", 8), ("c3", 6), ("raw", 12)]
    stored_preview = load(spark, f"{tmp_path}/exploration/preview")
    assert_same_rows(
        stored_preview.toArrow(), preview(read_trips(spark, path)).toArrow()
    )
