from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hailscope.functions.measures import CORE_TRIP_COLUMNS
from hailscope.jobs.zones import load_lookup
from hailscope.plans.catalog import discover_queries
from hailscope.sources.schemas import InputError
from hailscope.sources.table import load
from hailscope.sources.trips import TripFiles, read_trips
from hailscope.sources.zones import read_zones
from tests.comparing import get_physical_plan, collect_sorted_tuples
from tests.made_up import CORE_SCHEMA, ZONES, create_arrow_table, at, trip, write

HEADER = "LocationID,Borough,Zone,service_zone\n"


def test_merges_schemas_by_name_in_one_scan_and_keeps_duplicates(spark, tmp_path):
    drifted_schema = (
        "airport_fee double, Trip_Time int, base_passenger_fare float, trip_miles double, "
        "PULocationID int, request_datetime timestamp_ntz"
    )
    first_path = write(tmp_path / "a.parquet", [trip(), trip()])
    row = trip(airport_fee=2.5, Trip_Time=600, PULocationID=1)
    trips = read_trips(
        spark, first_path, write(tmp_path / "b.parquet", [row], drifted_schema)
    )

    assert trips.columns == [*CORE_TRIP_COLUMNS, "airport_fee"]
    assert dict(trips.dtypes)["trip_time"] == "bigint"
    assert collect_sorted_tuples(trips) == [
        (*trip().values(), fee) for fee in (None, None, 2.5)
    ]
    assert "Union" not in get_physical_plan(trips)


def test_directory_with_mixed_schemas_keeps_all_columns(spark, tmp_path):
    int_schema = (
        CORE_SCHEMA.replace("trip_time bigint", "trip_time int")
        + ", airport_fee double"
    )
    string_schema = CORE_SCHEMA.replace("timestamp_ntz", "string") + ", tolls double"
    write(tmp_path / "a.parquet", [trip()])
    write(tmp_path / "late 100% [b]" / "b.parquet", [trip(airport_fee=2.5)], int_schema)
    assert collect_sorted_tuples(read_trips(spark, str(tmp_path)), "airport_fee") == [
        (None,),
        (2.5,),
    ]

    write(
        tmp_path / "c.parquet",
        [trip(request_datetime="2024-01-08 09:00", tolls=1.0)],
        string_schema,
    )
    actual = collect_sorted_tuples(
        read_trips(spark, str(tmp_path)), *CORE_TRIP_COLUMNS, "airport_fee", "tolls"
    )
    assert actual == [
        (*trip().values(), *fees) for fees in ((None, None), (None, 1.0), (2.5, None))
    ]

    assert read_trips(spark, f"{tmp_path}/*.parquet").count() == 2

    write(tmp_path / "z.parquet", [trip()], "trip_miles double")
    with pytest.raises(InputError, match="lacks the column"):
        read_trips(spark, str(tmp_path))


@pytest.mark.parametrize(
    "stored_as", [pa.timestamp("ns"), pa.timestamp("us", "UTC"), pa.string()]
)
def test_normalizes_request_times_to_timestamp_ntz(spark, tmp_path, stored_as):
    times = [None, at("1969-12-31 23:59:59.999999"), at("2024-03-10 02:30:00.25")]
    table = create_arrow_table(map(trip, times), CORE_SCHEMA)
    drifted_path = tmp_path / "other.parquet"
    pq.write_table(
        table.set_column(0, "request_datetime", table[0].cast(stored_as)), drifted_path
    )
    standard_path = write(tmp_path / "usual.parquet", [trip("2025-01-01")])

    actual = collect_sorted_tuples(
        read_trips(spark, str(drifted_path), standard_path), "request_datetime"
    )
    assert actual == [(time,) for time in (*times, at("2025-01-01"))]


def test_malformed_timestamp_string_raises(spark, tmp_path):
    string_schema = CORE_SCHEMA.replace("timestamp_ntz", "string")
    path = write(tmp_path / "a.parquet", [trip(request_datetime="soon")], string_schema)
    with pytest.raises(PySparkException, match="Unreadable request_datetime: soon"):
        read_trips(spark, path).collect()


@pytest.mark.parametrize("column", CORE_TRIP_COLUMNS)
def test_rejects_file_missing_core_column(spark, tmp_path, column):
    invalid_path = tmp_path / "broken.parquet"
    pq.write_table(
        create_arrow_table([trip()], CORE_SCHEMA).drop_columns(column), invalid_path
    )
    with pytest.raises(InputError, match=f"broken.parquet lacks .* {column}"):
        read_trips(
            spark, write(tmp_path / "whole.parquet", [trip()]), str(invalid_path)
        )


def test_queries_support_table_selection_and_strict_timestamp_parsing(
    spark, odd_tables
):
    queries = discover_queries()
    assert (
        "airport_fee"
        in queries["scan_trips"](spark, odd_tables, table="trips_feb").columns
    )
    with pytest.raises(InputError, match="malformed request time"):
        queries["request_timestamp"](spark, odd_tables, strict=True)


def test_rejects_duplicate_file_names(spark, tmp_path):
    paths = [
        write(tmp_path / year / "jan.parquet", [trip()]) for year in ("2023", "2024")
    ]
    with pytest.raises(InputError, match="different names"):
        read_trips(spark, *paths)


def test_tags_uniquely_identify_duplicate_rows(spark, tmp_path):
    paths = [
        write(tmp_path / name, [trip()] * 50) for name in ("a.parquet", "b.parquet")
    ]
    assert TripFiles(spark, paths).tagged().distinct().count() == 100


def test_lookup_round_trips_through_csv_except_null_tokens(spark, tmp_path):
    def format_csv_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    extra_zones = [
        (11, " West ", "back\\slash\\", "#hash"),
        (12, "x" * 30_000, " ", "nan"),
    ]
    path = tmp_path / "zones.csv"
    lines = (
        ",".join(map(format_csv_field, zone)) + "\n" for zone in ZONES + extra_zones
    )
    path.write_text(HEADER + "".join(lines), encoding="utf-8")
    load_lookup(spark, str(path), str(tmp_path))

    null_tokens = ("N/A", "NA", "", "null", "nan")
    expected = [
        tuple(None if value in null_tokens else value for value in zone)
        for zone in ZONES + extra_zones
    ]
    assert collect_sorted_tuples(load(spark, str(tmp_path / "zones"))) == expected


def test_accepts_csv_columns_in_any_order(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        b"Zone,Note,service_zone,LocationID,Borough\r\nMill ,x,Outer,7,North\r\n"
    )
    assert collect_sorted_tuples(read_zones(spark, str(path))) == [
        (7, "North", "Mill ", "Outer")
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("LocationID,Borough,service_zone\n1,North,Outer\n", "lacks the column.* Zone"),
        (HEADER + "1,North,A,Outer\n1,South,B,Outer\n", "repeated key 1"),
        (HEADER + ",North,A,Outer\n", "null or unreadable key"),
        (HEADER + "one,North,A,Outer\n", "null or unreadable key"),
    ],
)
def test_rejects_invalid_lookup(spark, tmp_path, text, complaint):
    path = tmp_path / "zones.csv"
    path.write_text(text)
    with pytest.raises(InputError, match=complaint):
        load_lookup(spark, str(path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
