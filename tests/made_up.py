"""Small synthetic test datasets. Many rows are intentionally invalid."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailscope.sources import schemas

START = datetime(2024, 1, 1)
NAN, INF = math.nan, math.inf

CORE_SCHEMA = (
    "request_datetime timestamp_ntz, pulocationid bigint, trip_miles double, trip_time bigint, "
    "base_passenger_fare double"
)

ZONES = [
    (1, "North", "Airport", "Airfield"),
    (2, "North", "Mill, Lower", "Outer"),
    (3, "South", "Mill, Lower", "Outer"),
    (4, "South", 'The "Docks"\nEast ', None),
    (5, "N/A", "Côte", "Outer"),
    (6, "Unknown", "NA", ""),
    (7, "north", "Nan", "Outer"),
    (8, None, None, "null"),
    (9, "East", "Never used", "Outer"),
    (10, "East", "Used once", "Outer"),
]

# Request timestamps for parsing tests; only the last three are valid.
TIMESTAMP_STRINGS = [
    None,
    "",
    "   ",
    "pending",
    "2024-02-30 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05T10:0",
    "2024-01-05",
    "2024-01-05T10:00:00Z",
    "05/01/2024 10:00",
    "2024-1-5 10:00:00",
    "2024-01-05 10:00:00.",
    "2024-01-05 10:00:00.1234567",
    "\t2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "٢٠٢٤-01-05 10:00:00",
    "0000-01-05 10:00:00",
    " 2024-01-05T10:00:00.000001  ",
    "2024-03-10 02:30:00",
    "2024-02-29 23:59:59.5",
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str = CORE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write(path: Path, rows: Iterable[Mapping], schema: str = CORE_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def trip(
    time: str | datetime | None = "2024-01-08 09:00", zone: int | None = 1, **changes
) -> dict:
    """Build a trip record with valid defaults, overriding any fields given in ``changes``."""
    return {
        "request_datetime": at(time) if isinstance(time, str) else time,
        "pulocationid": zone,
        "trip_miles": 3.0,
        "trip_time": 600,
        "base_passenger_fare": 12.0,
    } | changes


def make_message(
    msg_id: int, ride_id: int, received_time: str, text: str | None, zone=1, **changes
) -> dict:
    fields = {
        "message_id": msg_id,
        "trip_ref": ride_id,
        "received_at": at(received_time),
    }
    return trip(zone=zone) | fields | {"request_datetime": text} | changes


def make_zone_rows() -> list[dict]:
    columns = ("locationid", "borough", "zone_name", "service_zone")
    return [dict(zip(columns, zone, strict=True)) for zone in ZONES]


def create_hourly_series_df(
    spark: SparkSession, counts_by_zone: Mapping[int, np.ndarray]
) -> DataFrame:
    """Create an hourly time series from per-zone trip counts, starting on a Monday."""
    rows = (
        {
            "locationid": zone,
            "hour_start": START + timedelta(hours=hour),
            "trips": int(count),
        }
        for zone, counts in counts_by_zone.items()
        for hour, count in enumerate(counts)
    )
    return create_df(
        spark, rows, "locationid bigint, hour_start timestamp_ntz, trips bigint"
    )


def write_edge_case_tables(folder: Path, trips_per_file: int = 900) -> str:
    """Write all input tables with boundary values, infinities, a skewed zone key and many duplicates."""
    rng = random.Random(5)
    january, february = (
        [_make_edge_case_trip(rng) for _ in range(trips_per_file)] for _ in range(2)
    )
    if trips_per_file:
        january += [trip("2024-01-17 12:00", 2)] * 400 + [trip("2024-01-20 03:00", 10)]
        february += january[:30] + february[:20] + [trip("2024-01-17 12:00", 2)] * 400
    column_defs = [column.strip() for column in schemas.TRIPS_SCHEMA.split(",")]
    drifted_schema = ", ".join(reversed(column_defs)).replace(
        "trip_time bigint", "trip_time int"
    )
    write(folder / "trips_jan.parquet", january, ", ".join(column_defs[:-1]))
    write(folder / "trips_feb.parquet", february, drifted_schema)
    write(folder / "zones.parquet", make_zone_rows(), schemas.ZONES_SCHEMA)
    write(
        folder / "trip_feed.parquet",
        make_edge_case_messages(trips_per_file // 2),
        schemas.FEED_SCHEMA,
    )
    write(
        folder / "weather_readings.parquet",
        _make_edge_case_readings(rng),
        schemas.WEATHER_SCHEMA,
    )
    write(
        folder / "venue_events.parquet",
        _make_edge_case_events(rng),
        schemas.EVENTS_SCHEMA,
    )
    holidays = [
        date(2024, 1, 22),
        date(2024, 1, 22),
        date(2024, 2, 26),
        date(2023, 12, 25),
        None,
    ]
    write(
        folder / "holidays.parquet",
        ({"holiday_date": day} for day in holidays),
        schemas.HOLIDAYS_SCHEMA,
    )
    return str(folder)


def make_edge_case_messages(count: int) -> list[dict]:
    """Build out-of-order messages with duplicates, ``received_at`` ties and one frequently updated ride."""
    rng = random.Random(11)
    messages = []
    for message_id in range(count):
        received_at = START + timedelta(
            hours=rng.randrange(-2, 66) * 24 + rng.randrange(2)
        )
        delay = timedelta(seconds=rng.choice([-60, 600, 7200, 7200.000001, 200_000]))
        request_time_str = (
            rng.choice(TIMESTAMP_STRINGS)
            if rng.random() < 0.3
            else str(received_at - delay)
        )
        ride_id = rng.choice([0, rng.randrange(120), rng.randrange(120)])
        voided = rng.choice([True, None, False, False, False])
        fields = {
            "message_id": message_id,
            "trip_ref": ride_id,
            "received_at": received_at,
            "voided": voided,
        }
        messages.append(
            _make_edge_case_trip(rng) | fields | {"request_datetime": request_time_str}
        )
    deliveries = messages + messages[::5] + messages[:1] * 50
    rng.shuffle(deliveries)
    return deliveries


def _make_edge_case_trip(rng: random.Random) -> dict:
    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    request_time = START + timedelta(microseconds=rng.randrange(60 * 86_400 * 10**6))
    miles = round(rng.lognormvariate(1, 0.8), 2)
    seconds = rng.randrange(60, 3000)
    pickup_time = request_time + timedelta(
        seconds=sample_value(rng.uniform(0, 900), 0, -0.5, -300)
    )
    elapsed = timedelta(
        seconds=seconds + sample_value(0, 60, -60, 60.000001, 61, -9000)
    )
    boundary_times = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-02-01",
        "2024-03-01",
        "2023-01-07",
    ]
    boundary_times += [
        "2024-02-29 23:59:59.999999",
        "2024-03-10 02:30",
        "1969-12-31 23:30:10",
    ]
    return {
        "base_code": sample_value(rng.choice("AB"), None, "", "a", "A "),
        "request_datetime": sample_value(request_time, None, *map(at, boundary_times)),
        "pickup_datetime": sample_value(pickup_time, None),
        "dropoff_datetime": sample_value(pickup_time + elapsed, None),
        "dolocationid": sample_value(rng.randrange(1, 9), None, 999),
        "pulocationid": sample_value(
            rng.choice([1, 1, 1, *range(1, 9)]), None, 0, 999, -(2**40)
        ),
        "trip_miles": sample_value(
            miles, None, NAN, INF, -INF, 0.0, -0.0, -1.0, 15.0, 49.999, 50.0, 9e9
        ),
        "trip_time": sample_value(
            seconds, None, 0, -1, -61, 59, 1800, 10_859, 10_860, 2**31 - 1
        ),
        "base_passenger_fare": sample_value(
            round(4 + 2 * miles + seconds / 120, 2),
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -5.0,
            149.99,
            150.0,
        ),
        "tolls": sample_value(0.0, None, NAN),
        "airport_fee": sample_value(0.0, None, NAN, 2.75),
        "shared_request_flag": sample_value("N", None, " ", "N/A"),
    }


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(minutes=20),
        timedelta(microseconds=1),
    ]

    def sample_timestamp() -> datetime:
        return START + timedelta(hours=rng.randrange(-5, 1445)) + rng.choice(offsets)

    return [
        {
            "reading_id": reading_id,
            "borough": rng.choice(
                ["North", "North", "South", "East", "N/A", "Elsewhere", None]
            ),
            "observed_at": sample_timestamp() if reading_id % 97 else None,
            "temperature_c": rng.choice([None, NAN, INF, *range(-5, 15)]),
            "precipitation_mm": rng.choice(
                [None, NAN, INF, -0.1, 0.0, 0.0, 0.0, 0.4, 2.0]
            ),
            "wind_kmh": rng.choice([None, NAN, 5.0, 20.0]),
        }
        for reading_id in range(4000)
    ]


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    events = []
    for listing_id in range(120):
        starts_at = START + timedelta(minutes=30 * rng.randrange(-600, 3100))
        ends_at = starts_at + timedelta(
            hours=rng.choice([-1, 0, 0.25, 0.5, 2, 3.5, 500, 100_000])
        )
        events.append(
            {
                "listing_id": listing_id,
                "locationid": rng.choice([1, 1, 2, 9, 999, None]),
                "starts_at": None if listing_id % 31 == 0 else starts_at,
                "ends_at": None if listing_id % 37 == 1 else ends_at,
                "expected_attendance": rng.choice([None, 0, 500, 2**31 - 1]),
            }
        )
    return events
