"""Input schemas, required column validation and the exception raised for invalid input."""

from __future__ import annotations

from collections.abc import Iterable

# The Parquet reader resolves columns by name, widens integers and fills missing columns with null,
# so this schema is compatible with every known trip file layout.
TRIPS_SCHEMA = """
    operator_code string, base_code string, request_datetime timestamp_ntz,
    on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    pulocationid bigint, dolocationid bigint, trip_miles double, trip_time bigint,
    base_passenger_fare double, tolls double, tip_amount double, total_amount double,
    shared_request_flag string, airport_fee double
"""
FEED_SCHEMA = """
    message_id bigint, trip_ref bigint, received_at timestamp_ntz, voided boolean, base_code string,
    request_datetime string, pulocationid bigint, trip_miles double, trip_time bigint,
    base_passenger_fare double, remark string
"""
ZONES_SCHEMA = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)
WEATHER_SCHEMA = """
    reading_id bigint, borough string, observed_at timestamp_ntz,
    temperature_c double, precipitation_mm double, wind_kmh double
"""
HOLIDAYS_SCHEMA = "holiday_date date, holiday_name string"
EVENTS_SCHEMA = """
    listing_id bigint, locationid bigint, starts_at timestamp_ntz, ends_at timestamp_ntz,
    category string, expected_attendance bigint, description string
"""


class InputError(ValueError):
    """Raised when an input is missing a column, violates a key constraint or cannot be parsed."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` if any required column is missing. Matching is case-insensitive."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}")
