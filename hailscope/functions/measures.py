"""Column expressions for the three trip measures: distance, duration and fare."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from hailscope.functions.numeric import floor_div, is_finite

MILES = "trip_miles"
DURATION = "trip_duration"
FARE = "base_passenger_fare"
MEASURES = (MILES, DURATION, FARE)
MEASURE_PAIRS = tuple(combinations(MEASURES, 2))

# Columns required in every trip file.
CORE_TRIP_COLUMNS = ("request_datetime", "pulocationid", MILES, "trip_time", FARE)

SECONDS_PER_MINUTE = 60


def duration_minutes(seconds: Column) -> Column:
    """Convert metered seconds to whole minutes, rounding down: 59 gives 0 and -61 gives -2."""
    return floor_div(seconds, SECONDS_PER_MINUTE)


def measure(name: str) -> Column:
    """Return the named measure as a double, derived from the raw trip columns."""
    value = duration_minutes(col("trip_time")) if name == DURATION else col(name)
    return value.cast("double")


def all_finite() -> Column:
    """Return true if all three trip measures are finite."""
    return reduce(and_, (is_finite(measure(name)) for name in MEASURES))
