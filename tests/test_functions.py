from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hailscope.functions import clock
from hailscope.functions.measures import duration_minutes
from hailscope.functions.numeric import normal_upper_tail
from hailscope.functions.text import MISSING_TOKENS, parse_time, token_to_null
from hailscope.period import Period
from tests.made_up import TIMESTAMP_STRINGS, at, create_df


def apply(spark, function, values, data_type):
    df = create_df(spark, ({"x": value} for value in values), f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Havana", "Pacific/Apia"]
)
def test_calendar_fields_ignore_session_time_zone(spark, set_option, zone):
    set_option("spark.sql.session.timeZone", zone)
    nonexistent_local_times = [
        "2024-03-10 02:30",
        "2024-03-10 00:30",
        "2011-12-30 12:00",
    ]
    times = [
        *map(at, nonexistent_local_times),
        at("1969-12-31 23:59:59.999999"),
        at("2024-01-08"),
    ]
    reference_impls = {
        clock.day_index: datetime.weekday,
        clock.is_weekend: lambda time: time.weekday() > 4,
        clock.hour_start: lambda time: time.replace(minute=0, second=0, microsecond=0),
        clock.month_start: lambda time: time.date().replace(day=1),
        clock.week_start: lambda time: time.date() - timedelta(days=time.weekday()),
    }
    for function, reference in reference_impls.items():
        assert apply(spark, function, times, "timestamp_ntz") == list(
            map(reference, times)
        )


def test_is_weekend_is_false_for_null_timestamp(spark):
    assert apply(spark, clock.is_weekend, [None], "timestamp_ntz") == [False]


def test_elapsed_counts_24_hours_on_dst_start_day(spark):
    def elapsed_hours(time):
        return clock.elapsed(
            clock.timestamp_ntz_literal(date(2024, 3, 10)), time, clock.HOUR
        )

    assert apply(spark, elapsed_hours, [at("2024-03-11")], "timestamp_ntz") == [24]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
@example([0, 59, 60, -1, -60, -61, 10_859, 10_860, -(2**63), 2**63 - 1])
def test_duration_minutes_matches_floor_division(spark, seconds):
    assert apply(spark, duration_minutes, seconds, "bigint") == [
        value // 60 for value in seconds
    ]


def test_parse_time_accepts_only_complete_valid_timestamps(spark):
    valid = [at(text.strip()) for text in TIMESTAMP_STRINGS[-3:]]
    assert (
        apply(spark, parse_time, TIMESTAMP_STRINGS, "string")
        == [None] * (len(TIMESTAMP_STRINGS) - 3) + valid
    )


def test_token_to_null_requires_exact_match(spark):
    names = ["Nan", "Unknown", " NA", "N/A ", " "]
    assert apply(spark, token_to_null, names, "string") == names
    assert set(apply(spark, token_to_null, MISSING_TOKENS, "string")) == {None}


def test_normal_upper_tail_is_accurate_for_extreme_z_scores(spark):
    z_scores = [-9.0, -1.0, 0.0, 1e-9, 1.96, 8.0, 30.0]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    assert apply(spark, normal_upper_tail, z_scores, "double") == pytest.approx(
        expected, 1e-11, 0
    )
    assert apply(spark, normal_upper_tail, [None], "double") == [None]


def test_period_day_counts_splits_and_validation():
    period = Period(date(2024, 1, 15), date(2024, 3, 1))
    assert (period.days, period.weekend_days, period.weekdays) == (46, 12, 34)
    assert [month.days for month in period.months()] == [17, 29]
    assert [week.start.day for week in period.last_weeks(2)] == [16, 23]
    with pytest.raises(ValueError, match="Holding out"):
        period.last_weeks(6)
    with pytest.raises(ValueError, match="must end after"):
        Period(period.start, period.start)
