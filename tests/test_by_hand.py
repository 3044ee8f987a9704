"""Check query results against values computed by hand or with NumPy and pandas, without SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import xxhash64

from hailscope.functions.measures import CORE_TRIP_COLUMNS, MEASURES
from hailscope.operators import audits, effects, features, supply, weather
from hailscope.period import Period
from hailscope.plans.catalog import discover_queries
from hailscope.plans.study import Study
from hailscope.sources import schemas
from tests.comparing import collect_sorted_tuples
from tests.made_up import NAN, START, at, create_df, create_hourly_series_df, trip

ZONE_NAMES = {
    1: "Airport",
    2: "Mill, Lower",
    3: "Mill, Lower",
    4: 'The "Docks"\nEast ',
    5: "Côte",
}
ZONE_NAMES |= {7: "Nan", 9: "Never used", 10: "Used once"}
HOURS = pd.date_range(START, periods=1440, freq="h")
TOLERANCES = {"rtol": 1e-7, "atol": 1e-9}


@pytest.fixture(scope="module")
def run(spark, odd_tables):
    def run_query(name, *index_cols):
        result = discover_queries()[name](spark, odd_tables).toArrow().to_pandas()
        return result.set_index(list(index_cols)).sort_index() if index_cols else result

    return run_query


@pytest.fixture(scope="module")
def trips(odd_tables):
    monthly_trips = [
        pd.read_parquet(f"{odd_tables}/trips_{month}.parquet")
        for month in ("jan", "feb")
    ]
    all_trips = pd.concat(monthly_trips, ignore_index=True)
    return all_trips.assign(
        trip_duration=all_trips.trip_time // 60,
        zone_name=all_trips.pulocationid.map(ZONE_NAMES),
    )


@pytest.fixture(scope="module")
def clean(trips):
    return trips.query(
        "trip_miles < 50 and trip_duration <= 180 and 0 < base_passenger_fare < 150"
    )


@pytest.fixture(scope="module")
def finite(clean):
    return clean[np.isfinite(clean.trip_miles)]


@pytest.fixture(scope="module")
def hourly(trips):
    """Return trip counts by hour (rows) and zone (columns)."""
    counts = pd.crosstab(trips.request_datetime.dt.floor("h"), trips.pulocationid)
    return counts.reindex(index=HOURS, columns=range(1, 11), fill_value=0)


def normal_survival_function(z):
    return math.erfc(z / math.sqrt(2)) / 2


def test_pair_grid(run, finite):
    named_zone_trips = finite.dropna(subset="zone_name")
    expected = {}
    for zone_name, zone_trips in named_zone_trips.groupby("zone_name"):
        for x, y in combinations(MEASURES, 2):
            ranges = [
                (named_zone_trips[axis].min(), named_zone_trips[axis].max())
                for axis in (x, y)
            ]
            bin_counts = np.histogram2d(zone_trips[x], zone_trips[y], 50, ranges)[0]
            expected |= {
                (zone_name, x, y, i, j): bin_counts[i, j]
                for i, j in np.argwhere(bin_counts)
            }
    grid = run("pair_grid", "zone_name", "x_name", "y_name", "x_bin", "y_bin")
    assert grid.n.to_dict() == expected


def test_zone_density(run, finite):
    named_zone_trips = finite.dropna(subset="zone_name")
    curves = run("zone_density", "zone_name", "measure", "grid_index")
    assert len(curves) == 5 * 3 * 200
    for (zone_name, measure), curve in curves.groupby(level=[0, 1]):
        values = named_zone_trips.loc[
            named_zone_trips.zone_name == zone_name, measure
        ].to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        kernels = np.exp(
            -(((grid[:, None] - values) / bandwidth) ** 2) / 2
        ) / math.sqrt(2 * math.pi)
        assert_allclose(curve.x, grid, **TOLERANCES)
        assert_allclose(
            curve.density,
            kernels.sum(axis=1) / bandwidth / len(named_zone_trips),
            **TOLERANCES,
        )


def test_null_profile(run, trips):
    expected = trips.drop(columns=["trip_duration", "zone_name"]).isna().sum().to_dict()
    calendar_cols = ("hour_of_day", "day_of_week", "request_date")
    calendar_null_counts = dict.fromkeys(calendar_cols, expected["request_datetime"])
    profile = run("null_profile", "column_name")
    assert profile.missing.to_dict() == expected | calendar_null_counts | {"weekend": 0}
    assert set(profile.total_rows) == {len(trips)}


def test_previews(run, trips, clean):
    core_cols = list(CORE_TRIP_COLUMNS)
    narrow, wide = (
        run(query, "stage", "position")
        for query in ("preview_rows", "full_width_previews")
    )
    cases = [
        (narrow, "raw", trips, 5),
        (narrow, "clean", clean, 5),
        (wide, "clean", clean, 1),
    ]
    cases += [(wide, "trips", trips, 5), (wide, "joined", trips, 5)]
    for preview, stage, source, row_count in cases:
        expected = source.sort_values(core_cols).head(row_count)
        assert list(preview.loc[stage].request_datetime) == list(
            expected.request_datetime
        )
        assert_allclose(preview.loc[stage, core_cols[1:]], expected[core_cols[1:]])
    assert list(wide.loc["zones"].zone_name) == [
        ZONE_NAMES[zone] for zone in range(1, 6)
    ]


def test_daily_summaries(run, trips):
    daily_counts = trips.request_datetime.dt.floor("D").value_counts()
    assert_allclose(run("daily_demand_summary").iloc[0], daily_counts.describe())
    expected = [
        daily_counts[daily_counts.index.month == month].describe() for month in (1, 2)
    ]
    assert_allclose(run("daily_demand_summary_by_month", "month_of_year"), expected)


def test_top_pickup_zones(run, trips):
    ranked_zones = sorted(
        trips.pulocationid.value_counts().items(), key=lambda pair: (-pair[1], pair[0])
    )
    top_zones = run("top_pickup_zones", "position")
    actual = list(zip(top_zones.pulocationid, top_zones.trips, top_zones.zone_name))
    assert actual == [
        (zone, count, ZONE_NAMES.get(zone)) for zone, count in ranked_zones[:10]
    ]


def test_zone_route_matrix(run, trips, finite):
    route_cols = ["pulocationid", "dolocationid"]
    matrix = run("zone_route_matrix", *route_cols)
    counts = trips.groupby(route_cols).size()
    medians = finite.groupby(route_cols)[list(MEASURES)].median().reindex(counts.index)
    assert matrix.trips.to_dict() == counts.to_dict()
    assert_allclose(
        matrix.origin_share, counts / counts.groupby(level=0).transform("sum")
    )
    assert_allclose(matrix[["median_miles", "median_duration", "median_fare"]], medians)


def test_shapiro_wilk_normality(run, hourly):
    # Royston's constants for 60 observations.
    inner_weights = [
        NormalDist().inv_cdf((i - 0.375) / 60.25) / 7.71277835 for i in range(3, 59)
    ]
    weights = np.array(
        [-0.32875638, -0.25334893, *inner_weights, 0.25334893, 0.32875638]
    )
    actual = run("demand_normality_test", "locationid")
    assert actual.loc[9].isna().all()
    for zone, daily_counts in hourly.drop(columns=9).resample("D").sum().items():
        w = (weights @ np.sort(daily_counts)) ** 2 / (
            (daily_counts - daily_counts.mean()) ** 2
        ).sum()
        p_value = normal_survival_function((math.log(1 - w) + 3.99557952) / 0.46393687)
        assert list(actual.loc[zone]) == [
            pytest.approx(w),
            pytest.approx(p_value),
            p_value < 0.05,
        ]


def test_weekend_weekday_mann_whitney_u(run, hourly):
    actual = run("weekend_weekday_test", "locationid")
    for zone, daily in hourly.drop(columns=9).resample("D").sum().items():
        weekend_counts = daily.values[daily.index.weekday > 4]
        weekday_counts = daily.values[daily.index.weekday < 5]
        u = ((np.sign(weekend_counts[:, None] - weekday_counts) + 1) / 2).sum()
        # The variance of a rank sum when 16 of the 60 ranks are drawn without replacement.
        z = (u - 352 - np.sign(u - 352) / 2) / math.sqrt(
            16 * 44 / 60 * daily.rank().var()
        )
        expected = [
            np.median(weekend_counts),
            np.median(weekday_counts),
            u,
            z,
            2 * normal_survival_function(abs(z)),
        ]
        assert_allclose(actual.loc[zone], expected, **TOLERANCES)


def test_distribution_shift(run, clean):
    request_month = clean.request_datetime.dt.strftime("%Y-%m")
    expected = {}
    for zone, zone_trips in clean.groupby("pulocationid"):
        for measure in MEASURES:
            jan, feb = (
                zone_trips.loc[request_month == month, measure]
                for month in ("2024-01", "2024-02")
            )
            if len(jan) and len(feb):
                ecdf_diffs = (
                    abs((jan <= value).mean() - (feb <= value).mean())
                    for value in {*jan, *feb}
                )
                expected[zone, measure] = max(ecdf_diffs)
    actual = run("month_distribution_shift", "pulocationid", "measure").ks_statistic
    assert actual.to_dict() == pytest.approx(expected)


def test_measure_correlations(run, finite):
    actual = run("trip_measure_correlation", "x_name", "y_name")
    for x, y in combinations(MEASURES, 2):
        expected = [
            len(finite),
            finite[x].corr(finite[y]),
            finite[x].rank().corr(finite[y].rank()),
        ]
        assert_allclose(actual.loc[x, y], expected, **TOLERANCES)


def test_feature_correlations(run, hourly, odd_tables):
    readings = pd.read_parquet(f"{odd_tables}/weather_readings.parquet").query(
        "borough == 'North'"
    )
    values = readings[["temperature_c", "precipitation_mm"]].replace(np.inf, np.nan)
    feature_table = (
        values.groupby(readings.observed_at.dt.floor("h")).max().reindex(HOURS)
    )
    feature_table = feature_table.assign(
        hour_of_day=HOURS.hour, day_index=HOURS.weekday, weekend=HOURS.weekday > 4
    )
    feature_table = feature_table.assign(
        **{f"lag_{hours}": hourly[1].shift(hours) for hours in (1, 24, 168)}
    )
    actual = run("demand_feature_correlation", "locationid", "feature")
    for name, feature in feature_table.items():
        rho = feature.rank().corr(hourly[1][feature.notna()].rank())
        assert_allclose(actual.loc[1, name], [feature.count(), rho], **TOLERANCES)


def test_decomposition(run, hourly):
    components = run("demand_decomposition", "locationid", "hour_start")
    for zone, demand in hourly.items():
        moving_average = np.convolve(demand, [0.5, *[1] * 167, 0.5], "valid") / 168
        trend = np.pad(moving_average, 84, constant_values=np.nan)
        weekly_profile = (demand - trend).groupby(np.arange(1440) % 168).mean()
        seasonal = np.resize(weekly_profile - weekly_profile.mean(), 1440)
        expected = [demand, trend, seasonal, demand - trend - seasonal]
        assert_allclose(components.loc[zone].T, expected, **TOLERANCES)


def test_lag_features(run, hourly):
    actual = run("demand_lag_features", "hour_start", "locationid")
    expected = {f"lag_{hours}": hourly.shift(hours) for hours in (1, 24, 168)}
    expected |= {
        f"mean_{hours}": hourly.shift().rolling(hours).mean() for hours in (24, 168)
    }
    expected["std_24"] = (
        hourly.shift().rolling(24).apply(lambda window: window.std(ddof=1), raw=True)
    )
    for name, values in expected.items():
        assert_allclose(actual[name].unstack(), values, err_msg=name, **TOLERANCES)


def test_weather_features(spark, zones):
    def make_reading(reading_id, time_of_day, temperature_c, borough="North"):
        values = {
            "observed_at": at(f"2024-01-01 {time_of_day}"),
            "temperature_c": temperature_c,
        }
        return {"reading_id": reading_id, "borough": borough, **values}

    rows = [
        make_reading(1, "01:00", 5.0),
        make_reading(2, "01:00", 6.0),
        make_reading(3, "05:20", NAN),
    ]
    readings_df = create_df(
        spark, [*rows, make_reading(4, "00:00", 9.0, "north")], schemas.WEATHER_SCHEMA
    )
    result_df = weather.with_latest_weather(
        create_hourly_series_df(spark, {1: [0] * 10}), zones, readings_df
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "hour_start", "reading_id", "temperature_c"
        )
    ]
    unmatched = [(None, None)]
    assert (
        actual == unmatched + [(2, 6.0)] * 4 + unmatched + [(3, None)] * 3 + unmatched
    )


def make_event(start_hour, duration_hours, attendance, zone=1):
    starts_at = START + timedelta(hours=start_hour)
    times = {
        "starts_at": starts_at,
        "ends_at": starts_at + timedelta(hours=duration_hours),
    }
    return {"locationid": zone, "expected_attendance": attendance, **times}


def test_event_features(spark):
    rows = [
        make_event(-5, 7, 100),
        make_event(1.5, 2, 30),
        make_event(3, 1, None),
        make_event(4.5, 0, 7),
    ]
    events_df = create_df(
        spark, [*rows, make_event(0, 9, 5, zone=2)], schemas.EVENTS_SCHEMA
    )
    period = Period(START.date(), date(2024, 1, 2))
    result_df = features.with_events(
        create_hourly_series_df(spark, {1: [0] * 5}), events_df, period
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "hour_start", "active_events", "attendance"
        )
    ]
    assert actual == [(1, 100), (2, 130), (1, 30), (2, 30), (0, 0)]


def test_holiday_and_event_effects(spark):
    counts = np.repeat([1, 4, 4], 24)
    counts[[10, 44, 45]] = 3, 10, 14
    events_df = create_df(
        spark, [make_event(10, 1, 50), make_event(44, 2, 50)], schemas.EVENTS_SCHEMA
    )
    holidays_df = create_df(
        spark, [{"holiday_date": START.date()}] * 2, schemas.HOLIDAYS_SCHEMA
    )
    period = Period(START.date(), date(2024, 1, 4))
    series_df = create_hourly_series_df(spark, {1: counts})
    assert collect_sorted_tuples(
        effects.compute_calendar_uplift(series_df, holidays_df, events_df, period)
    ) == [
        (1, "both", 1, 3, 4.0, 0.75),
        (1, "event", 2, 24, 8.0, 3.0),
        (1, "holiday", 23, 23, 92.0, 0.25),
    ]


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicate_rows(spark, odd_tables, colliding):
    dfs_by_file = Study(spark, odd_tables).files_by_short_name
    duplicates_df = create_df(
        spark,
        [trip(tolls=None), trip(tolls=NAN), trip(tolls=NAN)],
        schemas.TRIPS_SCHEMA,
    )
    tables = [
        pq.read_table(f"{odd_tables}/trips_{name}.parquet") for name in dfs_by_file
    ]
    common_cols = tables[0].column_names
    jan_counts, feb_counts, extra_counts = (
        Counter(map(repr, table.select(common_cols).to_pylist()))
        for table in (*tables, duplicates_df.toArrow())
    )
    duplicate_counts = (
        (row, count)
        for row, count in (jan_counts + feb_counts + extra_counts).items()
        if count > 1
    )
    row_hash = (lambda *cols: xxhash64(*cols) % 2) if colliding else xxhash64
    result_df = audits.find_duplicate_rows(
        dfs_by_file | {"more": duplicates_df}, row_hash
    )
    assert collect_sorted_tuples(
        result_df, "jan_rows", "feb_rows", "more_rows", "surplus_rows"
    ) == sorted(
        (jan_counts[row], feb_counts[row], extra_counts[row], count - 1)
        for row, count in duplicate_counts
    )


def test_flow_balance(spark):
    rides = [trip(dolocationid=2, dropoff_datetime=at("2024-01-08 10:05"))] * 10
    rides.append(
        trip("2024-01-13 23:50", 2, dolocationid=2, dropoff_datetime=at("2024-01-15"))
    )
    week = Period(date(2024, 1, 8), date(2024, 1, 15))
    assert collect_sorted_tuples(
        supply.compute_flow_balance(create_df(spark, rides, schemas.TRIPS_SCHEMA), week)
    ) == [
        (1, False, 9, 10, 0, -2.0),
        (2, False, 10, 0, 10, 2.0),
        (2, True, 23, 1, 0, -0.5),
    ]


def test_wait_quantiles_include_and_count_early_pickups(spark, zones):
    wait_seconds = [-300, -60, -20, 100.9, 200]
    rides = [
        trip(pickup_datetime=at("2024-01-08 09:00") + timedelta(seconds=s))
        for s in wait_seconds
    ]
    result_df = supply.compute_wait_quantiles(
        create_df(spark, [*rides, trip()], schemas.TRIPS_SCHEMA), zones
    )
    expected = [(0.5, 5, 3, -20), (0.9, 5, 3, 160), (0.99, 5, 3, 196)]
    assert_allclose(
        collect_sorted_tuples(result_df, "p", "trips", "early_trips", "wait_seconds"),
        expected,
    )


def test_concurrent_rides(spark, zones):
    intervals = [
        ("01:30", 9000),
        ("01:40", 600),
        ("01:50", 600),
        ("03:15", 60),
        ("05:00", 0),
    ]
    rides = [
        trip(pickup_datetime=at(f"2024-03-10 {start}"), trip_time=seconds)
        for start, seconds in intervals
    ]
    actual = collect_sorted_tuples(
        supply.count_concurrent_rides(
            create_df(spark, rides, schemas.TRIPS_SCHEMA), zones
        )
    )
    assert [
        (hour.hour, peak, f"{peak_time:%H:%M}", mean)
        for _, hour, peak, peak_time, mean in actual
    ] == [
        (1, 2, "01:40", pytest.approx(50 / 60)),
        (2, 1, "02:00", 1.0),
        (3, 2, "03:15", pytest.approx(61 / 60)),
    ]
