"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from hailscope.functions.measures import MEASURES
from hailscope.operators.sampling import sample_per_zone
from hailscope.operators.sketches import monthly_quantiles
from hailscope.plans.distributions import queries as distributions
from hailscope.plans.quality.queries import approx_distinct_profile
from hailscope.sources.table import load
from tests.comparing import collect_sorted_tuples
from tests.made_up import INF, NAN, START, create_df, trip, write

TRIP_TABLES = ("trips_jan", "trips_feb")


@pytest.fixture(scope="module")
def crowded_tables(spark, tmp_path_factory):
    """Write more trips than any sketch can retain. A third are duplicates; a few are edge cases."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = np.random.default_rng(3)
    edge_cases = [
        trip(None, 2, trip_miles=miles, trip_time=None)
        for miles in (NAN, INF, None, 0.0, -0.0)
    ]
    edge_cases += [
        trip("2023-12-31", 3, base_passenger_fare=NAN),
        trip(zone=3),
        trip(zone=None),
    ]
    for name in TRIP_TABLES:
        samples = zip(
            rng.uniform(0, 36, 40_000), rng.lognormal(1, 1, 40_000), strict=True
        )
        random_trips = [
            trip(
                START + timedelta(days=days),
                trip_miles=miles,
                trip_time=int(300 * miles),
            )
            for days, miles in samples
        ]
        write(
            data_dir / f"{name}.parquet", random_trips + [trip()] * 20_000 + edge_cases
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def trips(crowded_tables):
    monthly_pdfs = (
        pd.read_parquet(f"{crowded_tables}/{n}.parquet").assign(source_file=n)
        for n in TRIP_TABLES
    )
    pdf = pd.concat(monthly_pdfs, ignore_index=True)
    month = pdf["request_datetime"].dt.to_period("M").dt.start_time.dt.date
    return pdf.assign(trip_duration=pdf["trip_time"] // 60, year_month=month)


def assert_within_rank_error(estimates, trips, key, rank_error):
    melted = trips.melt([key], list(MEASURES), "measure")
    finite = melted[np.isfinite(melted["value"])]
    values_by_group = {
        group: np.sort(pdf["value"]) for group, pdf in finite.groupby([key, "measure"])
    }
    rows = estimates.collect()
    assert Counter((row[key], row["measure"]) for row in rows) == dict.fromkeys(
        values_by_group, 3
    )
    for row in rows:
        values = values_by_group[row[key], row["measure"]]
        n = row["n"]
        min_rank = max(math.floor((row["p"] - rank_error) * n), 1)
        max_rank = min(math.ceil((row["p"] + rank_error) * n + 1), n)
        assert n == len(values)
        assert values[min_rank - 1] <= row["value"] <= values[max_rank - 1]


def test_zone_tail_quantiles_are_within_rank_error(spark, crowded_tables, trips):
    estimates = distributions.approx_tail_quantiles(spark, crowded_tables)
    assert_within_rank_error(estimates, trips, "pulocationid", 0.0005)


def test_stored_daily_sketches_are_compact_and_merge_into_monthly_quantiles(
    spark, crowded_tables, trips, tmp_path
):
    output = str(tmp_path)
    estimates = distributions.daily_quantile_summaries(
        spark, crowded_tables, output_dir=output
    )
    sketches = load(spark, f"{output}/daily_sketches")

    assert_within_rank_error(estimates, trips, "year_month", 0.005)
    assert_within_rank_error(monthly_quantiles(sketches), trips, "year_month", 0.005)
    assert set(estimates.inputFiles()) == set(sketches.inputFiles())
    assert max(len(row["sketch"]) for row in sketches.collect()) < 64_000


def test_approx_distinct_counts_are_within_tolerance(spark, crowded_tables, trips):
    profile = approx_distinct_profile(spark, crowded_tables).collect()
    assert len(profile) == 10
    for file, column, non_null_count, estimate in profile:
        values = trips.loc[trips["source_file"] == file, column].dropna()
        assert non_null_count == len(values)
        assert estimate == pytest.approx(values.nunique(), rel=0.05)


def test_empty_files_have_no_distinct_values(spark, tables_without_trips):
    profile = approx_distinct_profile(spark, tables_without_trips)
    assert collect_sorted_tuples(profile, "present", "distinct_values") == [(0, 0)] * 10


def test_sample_is_unbiased_with_duplicates_and_keeps_all_rows_of_small_zones(
    spark, crowded_tables, trips
):
    sample = distributions.pair_plot_sample(spark, crowded_tables).toPandas()
    clean_trips = trips.query(
        "trip_miles < 50 & trip_duration <= 180 & 0 < base_passenger_fare < 150"
    )

    assert set(sample["pulocationid"]) == {1, 3}
    for zone, population in clean_trips.groupby("pulocationid"):
        zone_sample = sample[sample["pulocationid"] == zone]
        assert sorted(zone_sample["sample_no"]) == list(
            range(1, min(200, len(population)) + 1)
        )
        assert set(zone_sample["zone_trips"]) == {len(population)}
        assert not Counter(zone_sample["trip_miles"]) - Counter(
            population["trip_miles"]
        )
        for column in ("request_datetime", *MEASURES):
            for value in zone_sample[column].unique():
                population_cdf = (population[column] <= value).mean()
                assert (zone_sample[column] <= value).mean() == pytest.approx(
                    population_cdf, abs=0.15
                )


def test_sample_is_independent_of_input_partitioning(spark, crowded_tables, set_option):
    expected = collect_sorted_tuples(
        distributions.pair_plot_sample(spark, crowded_tables)
    )
    set_option("spark.sql.files.minPartitionNum", 1)
    assert (
        collect_sorted_tuples(distributions.pair_plot_sample(spark, crowded_tables))
        == expected
    )


def test_undersampled_zones_are_resampled(spark):
    df = create_df(
        spark, (trip(zone=zone, trip_time=i) for zone in range(100) for i in range(30))
    )
    full_sample = sample_per_zone(df, size=30)
    assert collect_sorted_tuples(sample_per_zone(df, size=1)) == collect_sorted_tuples(
        full_sample.where("sample_no = 1")
    )
