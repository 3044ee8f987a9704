from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hailscope.operators.frequencies import with_running_totals
from hailscope.operators.histograms import histogram
from hailscope.operators.quantiles import describe, quantiles
from hailscope.operators.two_sample import compare_samples
from tests.comparing import collect_sorted_tuples
from tests.made_up import INF, NAN, create_df

MONEY_AMOUNTS = st.lists(
    st.integers(-10_000, 10_000).map(lambda n: n / 100), min_size=1, max_size=200
)


def create_value_counts_df(spark, values):
    rows = ({"value": float(value), "n": n} for value, n in Counter(values).items())
    return create_df(spark, rows, "value double, n bigint")


@pytest.fixture
def many_ranges(set_option):
    """Disable AQE coalescing so that groups span several of the eight range partitions."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges):
    sizes = {"hot": 3000, "small": 3, "tail": 400}
    rows = [
        {"group": group, "value": 1 + i * 1e-12, "n": i + 1}
        for group, size in sizes.items()
        for i in range(size)
    ]
    counts = create_df(spark, rows, "group string, value double, n bigint")
    totals = with_running_totals(counts, ["group"], ["n"])
    assert collect_sorted_tuples(totals, "group", "n", "n_below", "n_total") == [
        (group, i + 1, i * (i + 1) // 2, size * (size + 1) // 2)
        for group, size in sizes.items()
        for i in range(size)
    ]


def test_describe_matches_numpy_across_range_partitions(spark, many_ranges):
    values = np.append(
        1e9 + np.random.default_rng(1).lognormal(size=4000), [1e9 + 1] * 2000
    )
    (summary,) = collect_sorted_tuples(
        describe(create_value_counts_df(spark, [*values, NAN, INF, -INF]))
    )
    quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert summary == pytest.approx(
        (6000, values.mean(), values.std(ddof=1), *quartiles), abs=1e-5
    )


@settings(max_examples=4, deadline=None, derandomize=True)
@given(MONEY_AMOUNTS)
@example([1.0, 2.0, 3.0, 4.0])
def test_quantiles_match_numpy(spark, values):
    probabilities = [0, 1 / 3, 0.5, 0.95, 0.999, 1]
    actual = collect_sorted_tuples(
        quantiles(create_value_counts_df(spark, values), probabilities), "p", "value"
    )
    assert [value for _, value in actual] == pytest.approx(
        np.quantile(values, probabilities)
    )


def test_statistics_are_accurate_for_trillions_of_trips(spark):
    trillion = 10**12
    rows = [
        {"group": 0, "value": 1.0, "n": 3 * trillion, "m": trillion},
        {"group": 0, "value": 2.0, "n": trillion, "m": 3 * trillion},
    ]
    counts = create_df(spark, rows, "group int, value double, n bigint, m bigint")

    assert collect_sorted_tuples(quantiles(counts, [0.75, 0.999]), "value") == [
        (1.25,),
        (2.0,),
    ]
    result = compare_samples(
        counts, counts.select("group").distinct(), "n", "m"
    ).first()
    assert result["u_statistic"] == pytest.approx(4 * trillion**2)
    assert result["z_score"] == pytest.approx(-((2 * trillion) ** 0.5))


@settings(max_examples=4, deadline=None, derandomize=True)
@given(MONEY_AMOUNTS)
@example([7.0, 7.0])
@example([cents / 100 for cents in range(5001)])
def test_histogram_matches_numpy_on_and_between_bin_edges(spark, values):
    bin_counts, edges = np.histogram(values, bins=50)
    expected = list(zip(range(50), edges[:-1], edges[1:], bin_counts, strict=True))
    assert (
        collect_sorted_tuples(
            histogram(create_value_counts_df(spark, [*values, NAN, -INF]))
        )
        == expected
    )
