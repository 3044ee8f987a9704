from __future__ import annotations

import math
from collections import Counter
from itertools import cycle

import pytest

from hailscope.llm import queries
from hailscope.llm.mixing import Mixture, mix, named_weights, plan_mix
from tests.comparing import collect_sorted_tuples
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows, read_rows


def count_words(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_query_samples_close_to_source_targets(spark, sample_tables):
    rows = read_rows(sample_tables, "documents", "doc_id", "text", "source")
    mixed_pdf = queries.source_mix(spark, sample_tables).toPandas()
    assert dict(zip(mixed_pdf.source, mixed_pdf.target)) == pytest.approx(
        compute_redistributed_targets(rows)
    )
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    for _, group in mixed_pdf.groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) < 2 * math.hypot(
            *group["size"]
        )


def test_mix_matches_plan_on_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    plan = plan_mix(docs, queries.MIXTURE).collect()
    sizes = [(doc_id, count_words(text)) for doc_id, text, _ in make_edge_case_rows()]
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_redistributed_targets(make_edge_case_rows())
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in plan
    )

    mixed_df = mix(docs.repartition(3), queries.MIXTURE)
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert collect_sorted_tuples(mixed_df, "doc_id", "source") == sort_rows(expected)


def test_sampling_respects_fractional_rate_and_varies_by_seed(spark):
    docs = documents(
        spark, [(doc_id, "a b", "xyz"[doc_id % 3]) for doc_id in range(9000)]
    )
    weights = named_weights({"x": 9, "y": 1})
    first_df, second_df = (mix(docs, Mixture(weights, seed=seed)) for seed in (1, 2))
    counts = dict(collect_sorted_tuples(first_df.groupBy("source").count()))
    assert counts == pytest.approx({"x": 8100, "y": 900}, abs=100)
    assert collect_sorted_tuples(first_df, "doc_id") != collect_sorted_tuples(
        second_df, "doc_id"
    )


def compute_relative_errors(plan):
    """Return the relative error of each source's sampled word count against its target."""
    sources = plan.toPandas().groupby("source")
    return {
        source: abs((group["size"] * group.copies).sum() / group.target.iloc[0] - 1)
        for source, group in sources
    }


def test_small_sources_are_resampled_until_close_to_target(spark):
    docs = documents(
        spark, [(n, "a " * (1 + n % 31) ** 2, f"s{n % 30}") for n in range(900)]
    )
    weights = named_weights({}, others=1)
    initial_errors = compute_relative_errors(
        plan_mix(docs, Mixture(weights, volume=1.5, attempts=1))
    )
    resampled_errors = compute_relative_errors(
        plan_mix(docs, Mixture(weights, volume=1.5))
    )
    assert max(resampled_errors.values()) < 0.04 < 0.1 < max(initial_errors.values())
    assert all(
        resampled_errors[source] <= error for source, error in initial_errors.items()
    )


def test_sample_within_tolerance_is_not_resampled(spark):
    docs = documents(spark, [(doc_id, "a b") for doc_id in range(5000)])
    weights = named_weights({}, others=1)
    single_attempt, with_retries = (
        Mixture(weights, volume=1.5, tolerance=0.05, attempts=n) for n in (1, 16)
    )
    assert collect_sorted_tuples(
        plan_mix(docs, single_attempt)
    ) == collect_sorted_tuples(plan_mix(docs, with_retries))


def test_excess_volume_caps_every_source_at_max_repeats(spark):
    docs = documents(spark, [(1, "a b c", "x"), (2, "d", "y")])
    mixture = Mixture(named_weights({}, others=1), volume=10, max_repeats=3)
    assert collect_sorted_tuples(plan_mix(docs, mixture), "target", "copies") == [
        (3.0, 3),
        (9.0, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert mix(documents(spark, rows), queries.MIXTURE).count() == 0
