from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hailscope.llm import queries
from hailscope.llm.bin_packing import best_fit_decreasing, find_tight_capacity
from hailscope.llm.sharding import Layout, plan_shards, shard_documents, write_shards
from tests.comparing import collect_sorted_tuples
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows, read_rows

SIZES = st.lists(st.integers(0, 130), max_size=150)


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(max(capacity, size))
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def get_shard_sizes(sharded_df):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in collect_sorted_tuples(sharded_df, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )
    return sizes


@given(SIZES, st.integers(1, 200))
def test_best_fit_decreasing_matches_per_item_reference(sizes, capacity):
    runs = best_fit_decreasing(build_size_histogram(sizes), capacity)
    assignments = [run.bin for run in runs for _ in range(run.first, run.last + 1)]
    assert assignments == reference_bin_packing(sizes, capacity)


@given(SIZES, st.integers(1, 9))
def test_tight_capacity_respects_bin_limit(sizes, num_bins):
    assert (
        max(
            reference_bin_packing(
                sizes, find_tight_capacity(build_size_histogram(sizes), num_bins)
            ),
            default=0,
        )
        < num_bins
    )


def test_search_tree_stays_shallow_when_bins_are_added_in_sorted_order():
    assert (
        len(best_fit_decreasing(build_size_histogram(range(6000, 11_000)), 11_000))
        == 5000
    )


def test_query_produces_sixteen_balanced_shards(spark, sample_tables):
    sharded_df = queries.best_fit_shards(spark, sample_tables)
    sizes = get_shard_sizes(sharded_df)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) < 1.002 * min(sizes.values())
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == sorted(
        expected
    )


def test_assigns_all_edge_case_rows_and_colocates_duplicate_texts(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    sharded_df = shard_documents(docs, Layout(shards=4))
    assert sharded_df.columns == docs.columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, "doc_id", "text", "source") == sort_rows(
        make_edge_case_rows()
    )
    text_shard_pairs = {
        (text or "", shard)
        for text, shard in collect_sorted_tuples(written_df, "text", "shard")
    }
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))

    largest_size, *other_sizes = (
        size for _, size in get_shard_sizes(written_df).most_common()
    )
    assert largest_size == max(
        len((text or "").encode()) + 1 for _, text, _ in make_edge_case_rows()
    )
    assert len(other_sizes) == 3


def test_fixed_capacity_packing_uses_custom_group_and_size_columns(spark):
    rows = [
        (6, "a"),
        (5, "b"),
        (2, None),
        (2, None),
        (3, "c"),
        (2, "d"),
        (None, "e"),
        (12, "f"),
    ]
    layout = Layout(capacity=10, group=col("text"), size=col("doc_id"))
    assert get_shard_sizes(plan_shards(documents(spark, rows), layout)) == {
        0: 12,
        1: 10,
        2: 10,
    }


def test_empty_input_returns_no_shards(spark):
    assert (
        collect_sorted_tuples(plan_shards(documents(spark, []), Layout(shards=16)))
        == []
    )


@pytest.mark.parametrize("settings", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_layout_requires_exactly_one_of_shards_or_capacity(settings):
    with pytest.raises(ValueError, match="either"):
        Layout(**settings)
