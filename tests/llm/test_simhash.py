from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from hailscope.llm import queries
from hailscope.llm.bit_slices import find_close_pairs
from hailscope.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    near_duplicates,
    with_component_roots,
)
from hailscope.runtime import literal_rows
from tests.comparing import collect_sorted_tuples
from tests.event_log import recorded
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows, read_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=4):
    groups = []
    for fp in set(fingerprints):
        connected = [
            g
            for g in groups
            if any(((fp ^ x) % 2**64).bit_count() <= radius for x in g)
        ]
        groups = [g for g in groups if g not in connected] + [{fp}.union(*connected)]
    return groups


def reference_result(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    group_ids = {}
    for group in reference_groups(fp for _, fp in doc_fingerprints):
        doc_ids = (
            doc_id
            for doc_id, fp in doc_fingerprints
            if fp in group and doc_id is not None
        )
        group_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return sort_rows((doc_id, fp, group_ids[fp]) for doc_id, fp in doc_fingerprints)


def wandering(count, seed):
    """Generate distinct fingerprints by flipping a few bits of randomly chosen earlier ones."""
    rng = np.random.default_rng(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.choice(64, rng.integers(1, 7), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 31])
def test_find_close_pairs_matches_brute_force_hamming_distance(radius):
    fingerprints = np.tile(wandering(1000, radius), 2)
    indices = np.arange(len(fingerprints))
    ends = np.select(
        [indices < 1, indices < 64, indices < 130], [1, 64, 130], len(fingerprints)
    )
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, ends, radius)
        for pair in zip(*batch)
    ]
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    expected = np.argwhere(
        within_radius & (indices[:, None] < indices) & (indices < ends[:, None])
    )
    assert np.array_equal(actual, expected)


@given(st.integers(0, 10**11), st.sets(st.integers(0, 63), max_size=4))
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(
    corpus_size, flipped_bits
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & diff_mask == 0 for mask in build_bucket_masks(corpus_size, 4, 2048)
    )


@pytest.mark.parametrize("tile_size", [2048, 8])
def test_oversized_buckets_preserve_connected_components(spark, tile_size):
    fingerprints = wandering(250, 5).view(np.int64).tolist()
    fingerprints_df = literal_rows(spark, zip(fingerprints), "fingerprint long")
    expected = [
        (fp, min(group)) for group in reference_groups(fingerprints) for fp in group
    ]
    assert collect_sorted_tuples(
        with_component_roots(fingerprints_df, 4, tile_size)
    ) == sorted(expected)


def test_bucket_with_many_groups_is_split_to_avoid_all_pairs_comparison(
    spark, tmp_path
):
    rng, (shared_mask, *_) = np.random.default_rng(3), build_bucket_masks(3000, 4, 16)
    base_fingerprints = rng.integers(2**63, size=1500) & ~shared_mask
    # Flip one bit in each of the other bit blocks, so each pair shares only the oversized bucket.
    flipped_bits = 5 * rng.integers(12, size=(len(base_fingerprints), 4)) + np.arange(
        1, 5
    )
    pairs = np.column_stack(
        [base_fingerprints, base_fingerprints ^ (1 << flipped_bits).sum(axis=1)]
    )
    fingerprints = pairs.ravel()
    assert (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    ).sum() == 2 * len(fingerprints)

    fingerprints_df = literal_rows(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )
    with recorded(spark, tmp_path) as metrics:
        actual = collect_sorted_tuples(with_component_roots(fingerprints_df, 4, 16))
    assert actual == sorted((fp, min(pair)) for pair in pairs.tolist() for fp in pair)
    assert max(map(sum, metrics.rows_by_task.values())) < 12 * len(fingerprints)


def test_query_matches_brute_force_reference(spark, sample_tables):
    reference_rows = reference_result(
        read_rows(sample_tables, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in reference_rows
    ]
    assert (
        collect_sorted_tuples(queries.simhash_groups(spark, sample_tables)) == expected
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    docs = documents(spark, make_edge_case_rows())
    expected = reference_result(make_edge_case_rows())
    actual = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in near_duplicates(docs).collect()
    ]
    assert sort_rows(actual) == expected

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    group_ids = {fp: group_id for _, fp, group_id in expected}
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        [group_ids[min(group)]] for group in reference_groups(group_ids)
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_tuples(near_duplicates(documents(spark, []))) == []
