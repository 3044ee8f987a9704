from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailscope.llm import queries
from hailscope.llm.anchors import split_into_passages
from hailscope.llm.substring_dedup import remove_repeats
from hailscope.llm.suffix_arrays import build_suffix_arrays
from tests.comparing import collect_sorted_tuples
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_rows,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"aab"]), max_size=60
)
TEXTS = st.lists(REPETITIVE_CHUNKS.map(b"".join) | st.binary(), max_size=6)


def reference_result(rows, length):
    """Scan rows in input order and remove every `length`-byte window that was seen earlier."""
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removal_mask[pos : pos + length] = b"\1" * length
            seen.add(data[pos : pos + length])
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def concat_with_offsets(texts):
    return b"".join(texts), np.cumsum([0, *map(len, texts)])


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    data, offsets = concat_with_offsets(texts)
    expected = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in sorted(range(start, end), key=lambda pos: data[pos:end])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@given(TEXTS, st.integers(1, 5), st.integers(0, 6))
def test_passages_cover_each_window_once_and_equal_windows_share_anchor(
    texts, width, extra
):
    length = width + extra
    passages = split_into_passages(*concat_with_offsets(texts), width + extra, width)
    covered, anchor_by_window = [], {}
    for text_index, start, count, anchor, periodic in zip(*passages):
        windows = [
            texts[text_index][pos : pos + length] for pos in range(start, start + count)
        ]
        covered += [(text_index, pos) for pos in range(start, start + count)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert periodic or len(set(windows)) == count
    assert covered == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


def test_query_matches_brute_force_reference(spark, sample_tables):
    rows = sorted(read_rows(sample_tables, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_result(rows, 100)
    ]
    assert (
        collect_sorted_tuples(queries.repeated_substring_removal(spark, sample_tables))
        == expected
    )


@pytest.mark.parametrize(("length", "sort_bytes"), [(100, 8192), (100, 150), (12, 60)])
def test_matches_reference_on_edge_case_texts_and_skewed_anchors(
    spark, length, sort_bytes
):
    rows = [(doc_id, text) for doc_id, (_, text, _) in enumerate(make_edge_case_rows())]
    deduped_df = remove_repeats(documents(spark, rows[::-1]), length, sort_bytes)
    assert collect_sorted_tuples(deduped_df) == list(reference_result(rows, length))


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    first, second = prose(1, 60), prose(2, 60)
    rows = [(None, first), (5, first), (5, first), (7, second + "x"), (7, second + "y")]
    remaining_sizes = [
        (doc_id, len(remaining))
        for doc_id, *_, remaining in remove_repeats(documents(spark, rows)).collect()
    ]
    sizes = [len(text.encode()) for text in (first, second)]
    assert sort_rows(remaining_sizes) == [
        (None, 0),
        (5, sizes[0]),
        (5, sizes[0]),
        (7, 1),
        (7, sizes[1] + 1),
    ]


def test_matches_require_min_length_within_one_document(spark):
    text = "".join(f"{number:03d}," for number in range(50))
    rows = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text[:120]),
        (4, text[21:]),
        (5, text[20:120]),
    ]
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows)), "doc_id", "spans"
    ) == [
        *((doc_id, []) for doc_id in range(1, 5)),
        (5, [(0, 100)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeats(documents(spark, []))) == []
