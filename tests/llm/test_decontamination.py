from __future__ import annotations

import re
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hailscope.llm import queries
from hailscope.llm.decontamination import find_benchmark_hits, decontaminate
from hailscope.llm.result_sql import BENCHMARK_CONTAMINATION_SQL
from hailscope.llm.words import Words
from hailscope.llm.wu_manber import WuManber
from hailscope.runtime import literal_rows
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
    write_tables,
)

BENCHMARK_ITEMS = [
    *[
        (9, prose("passage", 70)),
        (10, prose("passage", 30).upper()),
        (10, "WORD"),
        (11, "no, end"),
    ],
    *[(12, None), (13, "..."), (None, prose("x", 50)), (14, "äö İß"), (15, "İß 漢字")],
]


@given(st.lists(st.text()))
def test_tokenization_matches_regex(texts):
    encoded = [text.encode() for text in texts]
    words = Words(encoded)
    tokenized = [
        [words.phrase(i, 1) for i in range(*span)] for span in pairwise(words.first)
    ]
    assert tokenized == [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) for t in encoded
    ]
    all_words = [word for text in tokenized for word in text]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 10])
def test_wu_manber_matches_brute_force_search(length, colliding):
    rng = np.random.default_rng(length)
    texts = [
        rng.choice([b"a", b"b", b"cc", b"d"], n).tolist() for n in (0, 3, 900, 11, 400)
    ]
    ngrams = {
        (
            text_index,
            range(start, start + length),
            b" ".join(text[start : start + length]),
        )
        for text_index, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    }
    phrases = sorted({phrase for *_, phrase in ngrams})[::37]
    original_hashes = Words.hashes
    with patch.object(
        Words, "hashes", lambda *args: original_hashes(*args) * np.uint64(not colliding)
    ):
        matches = list(
            WuManber(phrases, length).occurrences(Words(list(map(b", ".join, texts))))
        )
    assert len(matches) == len(set(matches))
    assert set(matches) == {ngram for ngram in ngrams if ngram[2] in phrases}


def test_query_matches_reference_sql_on_sample_tables(spark, sample_tables):
    result = queries.benchmark_contamination(spark, sample_tables)
    assert_matches_sql(result, BENCHMARK_CONTAMINATION_SQL, sample_tables)
    assert result.filter("contaminated").count() > 0


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (make_edge_case_rows(), BENCHMARK_ITEMS),
        (make_edge_case_rows()[:9], []),
        ([], BENCHMARK_ITEMS),
    ],
    ids=["odd", "no items", "no documents"],
)
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, rows, items):
    data_dir = write_tables(tmp_path, rows, items, [])
    result = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, BENCHMARK_CONTAMINATION_SQL, data_dir)


@pytest.mark.parametrize("block_bytes", [2**20, 70])
def test_benchmark_hits_are_independent_of_block_size(spark, block_bytes):
    rows = [(2, "one two three four"), (10, "Three; four five"), (3, "nine")]
    items = add_conflicting_columns(
        literal_rows(spark, rows, "item_id long, text string")
    )
    docs = documents(
        spark, [(1, "x ONE two-three four five x nine"), (1, "one two"), (2, "three")]
    )
    assert collect_sorted_tuples(find_benchmark_hits(docs, items, 3, block_bytes)) == [
        (1, 2, [], []),
        (1, 8, [1, 2, 3, 4, 5, 7], ["10", "2", "3"]),
        (2, 1, [], []),
    ]
    clean_df = decontaminate(docs, items, 3, block_bytes)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "one two"),
        (2, "three"),
    ]
