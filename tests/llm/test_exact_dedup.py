from __future__ import annotations

import pytest

from hailscope.llm import frames, queries
from hailscope.llm.exact_dedup import (
    build_chunk_store,
    drop_exact_duplicates,
    exact_duplicates,
    build_chunk_recipes,
    find_collision_free_id_bytes,
)
from hailscope.llm.result_sql import EQUAL_TEXT_GROUPS_SQL
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.event_log import recorded
from tests.llm.made_up import documents, make_edge_case_rows, prose, write_tables


def test_query_matches_sql_on_sample_tables(spark, sample_tables):
    result = queries.chunk_recipe_dedup(spark, sample_tables)
    assert_matches_sql(result, EQUAL_TEXT_GROUPS_SQL, sample_tables)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_query_matches_sql_on_edge_case_and_empty_input(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, rows, [], [])
    assert_matches_sql(
        queries.chunk_recipe_dedup(spark, data_dir), EQUAL_TEXT_GROUPS_SQL, data_dir
    )


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, None), (None, "")]
    assert collect_sorted_tuples(exact_duplicates(documents(spark, rows))) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (1, 2, 3, False),
        (2, 2, 1, True),
        (2, 2, 3, False),
        (2, 2, 3, True),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows))
    assert deduped_df.columns == documents(spark, []).columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", frames.text())) == [
        (None, ""),
        (2, "a"),
        (2, "b"),
    ]


def test_chunk_ids_are_widened_on_collision(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)])
    assert find_collision_free_id_bytes(docs, 1) > 1
    assert set(
        collect_sorted_tuples(exact_duplicates(docs, id_bytes=1), "group_size", "kept")
    ) == {(1, True)}


def test_collision_check_shuffles_each_distinct_chunk_once(spark, tmp_path_factory):
    rows = [(doc_id, prose(doc_id % 50, 2000), "web") for doc_id in range(200)]
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), rows, [], [])
    docs = queries.read_table(spark, data_dir, "documents")
    with recorded(spark, tmp_path_factory.mktemp("texts")) as baseline_metrics:
        docs.select("text").distinct().toArrow()
    with recorded(spark, tmp_path_factory.mktemp("chunks")) as check_metrics:
        find_collision_free_id_bytes(docs)
    assert check_metrics.shuffle_bytes < 1.15 * baseline_metrics.shuffle_bytes
    assert "Sort" not in {node["nodeName"] for node in check_metrics.operators()}


def test_recipes_reconstruct_texts_from_bounded_chunks(spark):
    texts = [text for _, text, _ in make_edge_case_rows()]
    docs = documents(spark, list(enumerate(texts)))
    store = dict(collect_sorted_tuples(build_chunk_store(docs), "chunk_id", "chunk"))
    rebuilt = [
        "".join(store[bytes(chunk_id)] for chunk_id in row[1])
        for row in collect_sorted_tuples(build_chunk_recipes(docs))
    ]
    assert rebuilt == [text or "" for text in texts]
    assert max(map(len, store.values())) <= 256 * 128


def test_insertion_changes_only_nearby_chunks(spark):
    text = prose(1, 5000)
    (_, before), (_, after) = collect_sorted_tuples(
        build_chunk_recipes(documents(spark, [(1, text), (2, "New. A" + text)]))
    )
    assert len(before) > 20
    assert after[3 - len(before) :] == before[3:]
