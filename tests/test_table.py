from __future__ import annotations

import pytest

from hailscope.sources import table as table_module
from tests.comparing import collect_sorted_tuples
from tests.made_up import create_df
from tests.stopping import Stopped, stop_before_commit


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        return create_df(
            spark, ({"key": k, "n": n} for k, n in pairs), "key string, n bigint"
        )

    return build_df


def test_replace_preserves_unrelated_files_and_earlier_snapshots(
    open_table, rows, tmp_path
):
    snapshot = open_table().replace(rows(("a", 1)))
    unrelated_file = tmp_path / "table" / "notes.txt"
    unrelated_file.write_text("keep me")
    open_table().replace(rows(("b", 2)))

    assert collect_sorted_tuples(open_table().read()) == [("b", 2)]
    assert collect_sorted_tuples(snapshot) == [("a", 1)]
    assert unrelated_file.exists()


def test_uncommitted_write_is_invisible_and_can_be_retried(open_table, rows):
    open_table().append(rows(("a", 1)), {"batch": 0})
    with stop_before_commit(), pytest.raises(Stopped):
        open_table().append(rows(("b", 2)), {"batch": 1})
    assert (collect_sorted_tuples(open_table().read()), open_table().marks) == (
        [("a", 1)],
        {"batch": 0},
    )

    open_table().append(rows(("b", 2)), {"batch": 1})
    assert collect_sorted_tuples(open_table().read()) == [("a", 1), ("b", 2)]


def test_commit_file_size_does_not_grow_with_appends(open_table, rows, tmp_path):
    for batch_id in range(50):
        open_table().append(
            rows(("ab"[batch_id % 2], 1)), {"batch": batch_id}, partition_by=["key"]
        )
    sizes = [
        commit.stat().st_size
        for commit in (tmp_path / "table" / "_commits").glob("*.json")
    ]
    assert len(sizes) == 50 and max(sizes) - min(sizes) <= 2
    assert collect_sorted_tuples(open_table().read().groupBy("key").sum("n")) == [
        ("a", 25),
        ("b", 25),
    ]
    assert (
        table_module.load(rows().sparkSession, f"{tmp_path}/table/key=b").count() == 25
    )


def test_only_folders_of_earlier_versions_are_superseded(open_table, rows):
    open_table().append(rows(("a", 1)))
    open_table().append(rows(("b", 1)))
    old_folders = open_table().folders
    assert open_table().superseded_folders == []
    open_table().replace(rows(("c", 1)))
    open_table().append(rows(("d", 1)))
    assert open_table().superseded_folders == old_folders
    assert collect_sorted_tuples(open_table().read(), "key") == [("c",), ("d",)]


def test_rejects_conflicting_commit_from_stale_writer(open_table, rows):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.append(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(("b", 2)))
    assert collect_sorted_tuples(open_table().read()) == [("a", 1)]


def test_upserts_keep_latest_row_per_key_after_compaction(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UPSERT_FOLDERS", 2)
    batches = [
        [("a", 5), ("a", 2)],
        [("a", 3), ("b", 1)],
        [("b", 4)],
        [("a", 1), ("c", 0)],
    ]
    for batch in batches:
        open_table().upsert(rows(*batch), ["key"], ["n"])
        assert len(open_table().folders) <= 2

    assert collect_sorted_tuples(open_table().read()) == [("a", 5), ("b", 4), ("c", 0)]
    assert collect_sorted_tuples(
        open_table().read(keys=rows(("a", 0)).select("key"))
    ) == [("a", 5)]


def test_small_upserts_do_not_rewrite_large_table(open_table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_UPSERT_FOLDERS", 3)
    open_table().upsert(rows(*((str(key), 0) for key in range(5000))), ["key"], ["n"])
    (base_folder,) = open_table().folders
    for version in range(1, 6):
        open_table().upsert(rows(("7", version)), ["key"], ["n"])

    assert open_table().folders[0] == base_folder
    assert len(open_table().folders) <= 3
    assert collect_sorted_tuples(open_table().read().groupBy("n").count()) == [
        (0, 4999),
        (5, 1),
    ]


def test_add_counts_drops_rows_that_sum_to_zero(open_table, rows):
    open_table().add_counts(rows(("a", 1), ("a", 1), ("b", 1)), ["key"], {"first": 1})
    open_table().add_counts(rows(("a", 1), ("b", -1)), ["key"], {"second": 2})
    assert collect_sorted_tuples(open_table().read()) == [("a", 3)]
    assert open_table().marks == {"first": 1, "second": 2}


def test_empty_partitioned_table_preserves_columns(open_table, rows):
    snapshot = open_table().replace(rows(), partition_by=["key"])
    assert (sorted(snapshot.columns), snapshot.count()) == (["key", "n"], 0)


def test_reading_table_without_commits_raises(spark, open_table):
    for path in ("/nowhere", "file:///no/table", "nowhere"):
        with pytest.raises(FileNotFoundError):
            table_module.load(spark, path)
    with pytest.raises(FileNotFoundError):
        open_table().read()
