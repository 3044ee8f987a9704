from __future__ import annotations

import pytest

import corpus_pipeline
from hailscope.llm.__main__ import main
from hailscope.sources.table import load
from tests.comparing import collect_sorted_tuples
from tests.event_log import UNSCALABLE_OPERATORS, recorded
from tests.llm.made_up import (
    documents,
    insulting,
    make_edge_case_rows,
    prose,
    write_tables,
)
from tests.stopping import Stopped, stop_before_commit

TOXIC = set(range(0, 240, 4))
LEAKED = {301}
COPIES = {302, 303}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    texts = {
        doc_id: (insulting if doc_id in TOXIC else prose)(doc_id, 150)
        for doc_id in range(240)
    }
    question = prose("question", 14)
    story = prose("story", 3000)
    texts |= {
        300: story,
        301: f"{prose(301, 90)} {question}",
        302: story,
        303: story + " end",
    }
    docs = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(200)]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), docs, [(1, question)], labels
    )


def test_stages_run_in_order_and_resume_after_interruption(spark, tables, tmp_path):
    with stop_before_commit(3), pytest.raises(Stopped):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    sharded_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    assert len(list(tmp_path.glob("toxicity/v*"))) == 1

    stage_dfs = [
        load(spark, str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == ["doc_id", "text", "source"] for df in stage_dfs[:-1])
    non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids, _ = (
        [doc_id for (doc_id,) in collect_sorted_tuples(stage_df, "doc_id")]
        for stage_df in stage_dfs
    )
    assert non_toxic_ids == sorted({*range(240), *range(300, 304)} - TOXIC)
    assert deduped_ids == sorted(set(non_toxic_ids) - COPIES)
    assert decontaminated_ids == sorted(set(deduped_ids) - LEAKED)
    assert set(mixed_ids) <= set(decontaminated_ids)
    assert len(mixed_ids) == pytest.approx(1.5 * len(decontaminated_ids), rel=0.1)
    assert collect_sorted_tuples(
        sharded_df, *stage_dfs[3].columns
    ) == collect_sorted_tuples(stage_dfs[3])
    assert len(set(collect_sorted_tuples(sharded_df, "shard", "slot"))) == len(
        mixed_ids
    )
    assert set(collect_sorted_tuples(sharded_df, "shard")) == set(zip(range(16)))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_edge_case_and_empty_input(spark, tables, name, rows):
    docs = documents(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert result.columns == docs.columns
    output_rows = collect_sorted_tuples(result, "doc_id", "text", "source")
    assert set(output_rows) <= set(rows)
    assert len(output_rows) >= len(rows) / 2


@pytest.mark.parametrize("name", ["chunk_recipe_dedup", "source_mix", "license_scan"])
def test_native_queries_run_from_cli_without_python_udfs(spark, tables, tmp_path, name):
    with recorded(spark, tmp_path) as metrics:
        main([name, "--data", tables, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 244
    operators = " ".join(node["nodeName"] for node in metrics.operators())
    assert not [
        n
        for n in ("Python", "Arrow", "Pandas", *UNSCALABLE_OPERATORS)
        if n in operators
    ]
