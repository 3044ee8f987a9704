"""Data skew tests: a frequent text, passage or source must not overload any single task."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, lit

from hailscope.llm import (
    exact_dedup,
    html_extraction,
    queries,
    sharding,
    simhash,
    substring_dedup,
)
from hailscope.llm.licenses import scan_licenses
from hailscope.llm.mixing import plan_mix
from tests.event_log import UNSCALABLE_OPERATORS, recorded
from tests.llm.made_up import prose, write_tables

ROWS, PARTITIONS = 3000, 24


def docs_to_pages(docs):
    return docs.select(
        col("doc_id").alias("page_id"),
        concat(lit("https://"), "source").alias("url"),
        concat(lit("<p>"), "text").alias("html"),
    )


OPERATORS = {
    "extraction": lambda docs: html_extraction.extract_main_text(docs_to_pages(docs)),
    "exact": exact_dedup.exact_duplicates,
    "near": simhash.near_duplicates,
    "substrings": substring_dedup.remove_repeats,
    "licenses": scan_licenses,
    "mixing": lambda docs: plan_mix(docs, queries.MIXTURE),
    "sharding": lambda docs: sharding.shard_documents(docs, queries.LAYOUT),
}


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Skewed corpus: a third are duplicates, another third share a passage, half share a source."""
    duplicate_text = prose("copied", 60) + " All rights reserved."
    passage = prose("passage", 40)
    rows = [
        (
            n,
            [duplicate_text, f"{n} {passage} {prose(n, 9)}", prose(n, 40)][n % 3],
            f"s{n % 2 * n}",
        )
        for n in range(ROWS)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("hot"), rows, [], [])
    return queries.read_table(spark, data_dir, "documents")


@pytest.mark.parametrize("name", OPERATORS)
def test_shuffles_stay_balanced_on_skewed_input(
    spark, docs, tmp_path, set_option, name
):
    set_option("spark.sql.adaptive.enabled", False)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.shuffle.partitions", PARTITIONS)
    with recorded(spark, tmp_path) as metrics:
        assert OPERATORS[name](docs).toArrow().num_rows == ROWS

    large_stages = [
        row_counts
        for row_counts in metrics.rows_by_task.values()
        if sum(row_counts) >= ROWS / 3
    ]
    assert all(max(row_counts) < sum(row_counts) / 6 for row_counts in large_stages)
    assert not [
        node for node in metrics.operators() if node["nodeName"] in UNSCALABLE_OPERATORS
    ]
