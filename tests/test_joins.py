from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, repeat, spark_partition_id

from hailscope.operators.enrich import with_zones
from hailscope.operators.joins import join_lookup, estimate_size_bytes
from tests.comparing import get_physical_plan, collect_sorted_tuples
from tests.made_up import create_df, trip


@pytest.fixture
def names(spark):
    rows = [{"key": 1, "name": "hot"}, {"key": 2, "name": "a"}, {"key": 2, "name": "b"}]
    return create_df(spark, rows, "key bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(999, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_join_lookup_matches_plain_join_for_each_strategy(
    spark, names, how, limit, strategy
):
    facts = create_df(spark, ({"key": key} for key in (1, 1, 2, 3, None)), "key bigint")
    join_expr_case = facts.withColumnRenamed("key", "wanted"), col("wanted") == col(
        "key"
    )
    for left, on in ((facts, ["key"]), join_expr_case):
        joined = join_lookup(left, names, on, how, max_broadcast_bytes=limit)
        assert strategy in get_physical_plan(joined)
        assert collect_sorted_tuples(joined) == collect_sorted_tuples(
            left.join(names, on, how)
        )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, names, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(0, 32_000, numPartitions=32).select(
        least("id", lit(1)).alias("key")
    )
    joined = join_lookup(skewed_df, names, ["key"], max_broadcast_bytes=1)
    partition_counts = (
        joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 32_000 / 3


def test_size_estimate_includes_string_length(names):
    assert estimate_size_bytes(names.withColumn("name", repeat("name", 1000))) > 5000


def test_zone_join_is_null_safe_and_keeps_all_matches(spark):
    rows = [
        {"locationid": key, "borough": name}
        for key, name in ((None, "x"), (1, "a"), (1, "b"))
    ]
    lookup = create_df(spark, rows, "locationid bigint, borough string")
    enriched = with_zones(
        create_df(spark, [trip(zone=None), trip(zone=1), trip(zone=2)]), lookup
    )
    assert collect_sorted_tuples(enriched, "pulocationid", "borough") == [
        (None, "x"),
        (1, "a"),
        (1, "b"),
        (2, None),
    ]
