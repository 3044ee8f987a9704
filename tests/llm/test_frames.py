from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, row_number, spark_partition_id

from hailscope.llm.batches import flatten_texts, slice_by_size, rebatch_by_key
from hailscope.llm.components import find_connected_components
from hailscope.llm.frames import join_salted, checkpoint_with_row_id, with_positions
from hailscope.runtime import literal_rows
from tests.comparing import collect_sorted_tuples


def test_salted_join_spreads_skewed_key_and_matches_plain_join(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = checkpoint_with_row_id(
        spark.range(9000).select(least("id", lit(5)).alias("key"))
    )
    lookup_df = spark.range(1, 7).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = join_salted(skewed_df, lookup_df, "key", "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 9000 / 5


def test_positions_match_zero_based_row_number(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).select("id", least(col("id") % 7, lit(2)).alias("key"))
    expected = row_number().over(Window.partitionBy("key").orderBy(desc("id"))) - 1
    numbered_df = with_positions(df, "at", [desc("id")], by=["key"])
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        df.withColumn("at", expected)
    )


def test_connected_components_span_long_paths_and_hubs(spark):
    path = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
    ]
    roots_df = find_connected_components(
        literal_rows(spark, edges + [(500, 500)], "a long, b long")
    )
    expected = {node: -40 for node in range(-39, 40)} | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
    assert collect_sorted_tuples(roots_df) == sorted(expected.items())


def test_slice_by_size_covers_all_items_and_splits_at_limit():
    sizes = np.array([3, 0, 9, 1, 1, 25, 0, 4])
    batches = [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)]
    assert np.concatenate(batches).tolist() == sizes.tolist()
    assert all(batch[:-1].sum() < 10 for batch in batches)


def test_rebatch_by_key_does_not_split_groups():
    batches = pa.table({"key": [1, 1, 1, 1, 2, 3, 3, 3, 4]}).to_batches(max_chunksize=2)
    actual = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", piece_bytes=1)
    ]
    assert actual == [[1, 1, 1, 1, 2], [3, 3, 3], [4]]


def test_flatten_texts_handles_sliced_array():
    data, offsets = flatten_texts(pa.array([b"no", b"ab", b"", b"c", b"no"])[1:4])
    assert (data, offsets.tolist()) == (b"abc", [0, 2, 2, 3])
