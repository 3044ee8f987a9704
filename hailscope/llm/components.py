"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from hailscope.llm.frames import checkpoint_frame, join_salted


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node of the edge list ``a, b``.

    A component's root is its smallest node. Edges point to the smaller node, and a node's parent is
    its smallest target. Each iteration redirects parent edges to the grandparent and moves other
    edges to the parents of their endpoints. Path lengths halve, and the edge count never grows.
    """
    directed = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = checkpoint_frame(directed.filter(col("node") != col("root")).distinct())
    while True:
        edges = checkpoint_frame(_compress_paths(edges.select("node", "root")))
        if not edges.filter("moved").count():
            return edges.select("node", "root")


def _compress_paths(edges: DataFrame) -> DataFrame:
    parents = checkpoint_frame(edges.groupBy("node").agg(F.min("root").alias("parent")))
    dst_parents = parents.toDF("root", "onward")
    joined = join_salted(edges, dst_parents, "root", "left", spread_by="node").join(
        parents, "node"
    )
    new_src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    new_dst = coalesce("onward", "root")
    new_edges = joined.filter(new_src != new_dst).select(
        greatest(new_src, new_dst).alias("node"),
        least(new_src, new_dst).alias("root"),
        ((new_src != col("node")) | (new_dst != col("root"))).alias("moved"),
    )
    return new_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
