"""Bin-pack document groups into a small number of balanced shards without splitting any group.

Spark computes group sizes and ranks the groups by decreasing size. Best-fit-decreasing then needs
only a histogram of those sizes, and returns rank ranges per shard. Sizes are first rounded up to
``SIZE_BITS`` significant bits. This wastes under 0.05% of a shard and caps the histogram at about
110,000 rows, regardless of corpus size.

A null size counts as 0, and all null group keys form one group. By default the group key is the
text, with null treated as empty, and a row's size is its UTF-8 byte length plus one for a
separator. Rows with null or duplicate ids each get their own slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    unhex,
)

from hailscope.llm.bin_packing import best_fit_decreasing, find_tight_capacity
from hailscope.llm.frames import (
    checkpoint_frame,
    join_salted,
    checkpoint_with_row_id,
    pack_documents,
    text,
    with_positions,
)
from hailscope.operators.joins import join_lookup
from hailscope.runtime import literal_rows

SIZE_BITS = 12

# Ranks are matched to ranges with an equi-join that ignores this many low bits.
_RANK_BLOCK_BITS = 10


@dataclass(frozen=True)
class Layout:
    """Sharding configuration: a fixed shard ``capacity`` or a number of balanced ``shards``.

    With ``capacity``, packing uses as few shards as the heuristic can find, and an oversized group
    gets its own shard. ``group`` and ``size`` are expressions on the documents that override the
    default group key and row size.
    """

    capacity: int | None = None
    shards: int | None = None
    group: Column | None = None
    size: Column | None = None

    def __post_init__(self) -> None:
        provided = [
            value for value in (self.capacity, self.shards) if value is not None
        ]
        if len(provided) != 1 or provided[0] < 1:
            raise ValueError(
                "Give either a positive capacity or a positive number of shards."
            )


def plan_shards(docs: DataFrame, layout: Layout, **extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, the ``extra_cols`` expressions and ``size, shard, slot`` for each row.

    Slots start at 0 in each shard, and a group's rows are adjacent. No text is shuffled.
    """
    details = struct(
        "doc_id", *(value.alias(name) for name, value in extra_cols.items())
    )
    packing_cols = (
        value.alias(name) for name, value in _packing_columns(layout).items()
    )
    rows = checkpoint_with_row_id(docs.select(details.alias("details"), *packing_cols))
    return _assign_shards(rows, layout).select("details.*", "size", "shard", "slot")


def shard_documents(docs: DataFrame, layout: Layout) -> DataFrame:
    """Add ``size, shard, slot`` to ``docs``, replacing any existing columns with those names."""
    packed = checkpoint_with_row_id(pack_documents(docs, **_packing_columns(layout)))
    assignments = _assign_shards(checkpoint_frame(packed.drop("document")), layout)
    document = col("document")
    for name in ("size", "shard", "slot"):
        document = document.withField(name, col(name))
    joined = packed.select("row_id", "document").join(
        assignments.hint("shuffle_hash"), "row_id"
    )
    return joined.select(document.alias("document")).select("document.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by ``slot``. ``path`` must not exist."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _packing_columns(layout: Layout) -> dict[str, Column]:
    group_key = text() if layout.group is None else layout.group.cast("string")
    size = octet_length(text()) + 1 if layout.size is None else layout.size
    return {
        "doc_id": col("doc_id"),
        "group": coalesce(unhex(sha2(group_key, 256)), lit(b"")),
        "size": greatest(size.cast("long"), lit(0)),
    }


def _assign_shards(rows: DataFrame, layout: Layout) -> DataFrame:
    group_sizes = rows.groupBy("group").agg(F.sum("size").alias("load"))
    groups = checkpoint_frame(
        group_sizes.withColumn("load", _round_up_size(col("load")))
    )
    histogram = sorted(
        map(tuple, groups.groupBy("load").count().collect()), reverse=True
    )
    ranges = best_fit_decreasing(
        histogram, layout.capacity or find_tight_capacity(histogram, layout.shards)
    )

    blocks = literal_rows(
        rows.sparkSession, ranges, "first long, last long, shard int"
    ).withColumn("block", explode(sequence(_block("first"), _block("last"))))
    ranked = with_positions(groups, "rank", [desc("load"), "group"])
    assignments = (
        join_lookup(ranked.withColumn("block", _block("rank")), blocks, ["block"])
        .filter(col("rank").between(col("first"), col("last")))
        .select("group", "rank", "shard")
    )
    sharded = checkpoint_frame(join_salted(rows, assignments, "group").drop("group"))
    return with_positions(sharded, "slot", ["rank", "doc_id", "row_id"], by=["shard"])


def _round_up_size(size: Column) -> Column:
    excess_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return size + pmod(-size, F.pow(2.0, excess_bits).cast("long"))


def _block(rank_col: str) -> Column:
    return shiftright(rank_col, _RANK_BLOCK_BITS)
