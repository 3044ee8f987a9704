"""Joins between a large, skewed table and a smaller lookup table.

The lookup is scanned to estimate its size before broadcasting, so it should be stored or
checkpointed to avoid recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from hailscope.functions.numeric import null_to_zero

MAX_BROADCAST_BYTES = 64 * 2**20

# Limits on the lookup's replication factor and total replicated size in a salted join.
MAX_SALT_COPIES = 64
MAX_SALTED_BYTES = 256 * 2**30

_BYTES_PER_FIELD = 16

# Upper bound on a nested value's size, as a multiple of the size of its string representation.
_NESTED_FACTOR = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size in one pass. Nested columns are overestimated."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += null_to_zero(octet_length(name))
        elif "<" in dtype:
            row_bytes += _NESTED_FACTOR * null_to_zero(
                octet_length(col(name).cast("string"))
            )
    return df.agg(null_to_zero(F.sum(row_bytes))).first()[0]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join trip-level ``facts`` to a ``lookup``, handling skewed join keys.

    A small lookup is broadcast to avoid shuffling the facts. Otherwise the join is salted: each
    input partition of the facts joins to one of several replicas of the lookup. Salting by
    partition ID spreads even identical rows and gives a retried task the same salt. Adaptive query
    execution handles any remaining skew.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    lookup_bytes = estimate_size_bytes(lookup)
    if lookup_bytes <= max_broadcast_bytes:
        return facts.join(
            broadcast(lookup), on if isinstance(on, Column) else list(on), how
        )

    num_salts = max(1, min(MAX_SALT_COPIES, MAX_SALTED_BYTES // lookup_bytes))
    facts = facts.withColumn("_salt", spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted_on = (
        on & (facts["_salt"] == salted_lookup["_salt"])
        if isinstance(on, Column)
        else [*on, "_salt"]
    )
    return facts.join(salted_lookup.hint("merge"), salted_on, how).drop("_salt")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``. Small key sets are broadcast to avoid a shuffle."""
    can_broadcast = estimate_size_bytes(keys) <= MAX_BROADCAST_BYTES
    return df.join(
        broadcast(keys) if can_broadcast else keys, keys.columns, "left_semi"
    )


def apply_bloom_filter(
    df: DataFrame, hashes: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Keep the rows whose 64-bit ``_hash`` is in ``hashes``, plus possible false positives.

    The hashes are aggregated into a blocked Bloom filter and broadcast, so ``df`` is not shuffled.
    The filter always fits the broadcast limit; more hashes only raise the false positive rate.
    """
    num_words = max(1, max_broadcast_bytes // (2 * _BYTES_PER_FIELD))
    word_index = pmod(shiftright("_hash", 24), lit(num_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def with_totals(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join ``totals``, which has one row per group, to ``df`` on the ``by`` keys.

    Without keys, ``totals`` is a single row and is read as a scalar subquery, which avoids a join.
    """
    if by:
        return join_lookup(df, totals, by)
    with_struct = df.withColumn("_totals", totals.select(struct("*")).scalar())
    return with_struct.select(*df.columns, "_totals.*")
