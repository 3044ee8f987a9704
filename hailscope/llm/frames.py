"""DataFrame helpers that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from hailscope.operators.joins import join_lookup
from hailscope.runtime import materialize, session_setting

# Number of salt buckets per shuffle partition used to spread a hot key.
SALTS_PER_PARTITION = 16

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return ``text()`` as UTF-8 bytes."""
    return text().cast("binary")


def id_type(docs: DataFrame) -> str:
    """Return the SQL type of ``doc_id``."""
    return docs.select("doc_id").dtypes[0][1]


def pack_documents(docs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Nest each row in a ``document`` struct and add the derived columns, avoiding name clashes."""
    return docs.select(
        struct("*").alias("document"),
        *(value.alias(name) for name, value in derived_cols.items()),
    )


def identity() -> Column:
    """Return a composite key of document id and text digest that sorts by id, nulls last."""
    digest = unhex(sha2(text(), 256)).alias("digest")
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", digest).alias("identity")


def select_one_row_per_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``identity`` in ``identities``, shuffling the texts once."""
    deduplicated = pack_documents(docs, identity=identity()).dropDuplicates(
        ["identity"]
    )
    return deduplicated.join(identities.hint("merge"), "identity", "left_semi").select(
        "document.*"
    )


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up upstream shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        # Force a new plan: an already executed DataFrame would keep its plan and the old setting.
        return materialize(df.select("*"))


def checkpoint_with_row_id(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame with a unique ``row_id`` that distinguishes even identical rows."""
    return checkpoint_frame(df.withColumn("row_id", monotonically_increasing_id()))


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "row_id",
) -> DataFrame:
    """Join the checkpointed ``df`` to ``groups``, which has one row per key, on a salted key.

    The salt is a hash of ``spread_by``. Each group is replicated only for the salts its rows
    actually use, so rare keys add no overhead and both sides can be of any size.
    """
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated_groups = salted.select(key, "salt").distinct().join(groups, key)
    return salted.join(replicated_groups.hint("merge"), [key, "salt"], how).drop("salt")


def with_positions(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each ``by`` group, sorted by ``order_by``.

    Range partitioning avoids a single-task sort; only one count per partition and group is summed.
    """
    ordered = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    id_cols = {
        "range_id": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    partitioned = checkpoint_frame(ordered.withColumns(id_cols))
    counts = partitioned.groupBy("range_id", *by).agg(
        count("*").alias("n"), F.min(output_col).alias("low")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*by).orderBy("range_id")
    ) - col("n")
    offsets = checkpoint_frame(
        counts.select("range_id", *by, (preceding_count - col("low")).alias("shift"))
    )
    joined = join_lookup(partitioned, offsets, ["range_id", *by])
    return joined.select(
        *df.columns, (col(output_col) + col("shift")).alias(output_col)
    )
