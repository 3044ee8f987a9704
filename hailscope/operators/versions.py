"""Deduplication of versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_cols`` values for each key.

    Uses an aggregate rather than a window, so partial aggregation emits one row per key per task
    and a hot key's millions of versions are never shuffled to a single partition.
    """
    payload = struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        max_by(payload, struct(*order_cols)).alias("winner")
    )
    return latest.select(*key_cols, "winner.*")
