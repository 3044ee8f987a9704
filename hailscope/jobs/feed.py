"""Jobs that ingest trip feed messages and maintain the current version of each ride."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hailscope.operators import feed
from hailscope.sources.table import Table, store_all


def load_messages(
    raw_messages: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write deduplicated messages to ``feed_messages``, or to ``feed_quarantine`` if malformed.

    Returns the union of both tables. With ``strict``, malformed input raises ``InputError`` before
    any write.
    """
    parsed = feed.with_parsed_time(raw_messages, strict)
    is_malformed = col("status") == "malformed"
    tables = {
        "feed_messages": parsed.filter(~is_malformed).drop("request_text"),
        "feed_quarantine": parsed.filter(is_malformed).drop("request_datetime"),
    }
    deduplicated = {
        name: df.dropDuplicates(["message_id"]) for name, df in tables.items()
    }
    accepted, quarantined = store_all(deduplicated, output_dir).values()
    return accepted.unionByName(quarantined, allowMissingColumns=True)


def apply_batch(messages: DataFrame, rides_table: Table) -> None:
    """Upsert a batch of messages into the rides table, inserting, updating and voiding rides.

    Voided rides are retained as tombstones so that a late-arriving older message cannot restore
    them. Batches can therefore overlap, be replayed or arrive out of order.
    """
    rides_table.upsert(
        feed.to_ride_versions(messages), feed.RIDE_KEY, feed.RIDE_VERSION
    )


def get_current_rides(rides_table: Table) -> DataFrame:
    """Return the current version of each ride, excluding voided rides."""
    return feed.drop_voided(rides_table.read())
