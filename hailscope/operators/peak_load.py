"""Peak demand window of a given length per pickup zone, at full timestamp precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
    window,
)

from hailscope.functions import clock
from hailscope.operators.joins import join_lookup
from hailscope.runtime import materialize


def find_peak_window(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """Return each zone's peak ``trips`` within ``minutes`` and the earliest such ``span_start``.

    A sliding window over trips would sort the busiest zone in one task. To avoid that skew,
    per-minute counts identify candidate start minutes, and only requests in those minutes and in
    the corresponding end minutes are sorted. The result is exact.
    """
    requests = trips.filter(col("pulocationid").isNotNull()).select(
        "pulocationid",
        "request_datetime",
        window("request_datetime", "1 minute")["start"].alias("minute"),
    )
    window_length = lit(minutes * clock.MINUTE)
    is_entering = col("entering")
    boundary_minutes = (
        _find_candidate_starts(requests, minutes)
        .withColumn("entering", explode(lit([False, True])))
        .withColumn(
            "minute",
            when(is_entering, col("start") + window_length).otherwise(col("start")),
        )
    )

    # As the window start slides through a minute, that minute's requests leave the window and
    # requests from the minute one window length later enter it.
    request_time = col("request_datetime")
    window_start = (
        when(is_entering, request_time - window_length)
        .otherwise(request_time)
        .alias("moment")
    )
    changes = (
        join_lookup(requests, materialize(boundary_minutes), ["pulocationid", "minute"])
        .groupBy("pulocationid", "start", "aligned", window_start)
        .agg(
            count_if(is_entering).alias("enter"), count_if(~is_entering).alias("leave")
        )
    )
    delta = col("enter") - col("leave")
    cumulative_delta = F.sum(delta).over(
        Window.partitionBy("pulocationid", "start").orderBy("moment")
    )
    window_counts = changes.withColumn(
        "trips", col("aligned") + cumulative_delta - delta
    )
    candidate_windows = window_counts.filter(col("leave") > 0)
    return candidate_windows.groupBy("pulocationid").agg(
        min_by("moment", struct(-col("trips"), "moment")).alias("span_start"),
        F.max("trips").alias("trips"),
    )


def _find_candidate_starts(requests: DataFrame, minutes: int) -> DataFrame:
    """Return the ``start`` minutes in which a zone's peak window may begin.

    ``aligned`` counts trips in the window starting exactly on the minute. Adding one more minute
    gives an upper bound for any window starting later in that minute, which prunes most minutes.
    """
    counts = requests.groupBy("pulocationid", col("minute").alias("start")).count()
    epoch_minute = clock.elapsed(
        clock.timestamp_ntz_literal(clock.EPOCH), col("start"), clock.MINUTE
    )
    zone_window = Window.partitionBy("pulocationid")

    def forward_count(num_minutes: int) -> Column:
        def cumulative_count(offset: int) -> Column:
            frame = zone_window.orderBy("number").rangeBetween(
                Window.unboundedPreceding, offset
            )
            return F.sum("count").over(frame)

        return cumulative_count(num_minutes - 1) - cumulative_count(0) + col("count")

    bounds = counts.withColumn("number", epoch_minute).withColumns(
        {"aligned": forward_count(minutes), "at_most": forward_count(minutes + 1)}
    )
    candidates = bounds.withColumn("record", F.max("aligned").over(zone_window))
    return candidates.filter(col("at_most") >= col("record")).select(
        "pulocationid", "start", "aligned"
    )
