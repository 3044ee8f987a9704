"""Outlier removal by distance, duration and fare, with reports on the removed trips.

The rules are applied in order. Stage ``raw`` is all trips, ``c1`` those that pass the distance
rule, ``c2`` those that also pass the duration rule, and ``c3`` the clean trips, which pass all
three. A null or NaN measure fails its rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, rank, when

from hailscope.functions.measures import FARE, MILES, SECONDS_PER_MINUTE
from hailscope.functions.numeric import is_missing, null_to_zero

STAGES = ("raw", "c1", "c2", "c3")
KEPT = "kept"

# Maps each rule to the column it validates, in the order the rules are applied.
RULE_COLUMNS = {"distance": MILES, "duration": "trip_time", "fare": FARE}


@dataclass(frozen=True)
class Limits:
    """Thresholds for a valid trip. ``max_minutes`` is inclusive; the others are exclusive."""

    max_miles: float = 50.0
    max_minutes: int = 180
    min_fare: float = 0.0
    max_fare: float = 150.0

    def rules(self) -> dict[str, Column]:
        """Return each rule's predicate, defined on stored columns to allow Parquet pushdown."""
        return {
            "distance": col(MILES) < self.max_miles,
            "duration": col("trip_time") < (self.max_minutes + 1) * SECONDS_PER_MINUTE,
            "fare": (col(FARE) > self.min_fare) & (col(FARE) < self.max_fare),
        }

    def stages(self) -> dict[str, Column]:
        """Return the cumulative filter condition for each cleaning stage."""
        conditions = accumulate(self.rules().values(), and_, initial=lit(True))
        return dict(zip(STAGES, conditions, strict=True))


def clean(trips: DataFrame, limits: Limits = Limits(), stage: str = "c3") -> DataFrame:
    """Return the trips that pass every rule up to ``stage``; by default, all rules."""
    return trips.filter(limits.stages()[stage])


def outcome(limits: Limits = Limits()) -> Column:
    """Return the name of the first rule a trip fails, or ``kept`` if it passes all of them."""
    failures = (
        when(predicate, None).otherwise(lit(name))
        for name, predicate in limits.rules().items()
    )
    return coalesce(*failures, lit(KEPT))


def count_trips_by_stage(
    outcomes: DataFrame, trip_count: Column | int = 1
) -> DataFrame:
    """Count the ``trips`` remaining at each ``stage``.

    Each input row has an ``outcome`` and represents ``trip_count`` trips.
    """
    outcome_order = [*RULE_COLUMNS, KEPT]
    stage_counts = (
        null_to_zero(
            F.sum(when(col("outcome").isin(outcome_order[i:]), trip_count))
        ).alias(stage)
        for i, stage in enumerate(STAGES)
    )
    return outcomes.agg(*stage_counts).unpivot([], list(STAGES), "stage", "trips")


def count_rule_overlap(trips: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Count trips per combination of rule results, each of which is pass, fail or missing."""
    rule_results = (
        when(is_missing(col(RULE_COLUMNS[name])), "missing")
        .when(predicate, "pass")
        .otherwise("fail")
        .alias(f"{name}_rule")
        for name, predicate in limits.rules().items()
    )
    counts = trips.groupBy(*rule_results).agg(count("*").alias("trips"))
    failures = (when(col(f"{name}_rule") != "pass", name) for name in RULE_COLUMNS)
    first_failure = coalesce(*failures, lit(KEPT)).alias("outcome")
    return counts.select(
        *(f"{name}_rule" for name in RULE_COLUMNS), first_failure, "trips"
    )


def compute_impact_by_zone(trips: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute each pickup zone's trip count per stage, share removed, and raw and clean ranks."""
    stage_counts = (
        count_if(condition).alias(f"{stage}_trips")
        for stage, condition in limits.stages().items()
    )
    zone_counts = (
        trips.filter(col("pulocationid").isNotNull())
        .groupBy("pulocationid")
        .agg(*stage_counts)
    )
    return zone_counts.withColumns(
        {
            "removed_share": (col("raw_trips") - col("c3_trips")) / col("raw_trips"),
            "raw_rank": rank().over(Window.orderBy(desc("raw_trips"))),
            "clean_rank": rank().over(Window.orderBy(desc("c3_trips"))),
        }
    )
