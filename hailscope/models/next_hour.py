"""A global model that forecasts next-hour demand for all zones.

Demand varies across zones by orders of magnitude, which a tree with a few dozen leaves cannot
resolve. The target is therefore the relative deviation (``excess``) from the zone's baseline for
that time of day (``usual``), and the features use the same relative scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lag, lit, log, log1p, row_number, when

from hailscope.functions import clock
from hailscope.functions.numeric import finite_or_null, median_of_three, null_to_zero
from hailscope.models.history import (
    SIMILARITY_BANDWIDTH,
    before,
    with_day_type_baselines,
)
from hailscope.operators.enrich import with_calendar
from hailscope.operators.features import (
    CALENDAR_FEATURES,
    LAG_HOURS,
    with_events,
    with_holidays,
)
from hailscope.operators.series import running_sum, zone_time_window
from hailscope.operators.tasks import spread
from hailscope.operators.weather import WEATHER_MEASURES, with_latest_weather
from hailscope.period import Period
from hailscope.runtime import materialize

RECENT_HOURS = (3, 24, 168)

FEATURE_GROUPS = {
    "calendar": (*CALENDAR_FEATURES, "holiday"),
    "lag": (
        "log_usual",
        *(f"excess_lag_{hours}" for hours in LAG_HOURS),
        *(f"excess_last_{hours}" for hours in RECENT_HOURS),
    ),
    "weather": (*WEATHER_MEASURES, "weather_missing"),
    "event": (
        "active_events",
        "attendance",
        "attendance_per_trip",
        "departures_per_trip",
    ),
}
DEMAND_FEATURES = (*CALENDAR_FEATURES, *FEATURE_GROUPS["lag"])
ALL_FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

# Added to the baseline before dividing by it, so noise in small counts does not inflate the excess.
PRIOR_TRIPS = 10.0

# Geman-McClure loss scale: the loss is quadratic for small excesses and saturates near this value.
LOSS_WIDTH = 4.0

# Keeps the scale positive for hours with zero baseline demand.
MIN_SCALE = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for a gradient-boosted tree model."""

    depth: int = 4
    trees: int = 12
    step_size: float = 0.15
    min_leaf_weight: float = 0.002
    seed: int = 7

    def estimator(self) -> Estimator:
        return GBTRegressor(
            labelCol="excess",
            weightCol="weight",
            maxDepth=self.depth,
            maxIter=self.trees,
            stepSize=self.step_size,
            minWeightFractionPerNode=self.min_leaf_weight,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Linear:
    """Hyperparameters for ridge regression."""

    penalty: float = 0.01

    def estimator(self) -> Estimator:
        return LinearRegression(
            labelCol="excess", weightCol="weight", regParam=self.penalty
        )


Learner = BoostedTrees | Linear


def build_demand_features(
    series: DataFrame, likeness_width: float = SIMILARITY_BANDWIDTH
) -> DataFrame:
    """Add ``DEMAND_FEATURES``, computed from earlier hours only, and the label ``excess``.

    ``excess_lag_<h>`` is the log-ratio of demand to baseline ``h`` hours ago, and
    ``excess_last_<h>`` is the log-ratio over the trailing ``h`` hours. The label is null for the
    first week, when there is too little history. Non-working days are weekends, plus holidays if
    the series flags them. An infinite ``likeness_width`` weights all days in the baseline equally.
    """
    window = zone_time_window()

    def lag_value(name: str, hours: int) -> Column:
        return null_to_zero(lag(name, hours).over(window))

    def trailing_sum(name: str, hours: int) -> Column:
        return lag_value(f"{name}_so_far", 1) - lag_value(f"{name}_so_far", hours + 1)

    def log_ratio(trips: Column, baseline: Column) -> Column:
        return log((trips + PRIOR_TRIPS) / (baseline + PRIOR_TRIPS))

    excess_cols = {
        f"excess_{kind}_{hours}": log_ratio(
            value_fn("trips", hours), value_fn("usual", hours)
        )
        for kind, value_fn, spans in (
            ("lag", lag_value, LAG_HOURS),
            ("last", trailing_sum, RECENT_HOURS),
        )
        for hours in spans
    }
    # Keep only the part of last week's excess that the current baseline has not absorbed.
    remaining_excess = log_ratio(lag_value("trips", clock.HOURS_PER_WEEK), col("usual"))
    excess_cols["excess_lag_168"] = median_of_three(
        excess_cols["excess_lag_168"], remaining_excess, lit(0.0)
    )
    has_enough_history = row_number().over(window) > clock.HOURS_PER_WEEK
    label = when(has_enough_history, (col("trips") - col("usual")) / col("scale"))
    calendar_df = with_calendar(series, "weekend", time="hour_start")
    baseline_df = with_day_type_baselines(
        calendar_df, _is_non_working_day(calendar_df), width=likeness_width
    )
    return (
        with_baseline(with_calendar(baseline_df, *CALENDAR_FEATURES, time="hour_start"))
        .withColumns(
            {f"{name}_so_far": running_sum(name) for name in ("trips", "usual")}
        )
        .withColumns({**excess_cols, "excess": label})
        .drop("trips_so_far", "usual_so_far")
    )


def with_baseline(table: DataFrame) -> DataFrame:
    """Set ``usual`` to each row's day-type baseline, and derive ``scale`` and ``log_usual``."""
    baseline = when(_is_non_working_day(table), col("usual_free")).otherwise(
        col("usual_working")
    )
    return table.withColumns(
        {"usual": baseline, "scale": baseline + MIN_SCALE, "log_usual": log1p(baseline)}
    )


def build_all_features(
    series: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    events: DataFrame,
    period: Period,
) -> DataFrame:
    """Add ``ALL_FEATURES`` and the label. Holidays are non-working days, and no feature is null."""
    demand_df = build_demand_features(with_holidays(series, holidays))
    table = with_events(with_latest_weather(demand_df, zones, weather), events, period)
    departures = lag("attendance").over(zone_time_window()) - col("attendance")
    return table.withColumns(
        {
            **{
                name: null_to_zero(finite_or_null(col(name)))
                for name in WEATHER_MEASURES
            },
            "weather_missing": col("reading_id").isNull(),
            "attendance_per_trip": col("attendance") / col("scale"),
            "departures_per_trip": greatest(departures, lit(0)) / col("scale"),
        }
    )


def train(
    table: DataFrame,
    features: Sequence[str],
    learner: Learner,
    cutoff: date,
    loss_width: float = LOSS_WIDTH,
) -> PipelineModel:
    """Fit a model to the labelled hours before the cutoff.

    Weighting by ``scale`` suits counts, whose variance grows with their mean. The weights also
    make the loss robust, so that outliers in one zone do not distort the global model; an
    infinite ``loss_width`` gives plain least squares. Trees pick their split points from a sample
    of the rows, so the rows are checkpointed in a fixed order. This makes the fit deterministic,
    and lets Spark recompute the sample after losing an executor instead of failing.
    """
    residual = (col("trips") - col("usual")) / (col("usual") + PRIOR_TRIPS) / loss_width
    weight = (col("scale") / (1 + residual * residual) ** 2).alias("weight")
    labelled_df = table.filter(before(cutoff) & col("excess").isNotNull())
    sorted_df = spread(labelled_df, "locationid").sortWithinPartitions(
        "locationid", "hour_start"
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = materialize(
        assembler.transform(sorted_df).select("features", "excess", weight)
    )
    return PipelineModel([assembler, learner.estimator().fit(train_df)])


def predict(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Add ``forecast``, the predicted trip count, to each row of a feature table."""
    trips = col("usual") + col("prediction") * col("scale")
    scored_df = model.transform(table).withColumn("forecast", greatest(trips, lit(0.0)))
    return scored_df.drop("features", "prediction")


def _is_non_working_day(table: DataFrame) -> Column:
    return (
        col("weekend") | col("holiday")
        if "holiday" in table.columns
        else col("weekend")
    )
