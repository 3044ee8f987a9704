"""Train and save a next-hour model, and load it for batch scoring in later runs."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hailscope.functions.clock import timestamp_ntz_literal
from hailscope.models import next_hour
from hailscope.models.history import before
from hailscope.models.next_hour import ALL_FEATURES, BoostedTrees
from hailscope.operators.series import hourly_series
from hailscope.operators.weather import WEATHER_MEASURES
from hailscope.period import Period
from hailscope.plans.study import Study
from hailscope.sources.saved_models import load_model_and_settings, save_model
from hailscope.sources.schemas import require_columns

_REQUIRED_COLUMNS = {
    "zones": ("locationid", "borough"),
    "weather_readings": ("reading_id", "borough", "observed_at", *WEATHER_MEASURES),
    "holidays": ("holiday_date",),
    "venue_events": ("locationid", "starts_at", "ends_at", "expected_attendance"),
}


def train_model(
    study: Study, model_path: str, cutoff: date, learner: BoostedTrees = BoostedTrees()
) -> None:
    """Train on the hours before ``cutoff`` and save the model with its settings for scoring."""
    training_period = Period(study.period.start, cutoff)
    _require_inputs(study)
    model = next_hour.train(
        build_feature_table(study, training_period), ALL_FEATURES, learner, cutoff
    )
    settings = {
        "history_start": training_period.start,
        "cutoff": cutoff,
        **asdict(learner),
    }
    save_model(study.spark, model, model_path, settings)


def score_hours(
    study: Study, model_path: str, first: datetime, last: datetime
) -> DataFrame:
    """Upsert hourly forecasts per zone from ``first`` to ``last`` into ``scored_forecasts``.

    The data ends with the study period, so ``last`` can be at most the first hour after it, for
    which ``trips`` is null. Features always use the model's history start, so a forecast does not
    depend on the requested range. Rescoring an hour overwrites its row.
    """
    model, settings = load_model_and_settings(study.spark, model_path)
    start = date.fromisoformat(settings["history_start"])
    earliest, latest = (
        datetime.combine(day, time()) for day in (start, study.period.end)
    )
    if not earliest <= first <= last <= latest:
        raise ValueError(
            f"Only hours from {earliest} to {latest} can be scored, in that order."
        )
    _require_inputs(study)
    features_df = build_feature_table(
        study, Period(start, last.date() + timedelta(days=1))
    )
    in_range = col("hour_start").between(
        timestamp_ntz_literal(first), timestamp_ntz_literal(last)
    )

    forecast_table = study.table("scored_forecasts")
    run_id = forecast_table.marks.get("run", 0) + 1
    scored_df = next_hour.predict(model, features_df.filter(in_range)).select(
        "locationid",
        "hour_start",
        when(before(study.period.end), col("trips")).alias("trips"),
        "forecast",
        lit(run_id).alias("run"),
    )
    forecast_table.upsert(
        scored_df, ["locationid", "hour_start"], ["run"], marks={"run": run_id}
    )
    return forecast_table.read().filter(in_range).drop("run")


def build_feature_table(study: Study, period: Period) -> DataFrame:
    """Build all next-hour model features for every zone and hour in ``period``."""
    series_df = hourly_series(study.trips, study.zones, period)
    context_dfs = (study.zones, study.weather, study.holidays, study.events)
    return next_hour.build_all_features(series_df, *context_dfs, period)


def _require_inputs(study: Study) -> None:
    for table, columns in _REQUIRED_COLUMNS.items():
        path = study.path(table)
        require_columns(study.spark.read.parquet(path).columns, columns, path)
