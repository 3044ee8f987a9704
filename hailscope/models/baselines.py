"""Naive week-ahead forecasts used as baselines for evaluating other models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    datediff,
    lag,
    lit,
    pmod,
    to_date,
    unix_date,
)

from hailscope.functions import clock
from hailscope.models.errors import error_metrics
from hailscope.period import Period


def backtest(series: DataFrame, period: Period, num_folds: int = 4) -> DataFrame:
    """Compute per-zone error metrics for three baselines on each of the last ``num_folds`` weeks.

    ``last_week`` repeats the previous week, ``weekly_mean`` averages all prior weeks by hour of
    week, and ``zone_mean`` averages all hours before the fold.
    """
    first_fold = lit(period.last_weeks(num_folds)[0].start)
    day = to_date("hour_start")
    folds_df = series.withColumn(
        "fold_start", date_sub(day, pmod(datediff(day, first_fold), 7))
    )

    by_zone = Window.partitionBy("locationid")
    by_zone_hour = Window.partitionBy(
        "locationid", clock.hour_of_week(col("hour_start"))
    )
    fold = unix_date("fold_start")
    history_frame = (Window.unboundedPreceding, -1)
    methods = {
        "last_week": lag("trips").over(by_zone_hour.orderBy(fold)),
        "weekly_mean": avg("trips").over(
            by_zone_hour.orderBy(fold).rangeBetween(*history_frame)
        ),
        "zone_mean": avg("trips").over(
            by_zone.orderBy(fold).rangeBetween(*history_frame)
        ),
    }
    return (
        folds_df.withColumns(methods)
        .filter(col("fold_start") >= first_fold)
        .unpivot(
            ["locationid", "fold_start", "trips"], list(methods), "method", "forecast"
        )
        .groupBy("locationid", "fold_start", "method")
        .agg(*error_metrics())
    )
