"""Feature importance for the gradient-boosted next-hour model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    first,
    lead,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    to_date,
    when,
    xxhash64,
)

from hailscope.models.next_hour import FEATURE_GROUPS, predict, with_baseline
from hailscope.runtime import literal_rows

SHUFFLE_BUCKETS = 64

_BASELINE_COLUMNS = ("usual_working", "usual_free")


def compute_permutation_importance(
    model: PipelineModel, test_df: DataFrame
) -> DataFrame:
    """Return one row per feature, ranked by permutation importance (``position`` 1 is highest).

    ``rmse_increase`` is the increase in the full forecast's RMSE on the held-out ``test_df`` when
    the feature is permuted, so a feature that only fitted noise scores about zero. Permutation
    also affects the baseline: hour of day, weekend and holiday select which baseline applies, and
    permuting ``log_usual`` permutes the whole baseline. ``importance`` is the feature's share of
    the trees' training gain, which covers only their correction to that baseline.
    """
    assembler, gbt_model = model.stages
    features = assembler.getInputCols()
    feature_to_group = {
        name: group for group, names in FEATURE_GROUPS.items() for name in names
    }
    gains = literal_rows(
        test_df.sparkSession,
        zip(
            features,
            map(feature_to_group.get, features),
            gbt_model.featureImportances.toArray(),
            strict=True,
        ),
        "feature string, feature_group string, importance double",
    )

    scored_df = predict(model, test_df).withColumnRenamed("forecast", "intact_forecast")
    permuted_rmse, original_rmse = (
        sqrt(avg((col("trips") - col(name)) ** 2))
        for name in ("forecast", "intact_forecast")
    )
    rmse_increases = (
        predict(model, with_baseline(_permute_features(scored_df, features)))
        .groupBy("feature")
        .agg((permuted_rmse - original_rmse).alias("rmse_increase"))
    )
    rank = row_number().over(Window.orderBy(desc("rmse_increase"), "feature"))
    return gains.join(rmse_increases, "feature").withColumn("position", rank)


def _permute_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Copy each row once per ``feature``, taking that feature's value from another random row.

    Hour of day is permuted within the same zone and date, together with the zone's baselines for
    the substituted hour.
    """
    row_hash = xxhash64("locationid", "hour_start")
    feature = col("feature")
    values = struct(*features, *_BASELINE_COLUMNS)

    def permute_within(*partition_keys: Column | str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(row_hash)
        return coalesce(lead(values).over(window), first(values).over(window))

    source_row = when(feature == "hour_of_day", col("same_day")).otherwise(
        col("anywhere")
    )
    exploded_df = (
        df.withColumn("same_day", permute_within("locationid", to_date("hour_start")))
        .withColumn("anywhere", permute_within(pmod(row_hash, SHUFFLE_BUCKETS)))
        .withColumn("feature", explode(lit(features)))
    )
    conditions = {name: feature == name for name in features}
    conditions |= dict.fromkeys(
        _BASELINE_COLUMNS, feature.isin("hour_of_day", "log_usual")
    )
    permuted_cols = {
        name: when(condition, source_row[name]).otherwise(col(name))
        for name, condition in conditions.items()
    }
    return exploded_df.withColumns(permuted_cols).drop("same_day", "anywhere")
