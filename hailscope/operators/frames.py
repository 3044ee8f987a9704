"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct

from hailscope.functions.numeric import is_missing


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any key is null. Unlike ``dropna``, this filter is pushed down to Parquet."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def is_null_or_nan(df: DataFrame, name: str) -> Column:
    """Check a column of any type for null, and a floating-point column for NaN as well."""
    column = col(f"`{name}`")
    return (
        is_missing(column)
        if dict(df.dtypes)[name] in ("float", "double")
        else column.isNull()
    )


def records(items: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs to expand with ``inline``. Fields may be columns or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in item.items()))
            for item in items
        )
    )
