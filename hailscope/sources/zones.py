"""Read the zone lookup table, which maps a zone key to its borough and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from hailscope.functions.text import token_to_null
from hailscope.sources import schemas
from hailscope.sources.schemas import InputError, require_columns

# Maps the lookup's CSV header names to output column names.
CSV_COLUMNS = {
    "LocationID": "locationid",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}

# RFC 4180: quotes are doubled, quoted fields may span lines, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TEXT_COLUMNS = ("borough", "zone_name", "service_zone")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from a ``.csv`` path or Parquet, replacing missing-value tokens with null."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_zone_csv(spark, path)
    return _replace_null_tokens(spark.read.schema(schemas.ZONES_SCHEMA).parquet(path))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from a CSV file with a header, accepting columns in any order.

    All fields are read as strings to avoid type inference. Raises ``InputError`` if a column is
    missing or a key is empty, non-integer or duplicated.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    require_columns(header, CSV_COLUMNS, path)
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = (
        spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(schema).csv(path)
    )
    renamed_df = raw_df.select(
        *(col(field).alias(name) for field, name in CSV_COLUMNS.items())
    )
    zones = _replace_null_tokens(
        renamed_df.withColumn("locationid", col("locationid").try_cast("long"))
    )
    require_unique_keys(zones)
    return zones


def require_unique_keys(zones: DataFrame) -> None:
    """Raise ``InputError`` for a null or duplicate key. Duplicates would fan out joins with trips."""
    key_counts = zones.groupBy("locationid").count()
    invalid_row = key_counts.filter(
        col("locationid").isNull() | (col("count") > 1)
    ).first()
    if invalid_row is not None:
        key = invalid_row["locationid"]
        problem = (
            "a null or unreadable key" if key is None else f"the repeated key {key}"
        )
        raise InputError(f"The zone lookup has {problem}")


def _replace_null_tokens(zones: DataFrame) -> DataFrame:
    return zones.withColumns({name: token_to_null(col(name)) for name in _TEXT_COLUMNS})
