"""Job that loads the zone lookup CSV into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.sources.table import store
from hailscope.sources.zones import read_zone_csv


def load_lookup(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Write the lookup to ``zones``. An invalid file leaves the existing table unchanged."""
    return store(read_zone_csv(spark, csv_path), f"{output_dir}/zones")
