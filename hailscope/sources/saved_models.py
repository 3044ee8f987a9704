"""Spark ML model persistence. Publishing through a table hides partial writes from readers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from hailscope.runtime import literal_rows
from hailscope.sources.table import load, store


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, settings: Mapping[str, object]
) -> None:
    """Save a model to a new subdirectory, then record it and its settings in the ``path`` table."""
    model_dir = f"model-{uuid.uuid4().hex}"
    model.save(f"{path}/{model_dir}")
    metadata = (model_dir, json.dumps(settings, default=str))
    store(literal_rows(spark, [metadata], "folder string, settings string"), path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path``."""
    return load_model_and_settings(spark, path)[0]


def load_model_and_settings(
    spark: SparkSession, path: str
) -> tuple[PipelineModel, dict]:
    """Load the latest model saved at ``path``, along with its settings."""
    metadata = load(spark, path).first()
    return PipelineModel.load(f"{path}/{metadata['folder']}"), json.loads(
        metadata["settings"]
    )
