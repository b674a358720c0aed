"""Persist fitted models as a small Parquet table of parameters and a JSON settings file."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from drivegauge.sources import files
from drivegauge.sources.tables import write_table


class NotFittedError(RuntimeError):
    """Raised when scoring is attempted without a complete fitted model."""


def save(parameters: DataFrame, settings: dict[str, Any], path: str) -> None:
    """Save a model. Settings are cleared first and written last, so a partial save never loads."""
    spark = parameters.sparkSession
    files.write_json(spark, files.join(path, "settings.json"), None)
    write_table(parameters.coalesce(1), files.join(path, "parameters"))
    files.write_json(spark, files.join(path, "settings.json"), settings)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model exists at the path."""
    return _settings(spark, path) is not None


def load(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, Any]]:
    """Load a saved model's parameters and settings."""
    if (settings := _settings(spark, path)) is None:
        raise NotFittedError(
            f"No fitted model at {path}: fit and save one before scoring"
        )
    return spark.read.parquet(files.join(path, "parameters")), settings


def _settings(spark: SparkSession, path: str) -> dict[str, Any] | None:
    if not files.is_committed(spark, files.join(path, "parameters")):
        return None
    return files.read_json(spark, files.join(path, "settings.json"))
