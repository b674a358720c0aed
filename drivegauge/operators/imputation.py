"""Imputation of null feature values with exact medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.operators.features import DETECTOR_FEATURES
from drivegauge.operators.histogram import exact_percentile
from drivegauge.schema import get_existing_columns


def medians(
    df: DataFrame, features: Sequence[str] = DETECTOR_FEATURES
) -> dict[str, float]:
    """Return the median of each feature that has values in ``df``. Scans ``df`` twice."""
    return exact_percentile(df, get_existing_columns(df, features), 0.5)


def filled(fill_values: Mapping[str, float]) -> dict[str, Column]:
    """Return an expression per column that replaces nulls with its fill value."""
    return {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}


def fill_with_medians(
    df: DataFrame, features: Sequence[str] = DETECTOR_FEATURES
) -> DataFrame:
    """Replace each feature's nulls with its median. All-null features stay null."""
    return df.withColumns(filled(medians(df, features)))
