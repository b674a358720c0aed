"""Train the detectors once and apply the saved models to later batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from drivegauge.operators.cleaning import clean
from drivegauge.operators.detectors import DETECTOR_COLUMNS, Detectors, FittedDetectors
from drivegauge.operators.features import add_static_features
from drivegauge.operators.forest import TooFewRowsError
from drivegauge.operators.timeseries import ROLLING_FEATURES, build_features
from drivegauge.operators.zscore import ZScoreModel
from drivegauge.schema import column, get_existing_columns
from drivegauge.sources.scratch import materialize, temporary


def train(
    training_df: DataFrame, path: str, detectors: Detectors = Detectors()
) -> FittedDetectors:
    """Fit both detectors on two or more typed readings and save them to ``path``."""
    needs_rolling_features = not set(detectors.inputs).isdisjoint(ROLLING_FEATURES)
    features = (
        build_features(training_df)
        if needs_rolling_features
        else add_static_features(training_df)
    )
    with temporary(
        features.select(get_existing_columns(features, detectors.inputs)), "features"
    ) as materialized_df:
        fitted = detectors.fit(materialized_df)
    if not fitted.forest.forest.nodes:
        raise TooFewRowsError("The detectors need at least 2 training rows")
    fitted.save(training_df.sparkSession, path)
    return fitted


def score_batch(
    raw_df: DataFrame, path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Clean a new batch and score it with the models saved at ``path``, without refitting.

    Returns the cleaned rows with their features (or only the ``keep`` columns), plus
    ``DETECTOR_COLUMNS``. The forest imputes missing values with the batch's own medians but uses
    its training threshold, so the fraction of flagged rows indicates how far the batch has drifted.
    """
    fitted = FittedDetectors.load(raw_df.sparkSession, path)
    with temporary(clean(raw_df), "cleaned") as cleaned_df:
        features = build_features(cleaned_df)
        keep = features.columns if keep is None else keep
        required_columns = get_existing_columns(features, [*keep, *fitted.features])
        materialized_df = materialize(
            features.select(*map(column, required_columns)), "features"
        )
    return fitted.transform(materialized_df).select(
        *map(column, keep), *DETECTOR_COLUMNS
    )


def measure_drift(readings: DataFrame, zscore_path: str) -> DataFrame:
    """Measure per-feature drift of typed readings from a saved z-score model's baselines."""
    return ZScoreModel.load(readings.sparkSession, zscore_path).drift(
        build_features(readings)
    )
