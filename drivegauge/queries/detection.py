"""Queries for anomaly detection with the isolation forest and the z-score detector."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import detectors
from drivegauge.operators.coercion import coerce
from drivegauge.operators.features import DETECTOR_FEATURES
from drivegauge.operators.forest import IsolationForest
from drivegauge.operators.imputation import fill_with_medians
from drivegauge.operators.root_cause import LABEL_COLUMN
from drivegauge.operators.timeseries import build_features
from drivegauge.operators.zscore import ZScoreDetector
from drivegauge.plans import scoring
from drivegauge.plans.enrichment import enrich
from drivegauge.plans.tuning import run_forest_tuning
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.schema import ROW_ID
from drivegauge.sources import models
from drivegauge.sources.scratch import materialize, new_scratch_path, temporary


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(inputs.readings(spark, data_dir)).select(
        ROW_ID, *DETECTOR_FEATURES
    )


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_load_features(spark, data_dir), "features")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 detector features, imputing missing values with each feature's median."""
    return fill_with_medians(_materialize_features(spark, data_dir))


_IMPUTED_FEATURE_EXPRS = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in DETECTOR_FEATURES
)
MEDIAN_IMPUTE_SQL = f"SELECT row_id, {_IMPUTED_FEATURE_EXPRS} FROM {sql.ALL_FEATURES}"


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an isolation forest, and return the nodes of its saved trees."""
    path = new_scratch_path(spark, "forest")
    with temporary(_load_features(spark, data_dir), "features") as materialized_df:
        IsolationForest().fit(materialized_df).save(spark, path)
    nodes, _ = models.load(spark, path)
    return nodes


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with an isolation forest and flag the most anomalous 10%."""
    with temporary(_load_features(spark, data_dir), "features") as materialized_df:
        return IsolationForest().fit_transform(materialized_df, keep=[ROW_ID])


def forest_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save forests for four hyperparameter settings, and compare each with the rule flags."""
    source = inputs.path(data_dir, "telemetry_typed")
    return run_forest_tuning(spark, source, new_scratch_path(spark, "tuning"))


def zscore_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the z-score detector, and return each feature's saved mean and standard deviation."""
    path = new_scratch_path(spark, "zscore")
    ZScoreDetector().fit(_load_features(spark, data_dir)).save(spark, path)
    baselines, _ = models.load(spark, path)
    return baselines


ZSCORE_FIT_SQL = f"""
    SELECT column_name AS feature, count(value) AS value_count, avg(value) AS mean,
        if(min(value) < max(value), stddev_samp(value), NULL) AS std
    FROM {sql.cells(sql.ALL_FEATURES, DETECTOR_FEATURES)}
    GROUP BY feature"""


def zscore_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's maximum absolute z-score across the 13 features and flag scores above 3."""
    scored_df = ZScoreDetector().fit_transform(_materialize_features(spark, data_dir))
    return scored_df.select(ROW_ID, "mz_max_zscore", "mz_anomaly")


_ABS_ZSCORE_EXPRS = ", ".join(f"abs({sql.zscore(name)})" for name in DETECTOR_FEATURES)
ZSCORE_DETECT_SQL = f"""
    SELECT *, (mz_max_zscore > 3) IS TRUE AS mz_anomaly
    FROM (SELECT row_id, greatest({_ABS_ZSCORE_EXPRS}) AS mz_max_zscore FROM {sql.ALL_FEATURES})"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both detectors' results for each reading, and whether either one flags it."""
    return detectors.detect_anomalies(_load_features(spark, data_dir), keep=[ROW_ID])


def score_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the typed readings, then score the cleaned raw feed with the reloaded models."""
    path = new_scratch_path(spark, "detectors")
    scoring.train(inputs.readings(spark, data_dir), path)
    return scoring.score_batch(
        inputs.read_raw_feed(spark, data_dir), path, keep=[ROW_ID]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift of the raw feed from baselines fitted on the typed readings."""
    path = new_scratch_path(spark, "zscore")
    ZScoreDetector().fit(_load_features(spark, data_dir)).save(spark, path)
    return scoring.measure_drift(coerce(inputs.read_raw_feed(spark, data_dir)), path)


_FEED_FEATURES = sql.with_window_features(sql.with_static_features(sql.TYPED_FEED))
FEATURE_DRIFT_SQL = f"""
    WITH baselines AS (
        SELECT column_name, avg(value) AS mean, nullif(stddev_samp(value), 0) AS std
        FROM {sql.cells(sql.ALL_FEATURES, DETECTOR_FEATURES)}
        GROUP BY column_name
    ), scored AS (
        SELECT column_name, (value - mean) / std AS zscore
        FROM {sql.cells(_FEED_FEATURES, DETECTOR_FEATURES)}
        JOIN baselines USING (column_name)
    )
    SELECT column_name AS feature, count(zscore) AS value_count, avg(zscore) AS mean_zscore,
        stddev_samp(zscore) AS std_zscore, count(*) FILTER (abs(zscore) > 3) AS flagged_rows
    FROM scored
    GROUP BY feature"""


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings flagged by each detector and by the two combined."""
    return detectors.detection_summary(detect_anomalies(spark, data_dir))


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged and unflagged readings for the rules, the forest, the z-scores and their union."""
    flags = list(detectors.COMPARED_FLAGS.values())
    return detectors.detector_comparison(
        enrich(inputs.readings(spark, data_dir), flags)
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agreement between the rules, forest and z-scores, and the slow writes all three miss."""
    columns = [*detectors.COMPARED_FLAGS.values(), LABEL_COLUMN]
    return detectors.detector_agreement(
        enrich(inputs.readings(spark, data_dir), columns)
    )


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's mean and maximum score as a sanity check on a run."""
    return detectors.score_statistics(detect_anomalies(spark, data_dir))
