"""Queries for dashboard panels, built individually from readings or together from published data."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import panels
from drivegauge.operators.features import DETECTOR_FEATURES
from drivegauge.operators.root_cause import LABEL_COLUMN, label_root_causes
from drivegauge.operators.timeseries import add_time_series_features, build_features
from drivegauge.operators.zscore import ZScoreDetector
from drivegauge.plans.dashboard import publish_for_dashboard, run_dashboard
from drivegauge.plans.enrichment import enrich
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.queries.detection import ZSCORE_DETECT_SQL
from drivegauge.queries.warehouse import mart_device_overview
from drivegauge.schema import WRITE_LATENCY
from drivegauge.sources.scratch import materialize, new_scratch_path, temporary


def _load_enriched_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return enrich(inputs.readings(spark, data_dir), columns)


def _load_flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_root_causes(add_time_series_features(inputs.readings(spark, data_dir)))


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched readings, build and save all panels from them, and return the mart panels."""
    published_path = new_scratch_path(spark, "published")
    publish_for_dashboard(enrich(inputs.readings(spark, data_dir)), published_path)
    return run_dashboard(spark, published_path, new_scratch_path(spark, "panels"))[
        "mart_panels"
    ]


def device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate and severity band for each device model."""
    columns = ("device_name", "run_id", WRITE_LATENCY, "detected_anomaly")
    return panels.device_health(_load_enriched_readings(spark, data_dir, *columns))


def latency_vs_iops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean write latency, mean IOPS and anomaly rate for each device model."""
    columns = ("device_name", "total_iops", WRITE_LATENCY, "detected_anomaly")
    return panels.latency_vs_iops(_load_enriched_readings(spark, data_dir, *columns))


def soc_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device latency, IOPS and anomaly rate by SoC model."""
    return panels.soc_breakdown(mart_device_overview(spark, data_dir))


def tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device write latency and anomaly rate by storage tier."""
    return panels.tier_breakdown(mart_device_overview(spark, data_dir))


def hourly_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of isolation forest scores by hour."""
    return panels.hourly_box(
        _load_enriched_readings(spark, data_dir, "event_ts", "anomaly_score")
    )


def cause_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of isolation forest scores by root cause."""
    return panels.cause_box(
        _load_enriched_readings(spark, data_dir, LABEL_COLUMN, "anomaly_score")
    )


def cause_zscore_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the readings' maximum absolute z-scores by root cause."""
    features = label_root_causes(build_features(inputs.readings(spark, data_dir)))
    with temporary(
        features.select(LABEL_COLUMN, *DETECTOR_FEATURES), "features"
    ) as materialized_df:
        scores = (
            ZScoreDetector()
            .fit_transform(materialized_df)
            .select(LABEL_COLUMN, "mz_max_zscore")
        )
        return panels.cause_box(materialize(scores, "scores"), "mz_max_zscore")


CAUSE_ZSCORE_BOX_SQL = f"""
    SELECT root_cause_label, count(*) AS row_count, q1, median, q3,
        least(q1, min(score) FILTER (score >= q1 - reach)) AS whisker_low,
        greatest(q3, max(score) FILTER (score <= q3 + reach)) AS whisker_high,
        count(*) FILTER (score NOT BETWEEN q1 - reach AND q3 + reach) AS outlier_count
    FROM (
        SELECT root_cause_label, mz_max_zscore AS score,
            quantile_cont(score, 0.25) OVER w AS q1, quantile_cont(score, 0.5) OVER w AS median,
            quantile_cont(score, 0.75) OVER w AS q3, 1.5 * (q3 - q1) AS reach
        FROM {sql.LABELLED_READINGS} JOIN ({ZSCORE_DETECT_SQL}) USING (row_id)
        WHERE score IS NOT NULL
        WINDOW w AS (PARTITION BY root_cause_label))
    GROUP BY root_cause_label, q1, median, q3"""


def flag_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency spike and upward trend rates by root cause and hour of day."""
    return panels.flag_heatmap(_load_flagged_readings(spark, data_dir))


FLAG_HEATMAP_SQL = f"""
    WITH timed AS (
        SELECT *, hour(event_ts) AS hour_of_day
        FROM {sql.labelled(sql.ALL_FEATURES)} WHERE event_ts IS NOT NULL
    ), grid AS (
        SELECT root_cause_label, unnest(range(24))::INT AS hour_of_day
        FROM (SELECT DISTINCT root_cause_label FROM timed)
    )
    SELECT root_cause_label, hour_of_day, count(row_id) AS row_count,
        avg(latency_spike::INT) AS latency_spike_rate,
        avg(latency_trend_flag::INT) AS latency_trend_rate
    FROM grid LEFT JOIN timed USING (root_cause_label, hour_of_day)
    GROUP BY root_cause_label, hour_of_day"""


def latency_spike_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spike rates from ``flag_heatmap``, pivoted to one column per hour."""
    return panels.flag_grid(_load_flagged_readings(spark, data_dir), "latency_spike")


_HOUR_COLUMNS = ", ".join(
    f"max(latency_spike_rate) FILTER (hour_of_day = {hour}) AS hour_{hour:02}"
    for hour in range(24)
)
LATENCY_SPIKE_GRID_SQL = f"""
    SELECT root_cause_label, {_HOUR_COLUMNS} FROM ({FLAG_HEATMAP_SQL}) GROUP BY root_cause_label"""
