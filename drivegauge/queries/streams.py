"""Queries that replay a full table through each streaming job in three batches, one run each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.operators.detectors import Detectors
from drivegauge.operators.root_cause import SLOW_WRITE_CAUSES
from drivegauge.plans.scoring import train
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.sources.scratch import new_scratch_path
from drivegauge.streaming.alerts import SlowWriteAlerts
from drivegauge.streaming.ingest import CleanIngest
from drivegauge.streaming.job import StreamJob
from drivegauge.streaming.monitors import CauseTimeline, QualityMonitor
from drivegauge.streaming.replay import replay
from drivegauge.streaming.scoring import STREAM_FEATURES, AnomalyScoring
from drivegauge.streaming.spikes import DeviceSpikes


def _replay_raw_feed(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    return replay(inputs.read_raw_feed(spark, data_dir), job)


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed incrementally and return the resulting table."""
    return _replay_raw_feed(
        spark, data_dir, CleanIngest(spark, new_scratch_path(spark, "clean-ingest"))
    )


STREAM_CLEAN_INGEST_SQL = f"SELECT * FROM {sql.cleaned(sql.TYPED_FEED)}"


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily null counts, violation counts and quality scores as uploads arrive."""
    job = QualityMonitor(spark, new_scratch_path(spark, "quality-monitor"))
    uploads_df = inputs.read_uploaded_files(spark, data_dir)
    return replay(uploads_df, job, order=F.hash("file_name"))


STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT event_ts::DATE AS event_date, count(*) AS row_count,
        sum({sql.NULL_CELL_COUNT})::BIGINT AS null_cells,
        sum({sql.RANGE_VIOLATIONS})::BIGINT AS range_violations,
        sum({sql.CATEGORY_VIOLATIONS})::BIGINT AS category_violations,
        100 * (1 - null_cells / (20 * row_count)) AS completeness,
        100 * (1 - range_violations / (9 * row_count)) AS validity,
        100 * (1 - category_violations / (2 * row_count)) AS consistency
    FROM {sql.UPLOADED_READINGS}
    GROUP BY event_date"""


def stream_hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count slow writes in the raw feed by hour and root cause."""
    return _replay_raw_feed(
        spark, data_dir, CauseTimeline(spark, new_scratch_path(spark, "timeline"))
    )


_CAUSE_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (root_cause_label = '{cause}') AS {cause}"
    for cause in SLOW_WRITE_CAUSES
)
STREAM_HOURLY_TIMELINE_SQL = f"""
    SELECT date_trunc('hour', event_ts) AS hour_bucket, count(*) AS row_count, {_CAUSE_COUNT_EXPRS},
        count(*) FILTER (root_cause_label <> 'normal') / count(*) AS slow_rate
    FROM {sql.labelled(sql.TYPED_FEED)}
    WHERE event_ts IS NOT NULL
    GROUP BY hour_bucket"""


def stream_root_cause_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert per slow write in the raw feed, with its root cause and firmware version."""
    job = SlowWriteAlerts(
        spark, new_scratch_path(spark, "alerts"), inputs.path(data_dir, "test_runs")
    )
    return _replay_raw_feed(spark, data_dir, job)


STREAM_ROOT_CAUSE_ALERTS_SQL = f"""
    SELECT row_id, run_id, device_id, event_ts, latency_write_p99_ms, root_cause_label,
        confidence_score, firmware_version, ssd_model, test_type
    FROM {sql.labelled(sql.TYPED_FEED)} LEFT JOIN test_runs USING (run_id)
    WHERE latency_write_p99_ms > 80"""


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both anomaly detectors on the typed readings, then score the raw feed as a stream."""
    model_path = new_scratch_path(spark, "detectors")
    train(inputs.readings(spark, data_dir), model_path, Detectors.of(STREAM_FEATURES))
    job = AnomalyScoring(spark, new_scratch_path(spark, "scores"), model_path)
    return _replay_raw_feed(spark, data_dir, job)


def stream_device_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag write latency spikes in the stream against each device's last 30 readings."""
    return _replay_raw_feed(
        spark, data_dir, DeviceSpikes(spark, new_scratch_path(spark, "spikes"))
    )


STREAM_DEVICE_SPIKES_SQL = f"""
    SELECT row_id, device_id, latency_write_p99_ms,
        CASE WHEN count(latency_write_p99_ms) OVER w >= 5
            THEN avg(latency_write_p99_ms) OVER w END AS rolling_mean_latency,
        (latency_write_p99_ms > 2 * rolling_mean_latency) IS TRUE AS latency_spike
    FROM {sql.TYPED_FEED}
    WHERE device_id IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY row_id ROWS 29 PRECEDING)"""
