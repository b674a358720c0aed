"""Queries for device history and test run reporting."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import episodes, runs
from drivegauge.plans.reports import run_test_run_report
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.sources.scratch import new_scratch_path


def _constant_value_streaks_sql(
    column: str, predicate: str, extra_aggs: str = ""
) -> str:
    return f"""
        WITH marked AS (
            SELECT *, {column} IS DISTINCT FROM lag({column}) OVER w AS opens
            FROM {sql.READINGS}
            WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND {predicate}
            WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, row_id)
        ), numbered AS (
            SELECT *, count_if(opens) OVER (PARTITION BY device_id ORDER BY event_ts, row_id) AS n
            FROM marked
        )
        SELECT first(row_id ORDER BY event_ts, row_id) AS first_row_id, device_id,
            min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS row_count,
            {column}, {extra_aggs}
        FROM numbered
        GROUP BY device_id, n, {column}"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-device streaks of five or more readings with constant, nonzero write latency."""
    return episodes.stuck_sensors(inputs.readings(spark, data_dir))


_CONSTANT_LATENCY_STREAKS = _constant_value_streaks_sql(
    "latency_write_p99_ms",
    "latency_write_p99_ms IS NOT NULL",
    "count(DISTINCT event_ts) AS instant_count",
)
STUCK_SENSORS_SQL = f"""
    SELECT * FROM ({_CONSTANT_LATENCY_STREAKS})
    WHERE instant_count >= 5 AND latency_write_p99_ms <> 0"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between a device's consecutive readings within a run."""
    return episodes.reporting_gaps(inputs.readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""
    SELECT device_id, run_id,
        lag(event_ts) OVER (PARTITION BY device_id, run_id ORDER BY event_ts) AS last_heard_at,
        event_ts AS resumed_at,
        (epoch_us(event_ts) - epoch_us(last_heard_at)) / 1e6 AS silent_seconds
    FROM {sql.READINGS}
    WHERE device_id IS NOT NULL AND run_id IS NOT NULL
    QUALIFY silent_seconds > 900"""


def device_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's storage tier history; the dimension table keeps only the first tier."""
    return episodes.tier_history(inputs.readings(spark, data_dir))


DEVICE_TIER_HISTORY_SQL = _constant_value_streaks_sql(
    "storage_tier", "storage_tier IN ('128GB', '256GB', '512GB', '1TB')"
)


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs with no readings, orphaned readings, and readings outside their run's window."""
    return runs.compute_run_coverage(
        inputs.readings(spark, data_dir), inputs.runs(spark, data_dir)
    )


RUN_COVERAGE_SQL = """
    SELECT run_id, status, test_runs.run_id IS NOT NULL AS is_known, count(row_id) AS row_count,
        count(*) FILTER (event_ts < started_at) AS early_rows,
        count(*) FILTER (event_ts > ended_at) AS late_rows
    FROM test_runs FULL JOIN telemetry_typed USING (run_id)
    GROUP BY ALL"""


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-run latency, IOPS, wear and throttling, with a peer-run comparison."""
    source_path = inputs.path(data_dir, "telemetry_raw")
    runs_path = inputs.path(data_dir, "test_runs")
    return run_test_run_report(
        spark, source_path, new_scratch_path(spark, "run-report"), runs_path
    )


RUN_REPORT_JOB_SQL = f"""
    WITH readings AS (
        SELECT * FROM test_runs LEFT JOIN {sql.cleaned(sql.TYPED_FEED)} USING (run_id)
    ), pooled AS (
        SELECT *, median(latency_write_p99_ms) OVER (PARTITION BY ssd_model, test_type) AS peers
        FROM readings
    )
    SELECT run_id, firmware_version, ssd_model, test_type, count(row_id) AS row_count,
        count(DISTINCT device_id) AS device_count,
        count(*) FILTER (latency_write_p99_ms > 80) AS slow_rows,
        quantile_cont(latency_write_p99_ms, 0.5) AS latency_p50,
        quantile_cont(latency_write_p99_ms, 0.99) AS latency_p99,
        avg(read_iops + write_iops) AS mean_iops,
        sum(nand_writes_mb) FILTER (host_writes_mb IS NOT NULL)
            / nullif(sum(host_writes_mb) FILTER (nand_writes_mb IS NOT NULL), 0)
            AS write_amplification,
        sum(thermal_throttling_events) AS throttling_events,
        peers AS peer_latency_p50, latency_p50 / nullif(peers, 0) AS latency_ratio
    FROM pooled
    GROUP BY run_id, firmware_version, ssd_model, test_type, peers"""
