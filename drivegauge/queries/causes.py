"""Queries for rule-based anomaly detection and root-cause analysis of slow writes."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import episodes, root_cause, rules
from drivegauge.operators.features import add_total_iops
from drivegauge.operators.refit import refit_without_outliers
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.queries.features import SIGMA_SPIKES_SQL
from drivegauge.schema import ROW_ID


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return root_cause.label_root_causes(inputs.readings(spark, data_dir))


def zscore_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide z-scores for five key metrics and flag rows with any absolute z-score above 3."""
    scored_df = rules.add_baseline_zscores(
        add_total_iops(inputs.readings(spark, data_dir))
    )
    return scored_df.select(ROW_ID, *rules.ZSCORE_COLUMNS, "zscore_anomaly")


_ZSCORE_EXPRS = ", ".join(
    f"{sql.zscore(name)} AS z_{name}" for name in rules.BASELINE_COLUMNS
)
_ABS_ZSCORE_EXPRS = ", ".join(f"abs({name})" for name in rules.ZSCORE_COLUMNS)
ZSCORE_BASELINE_SQL = f"""
    SELECT *, (greatest({_ABS_ZSCORE_EXPRS}) > 3) IS TRUE AS zscore_anomaly
    FROM (SELECT row_id, {_ZSCORE_EXPRS} FROM {sql.STATIC_FEATURES})"""


def zscore_iterative_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively refit the five z-score baselines, excluding outliers, until they converge."""
    readings = add_total_iops(inputs.readings(spark, data_dir))
    return refit_without_outliers(readings, rules.BASELINE_COLUMNS)


def rule_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's threshold, combined-signal and z-score flags, and its coarse root cause."""
    flagged_df = rules.apply_rules(add_total_iops(inputs.readings(spark, data_dir)))
    return flagged_df.select(ROW_ID, *rules.RULE_FLAGS, "is_anomaly", "root_cause")


RULE_ANOMALIES_SQL = f"""
    SELECT row_id,
        (latency_write_p99_ms > 100) IS TRUE AS rule_high_write_latency,
        (cpu_usage_pct > 95) IS TRUE AS rule_high_cpu,
        (io_wait_pct > 30) IS TRUE AS rule_io_contention,
        zscore_anomaly,
        (latency_write_p99_ms > 80 AND io_wait_pct > 20) IS TRUE AS disk_issue,
        (latency_write_p99_ms > 80 AND cpu_usage_pct > 85) IS TRUE AS compute_issue,
        (latency_write_p99_ms > 80 AND cpu_usage_pct < 40 AND io_wait_pct < 10) IS TRUE
            AS suspicious_low_signal_high_latency,
        {" OR ".join(rules.RULE_FLAGS)} AS is_anomaly,
        CASE
            WHEN disk_issue THEN 'disk'
            WHEN compute_issue THEN 'compute'
            WHEN suspicious_low_signal_high_latency THEN 'suspicious'
            ELSE 'other_or_normal'
        END AS root_cause
    FROM {sql.READINGS} JOIN ({ZSCORE_BASELINE_SQL}) USING (row_id)"""


def rule_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide percentage of readings flagged as anomalous by the rules."""
    return rules.anomaly_rate(rule_anomalies(spark, data_dir))


RULE_ANOMALY_RATE_SQL = f"""
    SELECT count(*) AS total_rows, count(*) FILTER (is_anomaly) AS anomaly_rows,
        {sql.rounded_percent("count(*) FILTER (is_anomaly)", "count(*)")} AS anomaly_rate_pct
    FROM ({RULE_ANOMALIES_SQL})"""


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for each rule and for time-based spikes, and how many of them no other rule flags."""
    return rules.rule_hits(
        rules.apply_rules(add_total_iops(inputs.readings(spark, data_dir)))
    )


_RULE_HIT_COUNT_EXPR = " + ".join(f"{flag}::INT" for flag in rules.RULE_FLAGS)
_ALL_FLAGS = f"({RULE_ANOMALIES_SQL}) LEFT JOIN ({SIGMA_SPIKES_SQL}) USING (row_id)"
RULE_HIT_REPORT_SQL = f"""
    SELECT column_name AS rule, count(value) AS checked_rows, count(*) FILTER (value) AS flagged,
        count(*) FILTER (value AND hits = if(column_name = 'time_spike', 0, 1)) AS sole_hits,
        100 * flagged / nullif(checked_rows, 0) AS pct
    FROM {sql.cells(_ALL_FLAGS, (*rules.RULE_FLAGS, "time_spike"), f"{_RULE_HIT_COUNT_EXPR} AS hits")}
    GROUP BY column_name"""


def root_cause_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's root-cause label and a confidence score based on its supporting signals."""
    return _labelled(spark, data_dir).select(
        ROW_ID, root_cause.LABEL_COLUMN, root_cause.CONFIDENCE_COLUMN
    )


ROOT_CAUSE_LABELS_SQL = f"""
    SELECT row_id, root_cause_label, confidence_score FROM {sql.LABELLED_READINGS}"""


def root_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide row count, mean confidence and percentage for each root cause."""
    return root_cause.cause_summary(_labelled(spark, data_dir))


ROOT_CAUSE_SUMMARY_SQL = f"""
    SELECT root_cause_label, count(*) AS row_count,
        {sql.rounded_ratio("sum(confidence_score)", "count(*)", 3)} AS mean_confidence,
        {sql.rounded_percent("count(*)", "(SELECT count(*) FROM telemetry_typed)")} AS pct
    FROM {sql.LABELLED_READINGS}
    GROUP BY root_cause_label"""


def cause_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by coarse root cause and by root-cause label, in a single table."""
    labelled_df = rules.add_combined_signals(_labelled(spark, data_dir))
    return root_cause.count_labels(labelled_df, ["root_cause", root_cause.LABEL_COLUMN])


CAUSE_LABEL_COUNTS_SQL = f"""
    SELECT 'root_cause' AS label_column, root_cause AS label, count(*) AS row_count
    FROM ({RULE_ANOMALIES_SQL}) GROUP BY root_cause
    UNION ALL
    SELECT 'root_cause_label', root_cause_label, count(*)
    FROM {sql.LABELLED_READINGS} GROUP BY root_cause_label"""


def confidence_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for root-cause confidence, overall and per cause."""
    return root_cause.describe_confidence(_labelled(spark, data_dir))


CONFIDENCE_DESCRIBE_SQL = f"""
    SELECT coalesce(root_cause_label, 'all') AS root_cause_label, count(*) AS row_count,
        {sql.rounded_ratio("sum(confidence_score)", "count(*)", 3)} AS mean,
        round_even(stddev_samp(confidence_score), 3) AS std,
        min(confidence_score) AS min_value,
        round_even(quantile_cont(confidence_score, 0.25), 3) AS p25,
        round_even(quantile_cont(confidence_score, 0.5), 3) AS p50,
        round_even(quantile_cont(confidence_score, 0.75), 3) AS p75,
        max(confidence_score) AS max_value
    FROM {sql.LABELLED_READINGS}
    GROUP BY ROLLUP (root_cause_label)"""


def root_cause_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default labels with those from thresholds of 60 ms write latency and 90% memory usage."""
    overrides = {"latency_write_p99_ms": 60.0, "memory_usage_pct": 90.0}
    return root_cause.compare_threshold_labels(
        inputs.readings(spark, data_dir), overrides
    )


ROOT_CAUSE_OVERRIDES_SQL = f"""
    SELECT usual.root_cause_label AS default_label, changed.root_cause_label AS override_label,
        count(*) AS row_count, avg(changed.confidence_score) AS mean_confidence
    FROM {sql.LABELLED_READINGS} AS usual
    JOIN {sql.labelled(sql.READINGS, latency=60, memory=90)} AS changed USING (row_id)
    GROUP BY default_label, override_label"""


def firmware_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down slow-write root causes by firmware version and drive model."""
    runs = inputs.runs(spark, data_dir)
    return root_cause.count_causes_by_run_details(_labelled(spark, data_dir), runs)


FIRMWARE_ROOT_CAUSES_SQL = f"""
    SELECT firmware_version, ssd_model, root_cause_label, count(*) AS row_count,
        count(DISTINCT run_id) AS run_count,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY firmware_version, ssd_model) AS pct,
        avg(latency_write_p99_ms) AS mean_latency
    FROM {sql.LABELLED_READINGS} LEFT JOIN test_runs USING (run_id)
    GROUP BY firmware_version, ssd_model, root_cause_label"""


def slow_write_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's consecutive slow writes into episodes with length, peak and main cause."""
    return episodes.slow_write_episodes(_labelled(spark, data_dir))


_CAUSE_COUNT_EXPRS = ", ".join(
    f"count_if(root_cause_label = '{cause}')" for cause in root_cause.SLOW_WRITE_CAUSES
)
SLOW_WRITE_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, (lag(latency_write_p99_ms) OVER w > 80
            AND event_ts <= lag(event_ts) OVER w + INTERVAL 10 MINUTE) IS NOT TRUE AS opens
        FROM {sql.LABELLED_READINGS}
        WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND latency_write_p99_ms IS NOT NULL
        WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, row_id)
    ), numbered AS (
        SELECT *, count_if(opens) OVER (PARTITION BY device_id ORDER BY event_ts, row_id) AS episode
        FROM marked WHERE latency_write_p99_ms > 80
    )
    SELECT first(row_id ORDER BY event_ts, row_id) AS first_row_id, device_id,
        min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS row_count,
        max(latency_write_p99_ms) AS peak_latency,
        {list(root_cause.SLOW_WRITE_CAUSES)}[list_position([{_CAUSE_COUNT_EXPRS}], greatest({_CAUSE_COUNT_EXPRS}))] AS main_cause
    FROM numbered
    GROUP BY device_id, episode"""
