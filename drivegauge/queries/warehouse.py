"""Star schema queries and incremental table updates for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import star
from drivegauge.operators.root_cause import (
    CONFIDENCE_COLUMN,
    LABEL_COLUMN,
    label_root_causes,
)
from drivegauge.operators.timeseries import add_time_series_features
from drivegauge.plans.enrichment import enrich
from drivegauge.plans.late_data import CleanedReadings, DeviceDimension, HourlyTimeline
from drivegauge.plans.warehouse import (
    count_table_rows,
    run_sorted_fact_export,
    run_star_schema,
    with_saved_position,
)
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.schema import (
    DEVICE_ATTRIBUTES,
    POSITION,
    READING_KEY,
    ROW_ID,
    WRITE_LATENCY,
)
from drivegauge.sources.scratch import new_scratch_path

_DETECTION_COLUMNS = ("run_id", "anomaly_score", "detected_anomaly")


def star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, both dimensions and the three marts, and return their row counts."""
    source_path = inputs.path(data_dir, "telemetry_typed")
    return count_table_rows(
        run_star_schema(spark, source_path, new_scratch_path(spark, "star-schema"))
    )


STAR_SCHEMA_JOB_SQL = f"""
    SELECT table_name, row_count
    FROM (
        SELECT count(device_id) FILTER (event_ts IS NOT NULL) AS fact_device_metrics,
            count(DISTINCT device_id) AS dim_device,
            count(DISTINCT event_ts) AS dim_time,
            count(DISTINCT (device_id, device_name, storage_tier, soc_model))
                AS mart_device_overview,
            count(DISTINCT date_trunc('hour', event_ts)) AS mart_anomaly_timeline,
            count(DISTINCT root_cause_label) AS mart_root_cause
        FROM {sql.LABELLED_READINGS})
    UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))"""


def fact_device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have a device ID and timestamp, with features, flags and root cause."""
    return star.fact_device_metrics(
        enrich(inputs.readings(spark, data_dir), star.FACT_COLUMNS)
    )


def sorted_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table sorted by device and time, and read it back with row positions."""
    source_path = inputs.path(data_dir, "telemetry_typed")
    exported_df = run_sorted_fact_export(
        spark, source_path, new_scratch_path(spark, "sorted-fact")
    )
    return with_saved_position(exported_df).select(
        POSITION, ROW_ID, *READING_KEY, WRITE_LATENCY, LABEL_COLUMN
    )


SORTED_FACT_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY device_id, event_ts, row_id) - 1 AS position,
        row_id, device_id, event_ts, latency_write_p99_ms, root_cause_label
    FROM {sql.LABELLED_READINGS}
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL"""


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's model, storage tier and SoC from its earliest reading."""
    return star.dim_device(inputs.readings(spark, data_dir))


DIM_DEVICE_SQL = """
    SELECT device_id, device_name, storage_tier, soc_model
    FROM telemetry_typed
    WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_ts NULLS LAST, row_id) = 1"""


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UTC calendar attributes for each distinct event timestamp."""
    return star.dim_time(inputs.readings(spark, data_dir))


DIM_TIME_SQL = f"""
    SELECT DISTINCT event_ts, event_ts::DATE AS date, hour(event_ts)::INT AS hour,
        dayname(event_ts) AS day_of_week, week(event_ts)::INT AS week,
        month(event_ts)::INT AS month, year(event_ts)::INT AS year
    FROM {sql.READINGS}
    WHERE event_ts IS NOT NULL"""


def mart_device_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency, load, wear and anomaly rate per device."""
    columns = [
        "device_id",
        *DEVICE_ATTRIBUTES,
        *star.OVERVIEW_METRICS,
        *_DETECTION_COLUMNS,
    ]
    return star.mart_device_overview(enrich(inputs.readings(spark, data_dir), columns))


def mart_anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide anomaly counts per hour and detector, with the hourly anomaly rate."""
    columns = ["event_ts", "run_id", *star.TIMELINE_FLAGS]
    return star.mart_anomaly_timeline(enrich(inputs.readings(spark, data_dir), columns))


def mart_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts, confidence and detector results per root cause."""
    columns = [LABEL_COLUMN, CONFIDENCE_COLUMN, *_DETECTION_COLUMNS]
    return star.mart_root_cause(enrich(inputs.readings(spark, data_dir), columns))


def star_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily latency, slow writes and spikes by the device dimension's SoC and tier."""
    readings = inputs.readings(spark, data_dir)
    fact_df = star.fact_device_metrics(
        label_root_causes(add_time_series_features(readings))
    )
    return star.build_daily_rollup(
        fact_df, star.dim_device(readings), star.dim_time(readings)
    )


STAR_DAILY_ROLLUP_SQL = f"""
    SELECT date, devices.soc_model, devices.storage_tier, day_of_week, count(*) AS row_count,
        count(DISTINCT device_id) AS device_count,
        count(*) FILTER (root_cause_label <> 'normal') AS slow_rows,
        count(*) FILTER (latency_spike) AS spike_rows,
        avg(latency_write_p99_ms) AS mean_latency
    FROM {sql.labelled(sql.ALL_FEATURES)}
    JOIN ({DIM_DEVICE_SQL}) AS devices USING (device_id)
    JOIN ({DIM_TIME_SQL}) USING (event_ts)
    GROUP BY ALL"""


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned main feed, then merge the late batch twice to simulate a retry."""
    cleaned_table = CleanedReadings(spark, new_scratch_path(spark, "cleaned"))
    cleaned_table.merge(inputs.read_raw_feed(spark, data_dir), "raw")
    late_df = inputs.read_late_delivery(spark, data_dir)
    cleaned_table.merge(late_df, "late")
    cleaned_table.merge(late_df, "late")
    return cleaned_table.read()


_BOTH_DELIVERIES = sql.typed(
    "(SELECT 'raw' AS source, * FROM telemetry_raw UNION ALL SELECT 'late', * FROM telemetry_late)"
)
MERGE_LATE_READINGS_SQL = (
    f"SELECT * FROM {sql.cleaned(_BOTH_DELIVERIES, 'source DESC, row_id')}"
)


def upsert_dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main feed's devices, then upsert the late batch twice to simulate a retry."""
    device_dimension = DeviceDimension(spark, new_scratch_path(spark, "dim-device"))
    device_dimension.upsert(inputs.read_raw_feed(spark, data_dir))
    late_df = inputs.read_late_delivery(spark, data_dir)
    device_dimension.upsert(late_df)
    device_dimension.upsert(late_df)
    return device_dimension.read()


UPSERT_DIM_DEVICE_SQL = f"""
    SELECT device_id, device_name, storage_tier, soc_model, event_ts AS first_event_ts,
        CASE
            WHEN source = 'raw' THEN 'unchanged'
            WHEN bool_or(source = 'raw') OVER (PARTITION BY device_id) THEN 'updated'
            ELSE 'inserted'
        END AS change_type
    FROM {_BOTH_DELIVERIES}
    WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY event_ts NULLS LAST, source DESC, row_id) = 1"""


def refresh_hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main feed's timeline, then refresh late-data hours twice to simulate a retry."""
    cleaned_table = CleanedReadings(spark, new_scratch_path(spark, "cleaned"))
    timeline = HourlyTimeline(spark, new_scratch_path(spark, "timeline"))
    cleaned_table.merge(inputs.read_raw_feed(spark, data_dir), "raw")
    timeline.refresh(cleaned_table, "raw")
    cleaned_table.merge(inputs.read_late_delivery(spark, data_dir), "late")
    timeline.refresh(cleaned_table, "late")
    timeline.refresh(cleaned_table, "late")
    return timeline.read()


REFRESH_HOURLY_TIMELINE_SQL = f"""
    SELECT date_trunc('hour', event_ts) AS hour_bucket, count(*) AS row_count,
        count(*) FILTER (source = 'late') AS late_rows,
        count(DISTINCT device_id) AS device_count,
        count(*) FILTER (latency_write_p99_ms > 80) AS slow_rows,
        avg(latency_write_p99_ms) AS mean_latency,
        CASE late_rows WHEN 0 THEN 'unchanged' WHEN row_count THEN 'inserted' ELSE 'updated' END
            AS change_type
    FROM ({MERGE_LATE_READINGS_SQL})
    GROUP BY hour_bucket"""
