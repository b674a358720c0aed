"""The star schema over enriched readings: one fact table, two dimensions and three marts.

Measures missing from the input are skipped. A mart's row count includes only readings with a
non-null ``run_id``, while its other measures cover all readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions import utc
from drivegauge.operators.root_cause import (
    CONFIDENCE_COLUMN,
    LABEL_COLUMN,
    is_slow_write,
)
from drivegauge.schema import (
    DEVICE_ATTRIBUTES,
    READING_KEY,
    ROW_ID,
    WRITE_LATENCY,
    get_existing_columns,
    require_columns,
)

# Fact table columns, in output order.
FACT_COLUMNS = (
    "row_id",
    "run_id",
    "event_ts",
    "device_id",
    "read_iops",
    "write_iops",
    "total_iops",
    "read_throughput_mb_s",
    "write_throughput_mb_s",
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "utilization_pct",
    "nvme_queue_depth",
    "cpu_usage_pct",
    "memory_usage_pct",
    "io_wait_pct",
    "host_writes_mb",
    "nand_writes_mb",
    "thermal_throttling_events",
    "write_amplification",
    "throughput_per_iop",
    "saturation_score",
    "io_mix",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
    "burstiness",
    "anomaly_score",
    "if_anomaly",
    "mz_anomaly",
    "detected_anomaly",
    "root_cause_label",
    "confidence_score",
    "latency_trend",
    "latency_trend_flag",
    "latency_spike",
    "iops_spike",
)
# Metrics averaged in the device overview mart.
OVERVIEW_METRICS = (
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "total_iops",
    "cpu_usage_pct",
    "io_wait_pct",
    "utilization_pct",
    "write_amplification",
    "saturation_score",
)
# Flags counted in the anomaly timeline mart.
TIMELINE_FLAGS = ("detected_anomaly", "if_anomaly", "mz_anomaly", "is_anomaly")

MART_DECIMALS = 4


def fact_device_metrics(enriched_df: DataFrame) -> DataFrame:
    """Return all readings with a non-null device ID and timestamp, including duplicates."""
    require_columns(
        enriched_df, READING_KEY, "a fact row refers to a device and a time"
    )
    return enriched_df.select(get_existing_columns(enriched_df, FACT_COLUMNS)).dropna(
        subset=READING_KEY
    )


def dim_device(readings: DataFrame, row_key: str = ROW_ID) -> DataFrame:
    """Return one row per device, with the unmodified attributes of its earliest reading."""
    return get_first_device_readings(readings, row_key).drop("first_event_ts")


def get_first_device_readings(readings: DataFrame, row_key: str = ROW_ID) -> DataFrame:
    """Return the ``dim_device`` rows with ``first_event_ts``. Null timestamps sort last."""
    value_columns = [
        F.col(name) for name in get_existing_columns(readings, DEVICE_ATTRIBUTES)
    ]
    sort_keys = [F.col(row_key)]
    if "event_ts" in readings.columns:
        value_columns.append(F.col("event_ts").alias("first_event_ts"))
        sort_keys = [F.isnull("event_ts"), F.col("event_ts"), *sort_keys]
    return (
        readings.filter(F.isnotnull("device_id"))
        .groupBy("device_id")
        .agg(F.min_by(F.struct(*value_columns), F.struct(*sort_keys)).alias("first"))
        .select("device_id", "first.*")
    )


def dim_time(readings: DataFrame) -> DataFrame:
    """Return one row per distinct timestamp, with its UTC calendar attributes and ISO week."""
    date = utc.to_date("event_ts")
    return (
        _filter_timestamped(readings)
        .select("event_ts")
        .distinct()
        .withColumns(
            {
                "date": date,
                "hour": utc.hour_of_day("event_ts"),
                "day_of_week": utc.day_name(date),
                "week": F.weekofyear(date),
                "month": F.month(date),
                "year": F.year(date),
            }
        )
    )


def mart_device_overview(enriched_df: DataFrame) -> DataFrame:
    """Return mean latency, load, wear and anomaly rate by device and attributes.

    Rows are sorted by anomaly rate, descending.
    """
    require_columns(enriched_df, ["detected_anomaly"], "call detect_anomalies first")
    measures = _build_mean_aggregates(
        enriched_df, *OVERVIEW_METRICS, "anomaly_score", "detected_anomaly"
    )
    counts = [
        F.count(name).alias("row_count")
        for name in get_existing_columns(enriched_df, ["run_id"])
    ]
    keys = get_existing_columns(enriched_df, ["device_id", *DEVICE_ATTRIBUTES])
    # Most devices tie at a rate of 0. Sorting by the keys too lets Spark split them between tasks.
    return (
        enriched_df.groupBy(keys)
        .agg(*measures, *counts)
        .orderBy(F.desc("anomaly_rate"), *keys)
    )


def mart_anomaly_timeline(enriched_df: DataFrame) -> DataFrame:
    """Count flagged readings per UTC hour and detector.

    The rate divides all detections by the readings with a non-null ``run_id``, so it can exceed 1.
    """
    counts = [
        F.count_if(flag).alias(flag)
        for flag in get_existing_columns(enriched_df, TIMELINE_FLAGS)
    ]
    timeline = (
        _filter_timestamped(enriched_df)
        .groupBy(utc.truncate_to_hour("event_ts").alias("hour_bucket"))
        .agg(F.count("run_id").alias("total_rows"), *counts)
    )
    if "detected_anomaly" in enriched_df.columns:
        rate = F.try_divide("detected_anomaly", "total_rows")
        timeline = timeline.withColumn("anomaly_rate", F.bround(rate, MART_DECIMALS))
    return timeline.orderBy("hour_bucket")


def mart_root_cause(enriched_df: DataFrame) -> DataFrame:
    """Return row count, mean confidence and detector results by root cause, most frequent first."""
    if LABEL_COLUMN not in enriched_df.columns:
        enriched_df = enriched_df.limit(0).withColumn(
            LABEL_COLUMN, F.lit(None).cast("string")
        )
    measures = _build_mean_aggregates(
        enriched_df, CONFIDENCE_COLUMN, "detected_anomaly", "anomaly_score"
    )
    return (
        enriched_df.groupBy(LABEL_COLUMN)
        .agg(F.count("run_id").alias("row_count"), *measures)
        .orderBy(F.desc("row_count"), LABEL_COLUMN)
    )


def build_marts(enriched_df: DataFrame) -> dict[str, DataFrame]:
    """Build the three marts, keyed by published table name."""
    return {
        "mart_device_overview": mart_device_overview(enriched_df),
        "mart_anomaly_timeline": mart_anomaly_timeline(enriched_df),
        "mart_root_cause": mart_root_cause(enriched_df),
    }


def build_daily_rollup(
    fact_df: DataFrame, dim_device_df: DataFrame, dim_time_df: DataFrame
) -> DataFrame:
    """Aggregate daily latency, slow writes and spikes by ``dim_device`` SoC model and storage tier.

    The fact table is pre-aggregated to one row per device and day before joining the dimensions,
    which avoids join key skew and turns the distinct device count into a plain count.
    """
    device_daily_df = fact_df.groupBy(
        "device_id", utc.to_date("event_ts").alias("date")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_slow_write()).alias("slow"),
        F.count_if("latency_spike").alias("spikes"),
        F.sum(WRITE_LATENCY).alias("latency_sum"),
        F.count(WRITE_LATENCY).alias("latencies"),
    )
    keys = ["date", "soc_model", "storage_tier"]
    measures = {
        "row_count": F.sum("rows"),
        "device_count": F.count("*"),
        "slow_rows": F.sum("slow"),
        "spike_rows": F.sum("spikes"),
        "mean_latency": F.try_divide(F.sum("latency_sum"), F.sum("latencies")),
    }
    return (
        device_daily_df.join(dim_device_df, "device_id")
        .groupBy(*keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(dim_time_df.select("date", "day_of_week").distinct(), "date")
        .select(*keys, "day_of_week", *measures)
    )


def _filter_timestamped(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null ``event_ts``, or no rows if the column is missing."""
    if "event_ts" not in readings.columns:
        readings = readings.withColumn("event_ts", F.lit(None).cast("timestamp"))
    return readings.filter(F.isnotnull("event_ts"))


def _build_mean_aggregates(enriched_df: DataFrame, *columns: str) -> list[Column]:
    """Build rounded means named after their columns (``anomaly_rate`` for ``detected_anomaly``)."""
    return [
        F.bround(F.avg(F.col(name).cast("double")), MART_DECIMALS).alias(
            "anomaly_rate" if name == "detected_anomaly" else name
        )
        for name in get_existing_columns(enriched_df, columns)
    ]
