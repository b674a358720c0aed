"""Queries for per-row and rolling-window features of telemetry readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.operators import timeseries
from drivegauge.operators.features import STATIC_FEATURES, add_static_features
from drivegauge.operators.rolling import DEVICE_BY_TIME, FLEET_BY_ARRIVAL
from drivegauge.operators.time_frames import add_recent_latency
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.schema import ROW_ID, WRITE_LATENCY

_SERIES_COLUMNS = (
    "total_iops",
    *timeseries.ROLLING_STATISTICS,
    *timeseries.TREND_FEATURES,
)


def _load_fleet_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.add_time_series_features(inputs.readings(spark, data_dir))


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute efficiency, saturation and workload features for each reading."""
    return add_static_features(inputs.readings(spark, data_dir)).select(
        ROW_ID, *STATIC_FEATURES
    )


STATIC_FEATURES_SQL = (
    f"SELECT row_id, {', '.join(STATIC_FEATURES)} FROM {sql.STATIC_FEATURES}"
)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of write latency and IOPS over the fleet's last 30 readings."""
    features_df = timeseries.add_rolling_features(inputs.readings(spark, data_dir))
    return features_df.select(ROW_ID, *timeseries.ROLLING_FEATURES)


ROLLING_STATS_SQL = f"""
    SELECT row_id, {", ".join(timeseries.ROLLING_FEATURES)} FROM {sql.ALL_FEATURES}"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with all static, rolling and trend features, using one shared window."""
    static_df = add_static_features(inputs.readings(spark, data_dir))
    return timeseries.add_time_series_features(static_df).select(
        *static_df.columns, *timeseries.ROLLING_FEATURES, *timeseries.TREND_FEATURES
    )


FEATURE_TABLE_SQL = f"""
    SELECT row_id, {sql.ALL_COLUMNS}, {", ".join(STATIC_FEATURES)},
        {", ".join(timeseries.ROLLING_FEATURES)}, {", ".join(timeseries.TREND_FEATURES)}
    FROM {sql.ALL_FEATURES}"""


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the write latency slope over the fleet's last 30 readings and flag upward trends."""
    return _load_fleet_time_series(spark, data_dir).select(
        ROW_ID, "latency_trend", "latency_trend_flag"
    )


LATENCY_TREND_SQL = (
    f"SELECT row_id, latency_trend, latency_trend_flag FROM {sql.ALL_FEATURES}"
)


def ratio_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose write latency or IOPS exceeds twice the fleet's rolling mean."""
    return _load_fleet_time_series(spark, data_dir).select(
        ROW_ID, "latency_spike", "iops_spike"
    )


RATIO_SPIKES_SQL = f"SELECT row_id, latency_spike, iops_spike FROM {sql.ALL_FEATURES}"


def latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's write latency series with its rolling mean and stddev for plotting."""
    profile_df = timeseries.build_latency_profile(inputs.readings(spark, data_dir))
    return profile_df.select(
        ROW_ID, "event_ts", WRITE_LATENCY, "rolling_mean", "rolling_std"
    )


LATENCY_PROFILE_SQL = f"""
    SELECT row_id, event_ts, latency_write_p99_ms,
        rolling_mean_latency AS rolling_mean, rolling_std_latency AS rolling_std
    FROM {sql.ALL_FEATURES}
    WHERE event_ts IS NOT NULL"""


def sigma_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag write latencies more than three standard deviations above the rolling baseline."""
    spikes_df = timeseries.detect_sigma_spikes(inputs.readings(spark, data_dir))
    return spikes_df.select(ROW_ID, "event_ts", "baseline", "spread", "time_spike")


SIGMA_SPIKES_SQL = f"""
    SELECT row_id, event_ts,
        if(count(latency) OVER w >= 10, avg(latency) OVER w, NULL) AS baseline,
        if(count(latency) OVER w >= 10, stddev_samp(latency) OVER w, NULL) AS spread,
        (spread > 0 AND latency > baseline + 3 * spread) IS TRUE AS time_spike
    FROM (SELECT *, latency_write_p99_ms AS latency FROM {sql.READINGS})
    WHERE event_ts IS NOT NULL
    WINDOW w AS (ORDER BY event_ts, row_id ROWS 29 PRECEDING)"""


def ts_features_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all time-series features in arrival order, for feeds with unreliable timestamps."""
    features_df = timeseries.add_time_series_features(
        inputs.readings(spark, data_dir), FLEET_BY_ARRIVAL
    )
    return features_df.select(ROW_ID, *_SERIES_COLUMNS)


TS_FEATURES_ARRIVAL_ORDER_SQL = f"""
    SELECT row_id, {", ".join(_SERIES_COLUMNS)}
    FROM {sql.with_window_features(sql.STATIC_FEATURES, "ORDER BY row_id")}"""


def ts_features_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all time-series features over a window partitioned by device."""
    device_readings_df = inputs.readings(spark, data_dir).filter(
        F.isnotnull("device_id")
    )
    features_df = timeseries.add_time_series_features(
        device_readings_df, DEVICE_BY_TIME
    )
    return features_df.select(ROW_ID, "device_id", *_SERIES_COLUMNS)


_DEVICE_WINDOW_SPEC = "PARTITION BY device_id ORDER BY event_ts NULLS LAST, row_id"
TS_FEATURES_PER_DEVICE_SQL = f"""
    SELECT row_id, device_id, {", ".join(_SERIES_COLUMNS)}
    FROM {sql.with_window_features(sql.STATIC_FEATURES, _DEVICE_WINDOW_SPEC)}
    WHERE device_id IS NOT NULL"""


def ts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings flagged as latency spikes, IOPS spikes and upward latency trends."""
    return timeseries.summarize_flags(_load_fleet_time_series(spark, data_dir))


TS_SUMMARY_SQL = f"""
    SELECT column_name AS feature, count(*) FILTER (value) AS flagged,
        {sql.rounded_percent("count(*) FILTER (value)", "count(*)")} AS pct
    FROM {sql.cells(sql.ALL_FEATURES, ("latency_spike", "iops_spike", "latency_trend_flag"))}
    GROUP BY feature"""


def rolling_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each write latency to a fleet-wide five-minute window, regardless of fleet size."""
    latency_df = inputs.readings(spark, data_dir).select(
        ROW_ID, "event_ts", WRITE_LATENCY
    )
    return add_recent_latency(latency_df).drop("event_ts", WRITE_LATENCY)


ROLLING_FIVE_MINUTES_SQL = f"""
    SELECT row_id, count(latency) OVER w AS value_count,
        if(value_count >= 5, avg(latency) OVER w, NULL) AS rolling_mean_latency,
        if(value_count >= 5, stddev_samp(latency) OVER w, NULL) AS rolling_std_latency,
        (latency > 2 * rolling_mean_latency) IS TRUE AS latency_spike
    FROM (SELECT *, latency_write_p99_ms AS latency FROM {sql.READINGS})
    WHERE event_ts IS NOT NULL
    WINDOW w AS (ORDER BY epoch_us(event_ts) RANGE 299999999 PRECEDING)"""
