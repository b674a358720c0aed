"""Data profiling queries for readings and their derived features."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import profiling, sketches
from drivegauge.operators.coercion import coerce
from drivegauge.operators.features import add_static_features, add_total_iops
from drivegauge.operators.timeseries import build_features
from drivegauge.plans.reports import run_profile
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.schema import READING_KEY
from drivegauge.sources.scratch import materialize, new_scratch_path


def data_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full data profile and return the distribution of each metric and feature."""
    source_path = inputs.path(data_dir, "telemetry_typed")
    return run_profile(
        spark, source_path, new_scratch_path(spark, "profile")
    ).distribution


DATA_PROFILE_JOB_SQL = f"""
    SELECT column_name, avg(value) AS mean, median(value) AS p50, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.95) AS p95,
        quantile_cont(value, 0.99) AS p99, max(value) AS max_value
    FROM {sql.cells(sql.ALL_FEATURES, profiling.PROFILE_COLUMNS)}
    GROUP BY column_name"""


def metric_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each metric's skew by comparing its mean to its median."""
    features_df = build_features(inputs.readings(spark, data_dir))
    materialized_df = materialize(
        features_df.select(*profiling.PROFILE_COLUMNS), "features"
    )
    return profiling.skew(profiling.distribution(materialized_df))


METRIC_SKEW_SQL = f"""
    SELECT column_name, mean, p50 AS median, mean - p50 AS mean_minus_median,
        mean / nullif(p50, 0) AS mean_to_median_ratio
    FROM ({DATA_PROFILE_JOB_SQL})"""


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between latency, queue depth, system load and IOPS."""
    return profiling.correlation(add_total_iops(inputs.readings(spark, data_dir)))


METRIC_CORRELATION_SQL = f"""
    WITH cells AS {sql.cells(sql.STATIC_FEATURES, profiling.CORRELATED_COLUMNS)}
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        count(a.value + b.value) AS pair_count,
        nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells AS a JOIN cells AS b USING (row_id)
    GROUP BY column_a, column_b"""


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate IOPS, latency and write amplification by device model, SoC and storage tier."""
    return profiling.group_profile(
        add_static_features(inputs.readings(spark, data_dir))
    )


_GROUP_STATISTICS = ", ".join(
    f"avg({name}) AS {name}_mean, median({name}) AS {name}_median, count({name}) AS {name}_count"
    for name in profiling.GROUP_MEASURES
)
GROUP_PROFILE_SQL = f"""
    SELECT device_name, soc_model, storage_tier, {_GROUP_STATISTICS}
    FROM {sql.STATIC_FEATURES}
    GROUP BY device_name, soc_model, storage_tier"""


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (device model, SoC, storage tier) groups by mean IOPS."""
    return profiling.top_groups(group_profile(spark, data_dir))


TOP_GROUPS_SQL = f"""
    SELECT row_number() OVER (
        ORDER BY total_iops_mean DESC NULLS LAST,
            device_name NULLS LAST, soc_model NULLS LAST, storage_tier NULLS LAST
    )::INT AS group_rank, *
    FROM ({GROUP_PROFILE_SQL})
    QUALIFY group_rank <= 20"""


def approx_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's median and tail percentiles in one pass, within 0.1% rank error."""
    return sketches.approximate_distribution(inputs.readings(spark, data_dir))


def approx_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ``group_profile`` medians in one pass, within 1% rank error."""
    return sketches.approximate_group_profile(
        add_static_features(inputs.readings(spark, data_dir))
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of devices, runs and readings per day and overall."""
    keys_df = inputs.read_raw_feed(spark, data_dir).select("run_id", *READING_KEY)
    return sketches.approximate_daily_distinct_counts(coerce(keys_df))
