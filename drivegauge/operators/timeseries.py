"""Rolling-window features that compare each reading with the preceding readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.numeric import exceeds, safe_divide, rounded_percent
from drivegauge.functions.reshape import explode_rows
from drivegauge.operators.features import (
    STATIC_FEATURES,
    add_static_features,
    add_total_iops,
)
from drivegauge.operators.rolling import FLEET_BY_TIME, WindowFrame, add_rolling
from drivegauge.schema import WRITE_LATENCY, column, require_columns

ROLLING_STATISTICS = {
    "rolling_mean_latency": ("mean", WRITE_LATENCY),
    "rolling_std_latency": ("std", WRITE_LATENCY),
    "rolling_mean_iops": ("mean", "total_iops"),
    "rolling_std_iops": ("std", "total_iops"),
}
ROLLING_FEATURES = (*ROLLING_STATISTICS, "burstiness")
TREND_FEATURES = ("latency_trend", "latency_trend_flag", "latency_spike", "iops_spike")

# A latency slope above this many milliseconds per row is flagged as a trend.
TREND_THRESHOLD = 0.5
# A value above this multiple of its rolling mean is flagged as a spike.
SPIKE_MULTIPLIER = 2.0

SIGMA_FRAME = WindowFrame(min_values=10)


def build_features(df: DataFrame, frame: WindowFrame = FLEET_BY_TIME) -> DataFrame:
    """Add the static and rolling features used for anomaly detection and profiling."""
    output_columns = _get_ordered_feature_columns(df)
    # Add static features last to keep them out of the rolling-window shuffle.
    return add_static_features(add_rolling_features(add_total_iops(df), frame)).select(
        output_columns
    )


def drop_derived_features(features_df: DataFrame) -> DataFrame:
    """Drop recomputable features for storage, keeping the rolling statistics and their inputs."""
    input_columns = {source for _, source in ROLLING_STATISTICS.values()}
    return features_df.drop(
        *(name for name in STATIC_FEATURES if name not in input_columns), "burstiness"
    )


def restore_derived_features(stored_df: DataFrame) -> DataFrame:
    """Reverse ``drop_derived_features``. Rows are independent, so this is only a projection."""
    output_columns = _get_ordered_feature_columns(
        stored_df.drop("total_iops", *ROLLING_STATISTICS)
    )
    return add_static_features(_add_burstiness(stored_df)).select(output_columns)


def add_rolling_features(
    df: DataFrame, frame: WindowFrame = FLEET_BY_TIME
) -> DataFrame:
    """Add ``ROLLING_FEATURES``: mean and stddev of write latency and IOPS, plus burstiness."""
    return _add_burstiness(
        add_rolling(_ensure_total_iops(df), frame, ROLLING_STATISTICS)
    )


def rebuild_affected_features(
    df: DataFrame, is_new: Column, frame: WindowFrame = FLEET_BY_TIME
) -> DataFrame:
    """Return ``build_features`` output only for rows whose window frame contains a new row."""
    output_columns = _get_ordered_feature_columns(df)
    flagged_df = add_total_iops(df).withColumn("_new", F.when(is_new, True))
    rolling_df = add_rolling(
        flagged_df, frame, {**ROLLING_STATISTICS, "_new_rows": ("count", "_new")}
    )
    affected_df = rolling_df.filter(F.col("_new_rows") > 0)
    return add_static_features(_add_burstiness(affected_df)).select(output_columns)


def add_time_series_features(
    df: DataFrame,
    frame: WindowFrame = FLEET_BY_TIME,
    trend_threshold: float = TREND_THRESHOLD,
    spike_multiplier: float = SPIKE_MULTIPLIER,
) -> DataFrame:
    """Add ``ROLLING_FEATURES`` and ``TREND_FEATURES`` using a single window.

    Flags are false, not null, when there is insufficient history. Spark prunes any statistics that
    the caller does not select.
    """
    statistics = {**ROLLING_STATISTICS, "latency_trend": ("slope", WRITE_LATENCY)}
    return _add_burstiness(
        add_rolling(_ensure_total_iops(df), frame, statistics)
    ).withColumns(
        {
            "latency_trend_flag": exceeds("latency_trend", trend_threshold),
            "latency_spike": exceeds(
                WRITE_LATENCY, spike_multiplier * F.col("rolling_mean_latency")
            ),
            "iops_spike": exceeds(
                "total_iops", spike_multiplier * F.col("rolling_mean_iops")
            ),
        }
    )


def build_latency_profile(
    df: DataFrame, frame: WindowFrame = FLEET_BY_TIME
) -> DataFrame:
    """Add ``rolling_mean`` and ``rolling_std`` of write latency, dropping null timestamps."""
    statistics = {
        "rolling_mean": ("mean", WRITE_LATENCY),
        "rolling_std": ("std", WRITE_LATENCY),
    }
    return add_rolling(df.filter(F.isnotnull("event_ts")), frame, statistics)


def detect_sigma_spikes(
    df: DataFrame, frame: WindowFrame = SIGMA_FRAME, sigmas: float = 3.0
) -> DataFrame:
    """Flag write latency above ``baseline + sigmas * spread``, dropping null timestamps."""
    profile_df = build_latency_profile(df, frame).withColumnsRenamed(
        {"rolling_mean": "baseline", "rolling_std": "spread"}
    )
    threshold = F.col("baseline") + sigmas * F.col("spread")
    # With zero variance, only rounding error in the mean could put a value above the threshold.
    return profile_df.withColumn(
        "time_spike", exceeds("spread", 0) & exceeds(WRITE_LATENCY, threshold)
    )


def summarize_flags(df: DataFrame) -> DataFrame:
    """Return the row count and percentage of latency spikes, IOPS spikes and rising trends."""
    flags = ("latency_spike", "iops_spike", "latency_trend_flag")
    require_columns(df, flags, "call add_time_series_features first")
    totals = df.agg(
        F.count("*").alias("rows"), *(F.count_if(flag).alias(flag) for flag in flags)
    )
    rows = [
        (flag, F.col(flag), rounded_percent(F.col(flag), F.col("rows")))
        for flag in flags
    ]
    return totals.select(explode_rows(["feature", "flagged", "pct"], rows))


def _get_ordered_feature_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df``, followed by the static features, then the rolling features."""
    return list(
        map(
            column, dict.fromkeys([*add_static_features(df).columns, *ROLLING_FEATURES])
        )
    )


def _ensure_total_iops(df: DataFrame) -> DataFrame:
    return df if "total_iops" in df.columns else add_total_iops(df)


def _add_burstiness(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "burstiness", safe_divide("rolling_std_iops", "rolling_mean_iops")
    )
