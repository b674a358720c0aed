"""Interpretable rule-based anomaly detection: fixed thresholds, combined signals and z-scores."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.numeric import exceeds, holds, percent, rounded_percent
from drivegauge.functions.reshape import explode_rows
from drivegauge.operators.quality_rules import count_true
from drivegauge.operators.root_cause import SLOW_WRITE_THRESHOLD_MS
from drivegauge.operators.timeseries import detect_sigma_spikes
from drivegauge.operators.zscore import ZScoreDetector, ZScoreModel, max_abs_zscore
from drivegauge.schema import READ_LATENCY, WRITE_LATENCY, require_columns

# Metrics standardised against the fleet-wide baseline.
BASELINE_COLUMNS = (
    WRITE_LATENCY,
    READ_LATENCY,
    "cpu_usage_pct",
    "io_wait_pct",
    "total_iops",
)
ZSCORE_COLUMNS = tuple(f"z_{name}" for name in BASELINE_COLUMNS)

# Each flag is set when its metric is strictly above the threshold.
THRESHOLD_RULES = {
    "rule_high_write_latency": (WRITE_LATENCY, 100),
    "rule_high_cpu": ("cpu_usage_pct", 95),
    "rule_io_contention": ("io_wait_pct", 30),
}
# A slow write is attributed to load above the BUSY threshold; load below IDLE counts as idle.
BUSY_IO_WAIT_PCT, IDLE_IO_WAIT_PCT = 20, 10
BUSY_CPU_PCT, IDLE_CPU_PCT = 85, 40
# Coarse root cause for each combined signal, in priority order.
COARSE_CAUSES = {
    "disk_issue": "disk",
    "compute_issue": "compute",
    "suspicious_low_signal_high_latency": "suspicious",
}
RULE_FLAGS = (*THRESHOLD_RULES, "zscore_anomaly", *COARSE_CAUSES)
RULE_COLUMNS = (*ZSCORE_COLUMNS, *RULE_FLAGS, "is_anomaly", "root_cause")


def apply_rules(df: DataFrame, baseline: ZScoreModel | None = None) -> DataFrame:
    """Add all ``RULE_COLUMNS``. ``is_anomaly`` is true if any of the ``RULE_FLAGS`` is set."""
    flagged = add_combined_signals(
        add_threshold_flags(add_baseline_zscores(df, baseline))
    )
    return flagged.withColumn("is_anomaly", reduce(or_, map(F.col, RULE_FLAGS)))


def add_threshold_flags(df: DataFrame) -> DataFrame:
    """Add a flag column for each rule in ``THRESHOLD_RULES``."""
    return df.withColumns(
        {flag: exceeds(*rule) for flag, rule in THRESHOLD_RULES.items()}
    )


def add_combined_signals(df: DataFrame) -> DataFrame:
    """Flag slow writes by concurrent system load and assign a coarse ``root_cause``."""
    is_slow = exceeds(WRITE_LATENCY, SLOW_WRITE_THRESHOLD_MS)
    cpu = F.col("cpu_usage_pct")
    io_wait = F.col("io_wait_pct")
    is_idle = holds((cpu < IDLE_CPU_PCT) & (io_wait < IDLE_IO_WAIT_PCT))
    causes = [F.when(F.col(flag), cause) for flag, cause in COARSE_CAUSES.items()]
    return df.withColumns(
        {
            "disk_issue": is_slow & holds(io_wait > BUSY_IO_WAIT_PCT),
            "compute_issue": is_slow & holds(cpu > BUSY_CPU_PCT),
            "suspicious_low_signal_high_latency": is_slow & is_idle,
        }
    ).withColumn("root_cause", F.coalesce(*causes, F.lit("other_or_normal")))


def fit_baseline(df: DataFrame) -> ZScoreModel:
    """Fit the fleet-wide mean and standard deviation of the ``BASELINE_COLUMNS``."""
    require_columns(df, BASELINE_COLUMNS, "call add_static_features first")
    return ZScoreDetector(BASELINE_COLUMNS).fit(df)


def add_baseline_zscores(
    df: DataFrame, baseline: ZScoreModel | None = None
) -> DataFrame:
    """Add ``ZSCORE_COLUMNS`` and ``zscore_anomaly``, fitting ``baseline`` on ``df`` if omitted."""
    baseline = baseline or fit_baseline(df)
    zscores = {f"z_{name}": zscore for name, zscore in baseline.zscores(df).items()}
    return df.withColumns(zscores).withColumn(
        "zscore_anomaly",
        holds(max_abs_zscore(map(F.col, zscores)) > baseline.threshold),
    )


def anomaly_rate(flagged: DataFrame) -> DataFrame:
    """Return one row with the total row count, anomaly count and anomaly percentage."""
    require_columns(flagged, ["is_anomaly"], "call apply_rules first")
    row_count = F.count("*")
    anomaly_count = F.count_if("is_anomaly")
    return flagged.agg(
        row_count.alias("total_rows"),
        anomaly_count.alias("anomaly_rows"),
        rounded_percent(anomaly_count, row_count).alias("anomaly_rate_pct"),
    )


def rule_hits(flagged: DataFrame) -> DataFrame:
    """Count the rows checked, flagged and exclusively flagged by each rule and by ``time_spike``.

    ``time_spike`` is not a rule, so its ``sole_hits`` are the spikes that ``is_anomaly`` misses.
    """
    require_columns(flagged, RULE_FLAGS, "call apply_rules first")
    hit_counts_df = flagged.withColumn("_hits", count_true(map(F.col, RULE_FLAGS)))

    def count_hits(
        df: DataFrame, flags: Sequence[str], exclusive_hit_count: int
    ) -> DataFrame:
        is_exclusive = F.col("_hits") == exclusive_hit_count
        rows = [
            (
                flag,
                F.count("*"),
                F.count_if(flag),
                F.count_if(F.col(flag) & is_exclusive),
            )
            for flag in flags
        ]
        return df.agg(
            explode_rows(["rule", "checked_rows", "flagged", "sole_hits"], rows)
        )

    summary_df = count_hits(hit_counts_df, RULE_FLAGS, 1).union(
        count_hits(detect_sigma_spikes(hit_counts_df), ["time_spike"], 0)
    )
    return summary_df.withColumn(
        "pct", percent(F.col("flagged"), F.col("checked_rows"))
    )
