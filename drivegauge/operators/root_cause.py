"""Root cause classification for slow writes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.functions.numeric import exceeds, percent, rounded_percent
from drivegauge.functions.utc import truncate_to_hour
from drivegauge.operators.runs import join_run_details
from drivegauge.schema import WRITE_LATENCY, require_columns

# A signal is active when its metric is strictly above the threshold.
DEFAULT_THRESHOLDS = {
    "latency_write_p99_ms": 80.0,
    "io_wait_pct": 20.0,
    "cpu_usage_pct": 85.0,
    "memory_usage_pct": 85.0,
}
SLOW_WRITE_THRESHOLD_MS = DEFAULT_THRESHOLDS[WRITE_LATENCY]

# Root cause for each signal, in priority order. The first active signal labels a slow write.
SIGNAL_TO_CAUSE = {
    "io_wait_pct": "disk_bottleneck",
    "cpu_usage_pct": "cpu_bottleneck",
    "memory_usage_pct": "memory_pressure",
}
UNKNOWN_CAUSE = "suspicious_unknown"
NORMAL = "normal"
SLOW_WRITE_CAUSES = (*SIGNAL_TO_CAUSE.values(), UNKNOWN_CAUSE)

LABEL_COLUMN = "root_cause_label"
CONFIDENCE_COLUMN = "confidence_score"

_MISSING_LABEL_HINT = "call label_root_causes first"


def label_root_causes(
    df: DataFrame, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Add ``root_cause_label`` and ``confidence_score``, the fraction of signals that are active.

    Rows without the latency signal are ``normal`` regardless of other metrics. ``thresholds``
    overrides some or all of ``DEFAULT_THRESHOLDS``.
    """
    merged_thresholds = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    if unknown := sorted(merged_thresholds.keys() - DEFAULT_THRESHOLDS.keys()):
        raise ValueError(f"No root-cause rule uses {unknown}")
    require_columns(df, merged_thresholds, "root causes are read from these metrics")
    signals = {
        name: exceeds(name, threshold) for name, threshold in merged_thresholds.items()
    }
    label = F.when(~signals[WRITE_LATENCY], NORMAL)
    for name, cause in SIGNAL_TO_CAUSE.items():
        label = label.when(signals[name], cause)
    confidence = sum(signal.cast("int") for signal in signals.values()) / len(signals)
    return df.withColumns(
        {LABEL_COLUMN: label.otherwise(UNKNOWN_CAUSE), CONFIDENCE_COLUMN: confidence}
    )


def is_slow_write() -> Column:
    """Return whether a labelled row is a slow write."""
    return F.col(LABEL_COLUMN) != NORMAL


def cause_summary(labelled: DataFrame) -> DataFrame:
    """Return row count, mean confidence and percentage of rows per label, most frequent first."""
    require_columns(labelled, [LABEL_COLUMN, CONFIDENCE_COLUMN], _MISSING_LABEL_HINT)
    label_stats = labelled.groupBy(LABEL_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.bround(F.avg(CONFIDENCE_COLUMN), 3).alias("mean_confidence"),
    )
    # There are at most five labels, so it is safe to collect them into one row with the total.
    labels = F.collect_list(F.struct("*"))
    return (
        label_stats.agg(labels.alias("labels"), F.sum("row_count").alias("rows"))
        .select(F.inline("labels"), "rows")
        .withColumn("pct", rounded_percent(F.col("row_count"), F.col("rows")))
        .drop("rows")
        .orderBy(F.desc("row_count"), LABEL_COLUMN)
    )


def aggregate_causes_by_hour(labelled: DataFrame) -> DataFrame:
    """Return the row count, slow-write counts by cause and slow-write rate per UTC hour.

    Supports both batch and streaming DataFrames.
    """
    require_columns(labelled, [LABEL_COLUMN], _MISSING_LABEL_HINT)
    return (
        labelled.filter(F.isnotnull("event_ts"))
        .groupBy(truncate_to_hour("event_ts").alias("hour_bucket"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.col(LABEL_COLUMN) == cause).alias(cause)
                for cause in SLOW_WRITE_CAUSES
            ),
        )
        .withColumn(
            "slow_rate", sum(map(F.col, SLOW_WRITE_CAUSES)) / F.col("row_count")
        )
    )


def count_labels(df: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each label in each of ``label_columns`` in a single scan."""
    return (
        df.unpivot([], list(label_columns), "label_column", "label")
        .groupBy("label_column", "label")
        .agg(F.count("*").alias("row_count"))
        .orderBy("label_column", F.desc("row_count"), "label")
    )


def describe_confidence(labelled: DataFrame) -> DataFrame:
    """Return confidence statistics per label and overall (label ``all``), to three decimals."""
    require_columns(labelled, [LABEL_COLUMN, CONFIDENCE_COLUMN], _MISSING_LABEL_HINT)
    # Confidence has five possible values, so the full frequency table has at most 25 rows.
    frequency_df = labelled.groupBy(LABEL_COLUMN, CONFIDENCE_COLUMN).count()
    score = F.col(CONFIDENCE_COLUMN)
    weight = F.col("count")
    row_count = F.sum(weight)
    score_sum = F.sum(weight * score)
    m2 = F.greatest(
        F.sum(weight * score * score) - score_sum * (score_sum / row_count), F.lit(0.0)
    )
    statistics = {
        "mean": score_sum / row_count,
        "std": F.sqrt(F.try_divide(m2, row_count - 1)),
        "min_value": F.min(score),
        "p25": F.percentile(score, 0.25, weight),
        "p50": F.percentile(score, 0.5, weight),
        "p75": F.percentile(score, 0.75, weight),
        "max_value": F.max(score),
    }
    measures = [
        F.zeroifnull(row_count).alias("row_count"),
        *(F.bround(value, 3).alias(name) for name, value in statistics.items()),
    ]
    overall_df = frequency_df.agg(F.lit("all").alias(LABEL_COLUMN), *measures)
    return overall_df.union(frequency_df.groupBy(LABEL_COLUMN).agg(*measures))


def compare_threshold_labels(
    df: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Count rows per (default, override) label pair to show the impact of changing thresholds."""
    return (
        label_root_causes(df)
        .withColumnRenamed(LABEL_COLUMN, "default_label")
        .transform(label_root_causes, thresholds)
        .groupBy("default_label", F.col(LABEL_COLUMN).alias("override_label"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(CONFIDENCE_COLUMN).alias("mean_confidence"),
        )
    )


def count_causes_by_run_details(
    labelled: DataFrame,
    runs: DataFrame,
    detail_columns: Sequence[str] = ("firmware_version", "ssd_model"),
) -> DataFrame:
    """Return the label distribution grouped by run details, such as firmware and drive model.

    Readings with no matching run are grouped under null details.
    """
    run_stats = labelled.groupBy("run_id", LABEL_COLUMN).agg(
        F.count("*").alias("rows"),
        F.sum(WRITE_LATENCY).alias("latency_sum"),
        F.count(WRITE_LATENCY).alias("latencies"),
    )
    group_total = F.sum("row_count").over(Window.partitionBy(*detail_columns))
    return (
        join_run_details(run_stats, runs, detail_columns)
        .groupBy(*detail_columns, LABEL_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("run_id").alias("run_count"),
            F.try_divide(F.sum("latency_sum"), F.sum("latencies")).alias(
                "mean_latency"
            ),
        )
        .withColumn("pct", percent(F.col("row_count"), group_total))
        .select(
            *detail_columns,
            LABEL_COLUMN,
            "row_count",
            "run_count",
            "pct",
            "mean_latency",
        )
    )
