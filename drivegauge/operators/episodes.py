"""Per-device interval detection: slow writes, stuck sensors, reporting gaps and tier history."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.functions.utc import MICROS_PER_SECOND
from drivegauge.operators.blocks import (
    BLOCK,
    BLOCK_ROWS,
    IS_CONTEXT,
    partition_ordered_blocks,
)
from drivegauge.operators.quality_rules import VALID_STORAGE_TIERS
from drivegauge.operators.root_cause import (
    LABEL_COLUMN,
    SLOW_WRITE_CAUSES,
    is_slow_write,
)
from drivegauge.operators.streaks import LagFunction, MergeableAggregate, find_streaks
from drivegauge.schema import ROW_ID, WRITE_LATENCY, require_columns


def slow_write_episodes(
    labelled_df: DataFrame, max_gap_seconds: int = 600, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per streak of slow writes on a device, with its length, peak and main cause.

    A normal reading or a gap longer than ``max_gap_seconds`` ends an episode. Readings with a null
    write latency are ignored. Ties for the most frequent cause are broken by rule priority.
    """
    require_columns(labelled_df, [LABEL_COLUMN], "call label_root_causes first")

    def is_within_max_gap(lag: LagFunction) -> Column:
        event_micros = F.unix_micros("event_ts")
        return event_micros - lag(event_micros) <= max_gap_seconds * MICROS_PER_SECOND

    aggregates = {"peak_latency": MergeableAggregate(F.max(WRITE_LATENCY), F.max)}
    aggregates |= {
        cause: MergeableAggregate(F.count_if(F.col(LABEL_COLUMN) == cause), F.sum)
        for cause in SLOW_WRITE_CAUSES
    }
    non_null_df = labelled_df.filter(F.isnotnull(WRITE_LATENCY))
    cause_counts = F.array(*SLOW_WRITE_CAUSES)
    main_cause_position = F.array_position(
        cause_counts, F.array_max(cause_counts)
    ).cast("int")
    return (
        find_streaks(
            non_null_df,
            is_within_max_gap,
            aggregates,
            member=is_slow_write(),
            block_rows=block_rows,
        )
        .withColumn(
            "main_cause",
            F.element_at(F.lit(list(SLOW_WRITE_CAUSES)), main_cause_position),
        )
        .drop(*SLOW_WRITE_CAUSES)
    )


def stuck_sensors(
    readings: DataFrame,
    metric: str = WRITE_LATENCY,
    min_rows: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find streaks in which a device repeatedly reports the same value for a metric.

    Stuck values pass every range check but mask real incidents. Zeros are excluded because they
    are valid for an idle drive. A streak needs at least ``min_rows`` distinct timestamps
    (``instant_count``), so duplicate readings do not count towards its length.
    """
    timestamp_count = MergeableAggregate(F.count_if("is_new_instant"), F.sum)
    non_null_df = readings.filter(F.isnotnull(metric))
    streaks_df = _find_constant_runs(
        non_null_df, metric, min_rows, block_rows, instant_count=timestamp_count
    )
    return streaks_df.filter(
        (F.col(metric) != 0) & (F.col("instant_count") >= min_rows)
    )


def reporting_gaps(
    readings: DataFrame, min_seconds: int = 900, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive readings, per device and run.

    This detects missing rows, whereas null counts only detect missing values.
    """
    series_keys = ["device_id", "run_id"]
    timestamps_df = readings.select(*series_keys, "event_ts", ROW_ID).dropna()
    window = Window.partitionBy(BLOCK, *series_keys).orderBy("event_ts", ROW_ID)
    gap_micros = F.unix_micros("event_ts") - F.unix_micros("last_heard_at")
    return (
        partition_ordered_blocks(
            timestamps_df, timestamps_df.columns, context_rows=1, block_rows=block_rows
        )
        .withColumn("last_heard_at", F.lag("event_ts").over(window))
        .filter(~F.col(IS_CONTEXT) & (gap_micros > min_seconds * MICROS_PER_SECOND))
        .select(
            *series_keys,
            "last_heard_at",
            F.col("event_ts").alias("resumed_at"),
            (gap_micros / MICROS_PER_SECOND).alias("silent_seconds"),
        )
    )


def tier_history(
    readings: DataFrame,
    tiers: Collection[str] = VALID_STORAGE_TIERS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per period a device spent on a storage tier, ignoring invalid tiers as noise."""
    valid_df = readings.filter(F.col("storage_tier").isin(*tiers))
    return _find_constant_runs(valid_df, "storage_tier", 1, block_rows)


def _find_constant_runs(
    readings: DataFrame,
    col_name: str,
    min_rows: int,
    block_rows: int,
    **extra_aggs: MergeableAggregate
) -> DataFrame:
    return find_streaks(
        readings,
        continues=lambda lag: lag(col_name) == F.col(col_name),
        totals={col_name: MergeableAggregate(F.max(col_name), F.max), **extra_aggs},
        min_rows=min_rows,
        block_rows=block_rows,
    )
