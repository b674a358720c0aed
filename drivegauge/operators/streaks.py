"""Group each device's consecutive readings into streaks (gaps and islands).

Streaks are found within evenly sized blocks of the sorted table, then merged across block
boundaries. This keeps a skewed device or a very long streak from being processed in a single task.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drivegauge.functions.numeric import holds
from drivegauge.operators.blocks import (
    BLOCK,
    BLOCK_ROWS,
    IS_CONTEXT,
    partition_ordered_blocks,
)
from drivegauge.schema import READING_KEY, ROW_ID

# Returns an expression's value for the previous reading.
LagFunction = Callable[[Column | str], Column]


class MergeableAggregate(NamedTuple):
    """An aggregate over readings, and the aggregate function that merges its partial results."""

    of_rows: Column
    merge: Callable[[str], Column]


def find_streaks(
    readings: DataFrame,
    continues: Callable[[LagFunction], Column],
    totals: Mapping[str, MergeableAggregate],
    member: Column | bool = True,
    min_rows: int = 1,
    row_key: str = ROW_ID,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per streak of at least ``min_rows`` readings.

    A reading matching ``member`` extends a streak if the device's previous reading also matches and
    ``continues`` is true. Readings with a null device ID or timestamp are ignored. Returns
    ``first_row_id``, ``device_id``, ``started_at``, ``ended_at``, ``row_count`` and the aggregates
    in ``totals``. These may reference ``is_new_instant``, which is false when a reading has the
    same timestamp as the previous reading in its streak.
    """
    totals = {
        "started_at": MergeableAggregate(F.min("event_ts"), F.min),
        "ended_at": MergeableAggregate(F.max("event_ts"), F.max),
        "row_count": MergeableAggregate(F.count("*"), F.sum),
        **totals,
    }
    sort_keys = [*READING_KEY, row_key]
    valid_df = readings.filter(F.isnotnull("device_id") & F.isnotnull("event_ts"))
    blocks = partition_ordered_blocks(
        valid_df.withColumn("member", F.lit(member)), sort_keys, 1, block_rows
    )
    segments = (
        _assign_block_streak_ids(blocks, continues, sort_keys)
        .groupBy(BLOCK, "device_id", "first_row_id")
        .agg(
            F.bool_or("ends_block").alias("ends_block"),
            *(aggregate.of_rows.alias(name) for name, aggregate in totals.items()),
        )
    )

    # Only segments at a block boundary, at most two per block, need merging. Any other segment is a
    # complete streak and gets its own partition key.
    complete_streak_id = F.when(~F.col("ends_block"), F.col("first_row_id"))
    merge_window = Window.partitionBy("device_id", "whole").orderBy(
        BLOCK, F.asc_nulls_first("first_row_id")
    )
    has_min_rows = F.col("row_count") >= min_rows
    return (
        segments.withColumn("whole", complete_streak_id)
        .filter(F.isnull("whole") | has_min_rows)
        .withColumn("first_row_id", _forward_fill("first_row_id", merge_window))
        .groupBy("first_row_id", "device_id", "whole")
        .agg(*(aggregate.merge(name).alias(name) for name, aggregate in totals.items()))
        .filter(has_min_rows)
        .drop("whole")
    )


def _assign_block_streak_ids(
    blocks: DataFrame, continues: Callable[[LagFunction], Column], sort_keys: list[str]
) -> DataFrame:
    """Return member rows with their streak's ``first_row_id``.

    The ID is null if the streak started in an earlier block.
    """
    block_window = Window.partitionBy(BLOCK).orderBy(*sort_keys)
    row_key = sort_keys[-1]

    def lag(value: Column | str) -> Column:
        return F.lag(value).over(block_window)

    is_same_device = lag("device_id") == F.col("device_id")
    extends_streak = holds(is_same_device & lag("member") & continues(lag))
    is_block_member = F.col("member") & ~F.col(IS_CONTEXT)
    boundary_columns = {
        "opening_row": F.when(is_block_member & ~extends_streak, F.col(row_key)),
        "is_new_instant": ~extends_streak | (lag("event_ts") < F.col("event_ts")),
        "ends_block": F.lead(row_key).over(block_window).isNull(),
    }
    return (
        blocks.withColumns(boundary_columns)
        .withColumn("first_row_id", _forward_fill("opening_row", block_window))
        .filter(is_block_member)
    )


def _forward_fill(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
