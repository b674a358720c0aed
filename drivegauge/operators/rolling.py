"""Rolling statistics over a trailing window of rows, fleet-wide or per key."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drivegauge.functions.numeric import finite_or_null
from drivegauge.operators.blocks import (
    BLOCK,
    BLOCK_ROWS,
    IS_CONTEXT,
    ascending,
    partition_ordered_blocks,
)
from drivegauge.schema import ROW_ID, get_existing_columns, require_columns

Statistic = Literal["mean", "std", "slope", "count"]


@dataclass(frozen=True)
class WindowFrame:
    """A trailing window frame that ends at the current row.

    Attributes:
        rows: Frame size in rows. Nulls count towards the size but are ignored by aggregates.
        min_values: Minimum number of non-null values required; otherwise the statistic is null.
        order_by: Sort columns, nulls last. Missing columns are skipped.
        partition_by: Partition columns. Frames never cross partition boundaries.
        row_key: Unique tie-breaker column, and the only sort key if ``order_by`` is empty.
        block_rows: Approximate maximum number of rows per task. Does not affect results.
    """

    rows: int = 30
    min_values: int = 5
    order_by: tuple[str, ...] = ("event_ts",)
    partition_by: tuple[str, ...] = ()
    row_key: str = ROW_ID
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not 1 <= self.min_values <= self.rows:
            raise ValueError(
                f"min_values must lie in 1..{self.rows}, not {self.min_values}"
            )


FLEET_BY_TIME = WindowFrame()
FLEET_BY_ARRIVAL = WindowFrame(order_by=())
DEVICE_BY_TIME = WindowFrame(partition_by=("device_id",))
DEVICE_BY_ARRIVAL = WindowFrame(order_by=(), partition_by=("device_id",))


def add_rolling(
    df: DataFrame, frame: WindowFrame, outputs: Mapping[str, tuple[Statistic, str]]
) -> DataFrame:
    """Add rolling statistics. ``outputs`` maps each new column to a statistic and a source column.

    ``std`` is the sample standard deviation and ``slope`` is the least-squares change per row.
    ``count`` is the number of non-null values and ignores ``min_values``. All outputs share one
    shuffle and one sort.
    """
    require_columns(
        df,
        [frame.row_key],
        "rolling statistics need a unique column to order tied rows",
    )
    sort_keys = [*get_existing_columns(df, frame.order_by), frame.row_key]
    blocks = partition_ordered_blocks(
        df, [*frame.partition_by, *sort_keys], frame.rows - 1, frame.block_rows
    )
    ordered_window = Window.partitionBy(BLOCK, *frame.partition_by).orderBy(
        *ascending(sort_keys)
    )
    trailing_window = ordered_window.rowsBetween(1 - frame.rows, Window.currentRow)

    counts = {
        f"_values_{source}": F.count(source).over(trailing_window)
        for _, source in outputs.values()
    }
    statistics = {
        name: _build_rolling_statistic(*spec, frame, trailing_window)
        for name, spec in outputs.items()
    }
    masked_statistics = {
        name: F.when(
            F.col(f"_values_{source}") >= frame.min_values, finite_or_null(F.col(name))
        )
        for name, (statistic, source) in outputs.items()
        if statistic != "count"
    }
    return (
        blocks.withColumn("_place", F.row_number().over(ordered_window).cast("double"))
        .withColumns(counts | statistics)
        .filter(~F.col(IS_CONTEXT))
        .withColumns(masked_statistics)
        .drop(BLOCK, IS_CONTEXT, "_place", *counts)
    )


def _build_rolling_statistic(
    statistic: Statistic, source: str, frame: WindowFrame, window: WindowSpec
) -> Column:
    match statistic:
        case "count":
            return F.count(source).over(window)
        case "mean":
            return F.avg(source).over(window)
        case "std":
            return F.stddev_samp(source).over(window)
        case "slope":
            # Sxx of the row positions includes rows with null values, so gaps shrink the slope.
            row_count = F.least("_place", F.lit(frame.rows))
            sxx = row_count * (row_count * row_count - 1) / 12
            return F.try_divide(F.regr_sxy(source, "_place").over(window), sxx)
    raise ValueError(f"Unknown rolling statistic: {statistic!r}")
