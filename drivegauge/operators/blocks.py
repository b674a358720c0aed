"""Range partitioning for order-dependent operations without a single-task bottleneck.

A window ordered over the whole fleet has no partition key, and a per-device window sends the
busiest device to a single task. Splitting the sorted table into blocks of roughly equal size solves
both problems. Boundaries use the full sort key, including the unique row id, so a skewed timestamp
or device can span as many blocks as needed.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, TimestampType

from drivegauge.functions.reshape import literal_array

BLOCK = "_block"
IS_CONTEXT = "_is_context"

BLOCK_ROWS = 2_000_000
# Limits the data collected to the driver and sent to tasks: two sort keys or one offset per block.
MAX_BLOCKS = 1 << 17

# Sample enough rows to balance blocks to within about 6%, with about 3% overhead from context rows.
_MIN_SAMPLES_PER_BLOCK = 256
_SAMPLES_PER_CONTEXT_ROW = 32


def block_count(spark: SparkSession, rows: int, block_rows: int = BLOCK_ROWS) -> int:
    """Return a block count that uses every core and keeps blocks near or below ``block_rows``."""
    num_blocks = max(
        math.ceil(rows / block_rows), spark.sparkContext.defaultParallelism
    )
    return min(num_blocks, MAX_BLOCKS)


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the sort expressions used for blocks: ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def partition_ordered_blocks(
    df: DataFrame,
    order_by: Sequence[str],
    context_rows: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Range-partition ``df`` into consecutive blocks, one per partition, in a single shuffle.

    Adds ``BLOCK``, a contiguous zero-based id, and ``IS_CONTEXT``. Every block after the first also
    gets copies of at least the preceding ``context_rows`` rows, flagged as context, so trailing
    window frames with that lookback are exact within a block.

    ``order_by`` must uniquely identify a row. Its columns are scanned up front to find boundaries,
    so ``df`` must be deterministic, and should be a materialized table or a cheap projection of it.
    """
    keyed_df = df.withColumn("_key", _sort_key(df, order_by))
    boundaries = _sample_boundaries(keyed_df.select("_key"), context_rows, block_rows)
    # Boundaries alternate between the start of a block's context and the start of the block itself.
    # A row with an odd boundary index also belongs to the context of the next block.
    boundary_index = F.col("_passed")
    block_ids = F.sequence(
        F.shiftright(boundary_index, 1), F.shiftright(boundary_index + 1, 1)
    )
    return (
        _add_boundary_index(keyed_df, boundaries)
        .select("*", F.posexplode(block_ids).alias("_copy", BLOCK))
        .withColumn(IS_CONTEXT, F.col("_copy") > 0)
        .drop("_key", "_passed", "_copy")
        .repartitionById(len(boundaries) // 2 + 1, BLOCK)
    )


def assign_shuffled_positions(
    df: DataFrame, draw: Column, tie_break: Sequence[str], name: str, rows: int
) -> DataFrame:
    """Number the rows 0, 1, 2, ... in a random order given by a uniform 64-bit ``draw``.

    ``draw`` distributes rows evenly across blocks. A row's position is its rank in its block plus
    the sizes of all earlier blocks. ``rows``, an estimated row count, only sets the block count.
    """
    num_blocks = block_count(df.sparkSession, rows)
    bucketed_df = df.withColumns(
        {"_draw": draw, BLOCK: F.pmod(draw, F.lit(num_blocks)).cast("int")}
    )
    sizes = dict(bucketed_df.groupBy(BLOCK).count().collect())
    offsets = list(
        accumulate((sizes.get(block, 0) for block in range(num_blocks)), initial=0)
    )
    rank = F.row_number().over(Window.partitionBy(BLOCK).orderBy("_draw", *tie_break))
    return (
        bucketed_df.repartitionById(num_blocks, BLOCK)
        .withColumn(name, F.get(literal_array(offsets, "long"), BLOCK) + rank - 1)
        .drop("_draw", BLOCK)
    )


def _sort_key(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a struct that sorts like ``ascending(order_by)`` and round-trips through JSON."""
    fields = []
    for index, name in enumerate(order_by):
        value = F.col(name)
        match df.schema[name].dataType:
            case TimestampType():
                value = F.unix_micros(value)
            case StringType():
                value = value.cast("binary")
        fields += [F.isnull(name).alias(f"n{index}"), value.alias(f"v{index}")]
    return F.struct(*fields)


def _sample_boundaries(
    keys_df: DataFrame, context_rows: int, block_rows: int
) -> list[str]:
    """Return sorted JSON keys: the context start and block start of each block after the first.

    Both come from a sorted sample, ``context_rows`` sampled rows apart. The sample is a subset of
    the input, so a context can be longer than needed but never shorter.
    """
    row_count = keys_df.count()
    stride = max(_MIN_SAMPLES_PER_BLOCK, _SAMPLES_PER_CONTEXT_ROW * context_rows)
    stride = max(min(stride, block_rows), context_rows + 2)
    if row_count <= stride:
        return []
    sample_size = min(
        row_count,
        block_count(keys_df.sparkSession, row_count, block_rows) * stride - stride // 2,
    )
    # The sample only determines boundaries, and its sort parallelism scales with its size.
    # Positions are consecutive within each partition, which is enough to pair the boundaries.
    keys_by_pos = dict(
        keys_df.sample(fraction=sample_size / row_count, seed=0)
        .repartitionByRange(math.ceil(sample_size / BLOCK_ROWS), "_key")
        .sortWithinPartitions("_key")
        .withColumn("place", F.monotonically_increasing_id())
        .filter((F.col("place") % stride).isin(stride - 1 - context_rows, stride - 1))
        .select("place", F.to_json("_key"))
        .collect()
    )
    starts = [
        pos
        for pos in sorted(keys_by_pos)
        if (pos + 1) % stride == 0 and pos - context_rows in keys_by_pos
    ]
    return [
        keys_by_pos[pos] for start in starts for pos in (start - context_rows, start)
    ]


def _add_boundary_index(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add ``_passed``, the number of boundaries at or below each row's key, using binary search.

    Each projection computes one bit of that number and embeds only the boundaries for its search
    level, so the search runs as generated code and each boundary appears in the plan once.
    """
    level_type = ArrayType(keyed_df.schema["_key"].dataType)
    indexed_df = keyed_df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        level = F.from_json(
            F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"), level_type
        )
        bit_value = F.when(F.col("_key") >= F.get(level, "_passed"), 1).otherwise(0)
        indexed_df = indexed_df.withColumn("_passed", F.col("_passed") * 2 + bit_value)
    return indexed_df
