"""Size-balanced sharding from sampled splitters, using only DataFrame functions.

A record's key is its text hash followed by its id hash, so shards are well mixed while duplicate
texts stay adjacent. Quantiles of a size-weighted sample split the keys into ranges much smaller
than a shard. Each range is then measured exactly, and oversized ones are resampled and split
again. A shard consists of consecutive ranges, so no task ever sorts a whole shard.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.functions.draws import uniform
from drivegauge.functions.reshape import literal_array
from drivegauge.llm.frames import let, unique_column_name
from drivegauge.schema import column
from drivegauge.sources.scratch import temporary
from drivegauge.sources.tables import write_table

RECORD_OVERHEAD_BYTES = 16
# Ranges below this fraction of the table are never split, bounding the splitter and sample counts.
MIN_RANGE_SHARE = 2**-17

_ID_BITS = 22
_SAMPLES_PER_RANGE = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.02,
    range_bytes: int = 256 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 16), ``shard`` and ``slot`` (consecutive from 0).

    A shard's size differs from the mean by at most ``tolerance`` times the mean or the size of the
    largest record, whichever is greater. Duplicate texts share a shard unless their total size
    exceeds that margin. Tasks sort ranges of up to about ``range_bytes``. The result does not
    depend on the physical layout of ``docs``.

    A null text is treated as empty and a null id as an ordinary id. Rows with the same text and id
    always get consecutive slots in one shard. With few or very large records, some shards may be
    empty.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("Sharding needs at least one shard and a positive tolerance")
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), text), _ID_BITS + 2)
    id_hash = F.shiftrightunsigned(F.xxhash64(column(id_col)), 64 - _ID_BITS)
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    keyed_df = docs.withColumns(
        {"size": size, key_col: F.shiftleft(text_hash, _ID_BITS) + id_hash}
    )

    with temporary(
        keyed_df.select(F.col(key_col).alias("key"), "size"), "shard-keys"
    ) as keys_df:
        ranges = _build_balanced_ranges(
            keys_df, tolerance / num_shards, range_bytes, seed
        )
    shard_ids, first_slots = (
        literal_array(values.tolist(), "long") for values in ranges.deal(num_shards)
    )
    row_num = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, column(id_col))
    )
    shard_columns = {
        "shard": F.get(shard_ids, range_col).cast("int"),
        "slot": F.get(first_slots, range_col) + row_num - 1,
    }
    return (
        keyed_df.withColumn(range_col, ranges.of(F.col(key_col)))
        .withColumns(shard_columns)
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard, with each file sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_table(sorted_df, path, partition_by=["shard"])


@dataclass(frozen=True)
class _Ranges:
    """The key ranges between ``splitters``, with exact row counts, sizes and min/max keys."""

    splitters: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    largest: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def measure(cls, keys_df: DataFrame, splitters: np.ndarray) -> "_Ranges":
        stats_df = keys_df.groupBy(
            _range_index(F.col("key"), splitters).alias("range")
        ).agg(F.count("*"), F.sum("size"), F.max("size"), F.min("key"), F.max("key"))
        stats = np.zeros((len(splitters) + 1, 5), np.int64)
        for range_index, *values in stats_df.collect():
            stats[range_index] = values
        return cls(splitters, *stats.T)

    def of(self, key: Column) -> Column:
        return _range_index(key, self.splitters)

    def deal(self, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's shard, chosen by its byte midpoint, and its first slot there."""
        midpoints = np.cumsum(self.size) - self.size / 2
        shard_ids = np.minimum(
            midpoints * num_shards // max(self.size.sum(), 1), num_shards - 1
        ).astype(np.int64)
        row_offsets = np.cumsum(self.rows) - self.rows
        return (
            shard_ids,
            row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)],
        )


def _build_balanced_ranges(
    keys_df: DataFrame, margin_share: float, range_bytes: int, seed: int
) -> _Ranges:
    """Start from a single range and split oversized ranges until none can be split further."""
    ranges = _Ranges.measure(keys_df, np.empty(0, np.int64))
    total_bytes = int(ranges.size[0])
    size_limit = max(
        min(margin_share * total_bytes, range_bytes), MIN_RANGE_SHARE * total_bytes, 1
    )
    single_text_limit = max(size_limit, ranges.largest[0])
    for attempt in count():
        has_single_text = ranges.low >> _ID_BITS == ranges.high >> _ID_BITS
        is_oversized = ranges.size > np.where(
            has_single_text, single_text_limit, size_limit
        )
        is_oversized &= ranges.low < ranges.high
        if not is_oversized.any():
            return ranges
        # Align splitters to text hash boundaries, unless the range holds only one distinct text.
        alignments = np.where(has_single_text, 1, 1 << _ID_BITS) * is_oversized
        sampled_keys = _sample_splitters(
            keys_df, ranges, alignments, size_limit / 2, seed + attempt
        )
        # Also split at the last key to guarantee progress regardless of the sample.
        last_keys = (
            ranges.high[is_oversized]
            // alignments[is_oversized]
            * alignments[is_oversized]
        )
        ranges = _Ranges.measure(
            keys_df,
            np.unique(np.concatenate([ranges.splitters, sampled_keys, last_keys])),
        )


def _sample_splitters(
    keys_df: DataFrame,
    ranges: _Ranges,
    alignments: np.ndarray,
    step_bytes: float,
    seed: int,
) -> np.ndarray:
    """Sample splitters about ``step_bytes`` apart from the ranges with a nonzero alignment.

    Each record is sampled with probability proportional to its size, and weighted by its size
    divided by that probability.
    """
    bytes_per_sample = step_bytes / _SAMPLES_PER_RANGE
    key, alignment = F.col("key"), F.col("grain")
    sample_df = (
        keys_df.filter(
            uniform(key, seed, "splitters") * bytes_per_sample < F.col("size")
        )
        .withColumn(
            "grain", F.get(literal_array(alignments.tolist(), "long"), ranges.of(key))
        )
        .filter(alignment > 0)
        .groupBy(key - key % alignment, alignment)
        .agg(F.sum(F.greatest("size", F.lit(round(bytes_per_sample)))))
    )
    start, width, weight = (
        np.array(sorted(sample_df.collect()), np.int64).reshape(-1, 3).T
    )
    is_quantile = np.diff(np.cumsum(weight) // step_bytes, prepend=0) > 0
    is_hot_key = weight >= step_bytes
    return np.concatenate([start[is_quantile], (start + width)[is_hot_key]])


def _range_index(key: Column, splitters: np.ndarray) -> Column:
    """Count the splitters less than or equal to the key, using binary search."""
    splitter_array = literal_array(splitters.tolist(), "long")
    steps = literal_array(
        [2**bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def binary_search(value: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return F.when(
                F.get(splitter_array, acc + step - 1) <= value, acc + step
            ).otherwise(acc)

        return F.aggregate(steps, F.lit(0), advance)

    return let(key, binary_search)
