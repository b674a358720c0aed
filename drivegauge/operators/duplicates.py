"""Count duplicate rows and keys using null-safe equality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.numeric import holds
from drivegauge.functions.utc import MICROS_PER_SECOND, floor_div
from drivegauge.schema import column

COPY_COUNT = "_copies"


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in ``COPY_COUNT``."""
    return df.groupBy(*map(column, columns)).agg(F.count("*").alias(COPY_COUNT))


def distinct_fingerprints(
    df: DataFrame, columns: Sequence[str], extra_cols: Mapping[str, Column]
) -> DataFrame:
    """Like ``distinct_rows``, but keep only a hash of ``columns`` and the ``extra_cols`` values.

    A 16-byte fingerprint is shuffled instead of the full row. Among a trillion distinct rows, the
    probability of any 128-bit hash collision is about one in 10**15.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*map(column, columns), *(F.isnull(column(name)) for name in columns)]
    hash_cols = {
        f"_half_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (0, 1)
    }
    hashed_df = df.select(
        *(value.alias(name) for name, value in (hash_cols | extra_cols).items())
    )
    return distinct_rows(hashed_df, hashed_df.columns)


def count_duplicate_keys(df: DataFrame, tolerance_seconds: int = 5) -> DataFrame:
    """Return one row with counts of duplicate and near-duplicate (device, timestamp) keys.

    ``near_duplicates`` counts a device's distinct timestamps within ``tolerance_seconds`` of the
    previous one. To avoid a per-device sort, timestamps are grouped into buckets of that width. All
    but the first in a bucket are near-duplicates by construction, and the first is compared with
    the last of the previous bucket. Both steps are plain aggregations, so a skewed device is
    distributed across all tasks.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    time, bucket_offset = F.col("time"), F.col("step")
    key_counts_df = df.groupBy(
        "device_id", F.unix_micros("event_ts").alias("time")
    ).count()
    buckets_df = (
        key_counts_df.withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy(
            "device_id",
            (floor_div(time, tolerance_micros) + bucket_offset).alias("slot"),
        )
        .agg(
            F.sum(F.when(bucket_offset == 0, F.col("count") - 1)).alias("repeats"),
            F.count_if(bucket_offset == 0).alias("times"),
            F.min(F.when(bucket_offset == 0, time)).alias("first"),
            F.max(F.when(bucket_offset == 1, time)).alias("last_before"),
        )
    )
    first_is_near_duplicate = holds(
        F.col("first") - F.col("last_before") <= tolerance_micros
    )
    near_duplicate_count = F.when(
        F.isnotnull("device_id") & F.isnotnull("first"),
        F.col("times") - 1 + first_is_near_duplicate.cast("int"),
    )
    return buckets_df.agg(
        F.zeroifnull(F.sum("repeats")).alias("key_duplicates"),
        F.zeroifnull(F.sum(near_duplicate_count)).alias("near_duplicates"),
    )
