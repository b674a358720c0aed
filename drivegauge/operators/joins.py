"""Many-to-one lookup joins for large tables whose join keys may be heavily skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from drivegauge.functions.numeric import holds
from drivegauge.functions.reshape import literal_array
from drivegauge.sources.scratch import materialize

# Maximum size of a table to broadcast.
BROADCAST_BYTES = 32 << 20
# A key with fewer rows is never worth salting.
MIN_SLICE_ROWS = 10_000

_KEY_BUCKETS = 4096
# Number of 64-bit words in the key bitmap. With their indices, they total ``BROADCAST_BYTES``.
_BITMAP_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join a materialized ``lookup_df`` to ``rows``, broadcasting it if small and salting otherwise.

    The join is null-safe. ``how`` is ``left`` or ``inner``. If ``size_in_bytes`` has already been
    computed, pass it as ``table_bytes``.
    """
    if table_bytes is None:
        table_bytes = lookup_df.agg(size_in_bytes(lookup_df)).first()[0]
    if table_bytes <= BROADCAST_BYTES:
        return _null_safe_join(rows, F.broadcast(lookup_df), join_keys, how)
    return salted_join(rows, lookup_df, join_keys, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a shuffle join that salts the skewed keys of ``rows`` using the ``spread_by`` column.

    Keys are counted in a fixed number of hash buckets. A bucket gets one salt value per twice the
    average bucket size, and its ``lookup_df`` rows are replicated for each salt value. Non-skewed
    keys are not replicated, and ``lookup_df`` grows by at most about half.
    """
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(_KEY_BUCKETS)).cast("int")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_salt = max(2 * sum(bucket_sizes.values()) // _KEY_BUCKETS, MIN_SLICE_ROWS)
    salt_counts = [
        math.ceil(bucket_sizes.get(i, 1) / rows_per_salt) for i in range(_KEY_BUCKETS)
    ]
    if max(salt_counts) == 1:
        return _null_safe_join(rows, lookup_df, join_keys, how)

    salt_count = F.get(literal_array(salt_counts, "int"), bucket)
    # The partition id also spreads identical rows and, unlike a random salt, is stable on retry.
    salt = F.pmod(F.hash(spread_by, F.spark_partition_id()), salt_count)
    salted_df = rows.withColumn("_slice", salt)
    replicated_df = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return _null_safe_join(salted_df, replicated_df, [*join_keys, "_slice"], how).drop(
        "_slice"
    )


def mark_candidates(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame, name: str
) -> DataFrame:
    """Add a flag column ``name`` marking rows whose 64-bit ``key_hash`` may be in ``hashes_df``.

    The hashes are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so ``rows`` is
    not shuffled. There are no false negatives. The false positive rate is about 1.5% per million
    hashes, so flagged rows still need an exact check.
    """

    def get_word_index(value: Column) -> Column:
        return F.pmod(value, F.lit(_BITMAP_WORDS))

    def get_bit_mask(value: Column) -> Column:
        bit_index = F.shiftrightunsigned(value, 58).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    hash_col = F.col("_hash")
    hashes_by_word = hashes_df.toDF("_hash").groupBy(
        get_word_index(hash_col).alias("_word")
    )
    bitmap_df = materialize(
        hashes_by_word.agg(F.bit_or(get_bit_mask(hash_col)).alias("_bits")),
        "key-bitmap",
    )
    return (
        rows.join(
            F.broadcast(bitmap_df), get_word_index(key_hash) == F.col("_word"), "left"
        )
        .withColumn(name, holds(F.col("_bits").bitwiseAND(get_bit_mask(key_hash)) != 0))
        .drop("_word", "_bits")
    )


def size_in_bytes(df: DataFrame) -> Column:
    """Build an aggregate estimating a flat table's memory size, using actual string lengths."""
    row_bytes = F.lit(16 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
    return F.zeroifnull(F.sum(row_bytes))


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_their_{key}" for key in join_keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())
