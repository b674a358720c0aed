"""Clean and deduplicate readings to one valid row per device and timestamp."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.operators.coercion import coerce
from drivegauge.operators.joins import mark_candidates, salted_join
from drivegauge.schema import (
    DEVICE_ATTRIBUTES,
    READING_KEY,
    ROW_ID,
    WRITE_LATENCY,
    get_existing_columns,
    require_columns,
)

# The (lower, upper) bounds that values are clamped to; None means unbounded.
CLAMP_RANGES = {
    "utilization_pct": (0.0, 100.0),
    "cpu_usage_pct": (0.0, 100.0),
    "memory_usage_pct": (0.0, 100.0),
    "io_wait_pct": (0.0, 100.0),
    "latency_read_p99_ms": (0.0, None),
    "latency_write_p99_ms": (0.0, None),
    "read_iops": (0.0, None),
    "write_iops": (0.0, None),
    "nvme_queue_depth": (0.0, None),
    "host_writes_mb": (0.0, None),
    "nand_writes_mb": (0.0, None),
}

# A row with a null in any of these columns cannot be analysed.
ESSENTIAL_COLUMNS = ("event_ts", WRITE_LATENCY)
UNKNOWN_CATEGORY = "unknown"


def clean(df: DataFrame, row_key: str = ROW_ID) -> DataFrame:
    """Cast types, deduplicate by key, drop incomplete rows, clamp values and fill categories.

    Deduplication keeps each key's first row. If that row is incomplete, a later valid row does not
    replace it. Cleaning is idempotent.
    """
    return (
        coerce(df)
        .transform(first_per_key, row_key)
        .transform(drop_incomplete)
        .transform(clamp_ranges)
        .transform(fill_categories)
    )


def deduplicate_readings(typed_df: DataFrame, row_key: str = ROW_ID) -> DataFrame:
    """Clean typed readings, keeping each key's first row even if its write latency is null.

    Applying ``drop_incomplete`` to the result is equivalent to ``clean``. Saved tables retain the
    incomplete rows so that a later batch cannot insert the same keys.
    """
    timestamped_df = (
        typed_df.filter(F.isnotnull("event_ts"))
        if "event_ts" in typed_df.columns
        else typed_df
    )
    return fill_categories(clamp_ranges(first_per_key(timestamped_df, row_key)))


def deduplicate_stored_readings(df: DataFrame, row_key: str = ROW_ID) -> DataFrame:
    """Apply ``deduplicate_readings`` to a materialized text or typed feed, scanning it three times.

    Most keys are unique and need no deduplication, so key hashes are counted first and only rows
    with potentially duplicate keys are shuffled.
    """
    if "event_ts" not in df.columns:
        return deduplicate_readings(coerce(df), row_key)
    # Cast the metrics after splitting the rows, so that each value is parsed only once.
    keyed_df = coerce(df, numeric_columns=())
    key_hash = F.xxhash64(*get_existing_columns(df, READING_KEY))
    counts_df = keyed_df.groupBy(key_hash).agg(F.count("event_ts").alias("copies"))
    duplicate_hashes_df = counts_df.filter(F.col("copies") > 1).drop("copies")
    # Null timestamps match neither branch. A separate filter would parse the timestamp again.
    candidate_flag = F.when(F.isnotnull("event_ts"), F.col("_may_repeat"))
    flagged_df = mark_candidates(keyed_df, key_hash, duplicate_hashes_df, "_may_repeat")
    flagged_df = flagged_df.withColumn("_may_repeat", candidate_flag)
    unique_df = fill_categories(
        clamp_ranges(coerce(flagged_df.filter(~F.col("_may_repeat"))))
    )
    deduplicated_df = deduplicate_readings(
        coerce(flagged_df.filter("_may_repeat")), row_key
    )
    return unique_df.unionByName(deduplicated_df).drop("_may_repeat")


def first_per_key(df: DataFrame, row_key: str = ROW_ID) -> DataFrame:
    """Keep the row with the lowest ``row_key`` per device and timestamp, treating nulls as equal.

    Spark also applies the rank limit before the shuffle, so even a heavily duplicated key shuffles
    only one row per map task.
    """
    # The timestamp comes first because it is a far more selective sort prefix than the device id.
    key_cols = get_existing_columns(df, ("event_ts", "device_id"))
    if not key_cols:
        return df
    require_columns(
        df, [row_key], "cleaning needs a column that gives the order of arrival"
    )
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.asc_nulls_first(row_key))
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp or write latency. Null device ids are allowed."""
    for name in get_existing_columns(df, ESSENTIAL_COLUMNS):
        df = df.filter(F.isnotnull(name))
    return df


def clamp_ranges(
    df: DataFrame,
    ranges: Mapping[str, tuple[float | None, float | None]] = CLAMP_RANGES,
) -> DataFrame:
    """Clamp out-of-range values to the nearest bound, preserving nulls."""
    clamped_cols = {}
    for name in get_existing_columns(df, ranges):
        lower, upper = ranges[name]
        # ``greatest`` and ``least`` skip nulls: fine for a None bound, but null values need a guard.
        clamped = F.least(F.greatest(name, F.lit(lower)), F.lit(upper))
        clamped_cols[name] = F.when(F.isnotnull(name), clamped)
    return df.withColumns(clamped_cols)


def fill_categories(df: DataFrame) -> DataFrame:
    """Fill null and empty device attributes with ``unknown``. Other values are not validated."""
    return df.withColumns(
        {
            name: F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_CATEGORY))
            for name in get_existing_columns(df, DEVICE_ATTRIBUTES)
        }
    )


def rejected_rows(df: DataFrame, row_key: str = ROW_ID) -> DataFrame:
    """Return the raw input rows that ``clean`` drops, with ``reason`` and ``first_row_id``.

    The reason is the first match among ``no_timestamp``, ``duplicate_key`` and ``no_latency``. For
    duplicates, ``first_row_id`` identifies the key's first row, even if that row is also rejected.
    """
    typed_df = coerce(
        df.select(row_key, *READING_KEY, WRITE_LATENCY, F.struct("*").alias("received"))
    )
    duplicate_keys_df = (
        typed_df.filter(F.isnotnull("event_ts"))
        .groupBy(*READING_KEY)
        .agg(F.min(row_key).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_duplicate = F.col("first") < F.col(row_key)
    reason = (
        F.when(F.isnull("event_ts"), "no_timestamp")
        .when(is_duplicate, "duplicate_key")
        .when(F.isnull(WRITE_LATENCY), "no_latency")
    )
    return (
        salted_join(typed_df, duplicate_keys_df, READING_KEY, spread_by=row_key)
        .filter(reason.isNotNull())
        .select(
            "received.*",
            reason.alias("reason"),
            F.when(is_duplicate, F.col("first")).alias("first_row_id"),
        )
    )
