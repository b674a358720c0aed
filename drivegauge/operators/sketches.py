"""Single-pass estimates from fixed-size sketches, for when exact profiling is too expensive."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.reshape import explode_rows
from drivegauge.functions.utc import to_date
from drivegauge.operators.profiling import (
    GROUP_KEYS,
    GROUP_MEASURES,
    TAIL_PERCENTILES,
    require_any_columns,
)
from drivegauge.schema import METRICS

# Caps the sketches per group: each map task produces one, and a single task merges them all.
_MAX_SKETCHES = 8192
# 2^16 HyperLogLog registers give a standard error of about 0.4%.
_REGISTER_BITS = 16
# HyperLogLog sketches are large, so they are merged in two stages, at most this many at a time.
_MERGE_FANOUT = 512


def approximate_distribution(
    df: DataFrame, columns: Sequence[str] = METRICS, rank_error: float = 0.001
) -> DataFrame:
    """Return each column's exact count, mean, min and max, and approximate p50, p95 and p99."""
    estimate_percentiles = partial(
        _approximate_percentiles,
        fractions=list(TAIL_PERCENTILES.values()),
        rank_error=rank_error,
    )
    rows = [
        (
            name,
            F.count(name),
            F.avg(name),
            F.min(name),
            estimate_percentiles(name),
            F.max(name),
        )
        for name in require_any_columns(df, columns)
    ]
    field_names = [
        "column_name",
        "value_count",
        "mean",
        "min_value",
        "estimates",
        "max_value",
    ]
    percentile_columns = [
        F.get("estimates", i).alias(name) for i, name in enumerate(TAIL_PERCENTILES)
    ]
    return (
        df.coalesce(_MAX_SKETCHES)
        .agg(explode_rows(field_names, rows))
        .select(
            "column_name",
            "value_count",
            "mean",
            "min_value",
            *percentile_columns,
            "max_value",
        )
    )


def approximate_group_profile(
    df: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    measures: Sequence[str] = GROUP_MEASURES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Return each measure's approximate ``_median`` and exact ``_count`` per group."""
    aggregates = []
    for name in require_any_columns(df, measures):
        aggregates.append(
            _approximate_percentiles(name, 0.5, rank_error).alias(f"{name}_median")
        )
        aggregates.append(F.count(name).alias(f"{name}_count"))
    return (
        df.coalesce(_MAX_SKETCHES)
        .groupBy(*require_any_columns(df, keys))
        .agg(*aggregates)
    )


def approximate_daily_distinct_counts(typed_df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct devices, runs and reading keys per ``period``.

    Periods are the UTC days, ``unknown`` for null timestamps, and ``all``, which is merged from
    the daily sketches without another pass.
    """
    # Hash first so that empty strings, which a sketch would skip, and null key parts are counted.
    hashed_keys = {
        "device_count": F.when(F.isnotnull("device_id"), F.xxhash64("device_id")),
        "run_count": F.when(F.isnotnull("run_id"), F.xxhash64("run_id")),
        "key_count": F.xxhash64(F.isnull("device_id"), "device_id", "event_ts"),
    }
    merge_group = F.floor(F.spark_partition_id() / _MERGE_FANOUT)
    partial_sketches = (
        typed_df.coalesce(_MERGE_FANOUT**2)
        .groupBy(to_date("event_ts").alias("day"), merge_group.alias("bundle"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key_hash, _REGISTER_BITS).alias(name)
                for name, key_hash in hashed_keys.items()
            ),
        )
    )
    daily_sketches = partial_sketches.groupBy("day").agg(
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in hashed_keys),
    )
    daily_counts = daily_sketches.select(
        F.coalesce(F.col("day").cast("string"), F.lit("unknown")).alias("period"),
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in hashed_keys),
    )
    overall_counts = daily_sketches.agg(
        F.lit("all"),
        F.zeroifnull(F.sum("row_count")),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)) for name in hashed_keys),
    )
    return daily_counts.union(overall_counts)


def _approximate_percentiles(
    name: str, fractions: float | list[float], rank_error: float
) -> Column:
    return F.percentile_approx(name, fractions, math.ceil(2 / rank_error))
