"""Statistical profiles of readings and features. Missing columns are skipped throughout."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.functions.numeric import safe_divide
from drivegauge.functions.reshape import explode_rows, literal_array
from drivegauge.operators.blocks import ascending
from drivegauge.operators.quantiles import describe
from drivegauge.schema import get_existing_columns

# The columns whose distribution is reported by default.
PROFILE_COLUMNS = (
    "read_iops",
    "write_iops",
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "cpu_usage_pct",
    "io_wait_pct",
    "total_iops",
    "io_mix",
    "write_amplification",
    "throughput_per_iop",
    "saturation_score",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
    "burstiness",
)
# Default columns for pairwise correlation.
CORRELATED_COLUMNS = (
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "nvme_queue_depth",
    "io_wait_pct",
    "cpu_usage_pct",
    "memory_usage_pct",
    "total_iops",
)
# Default grouping keys and measures for ``group_profile``.
GROUP_KEYS = ("device_name", "soc_model", "storage_tier")
GROUP_MEASURES = (
    "total_iops",
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "write_amplification",
)

TAIL_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def distribution(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's mean, sample standard deviation, min, max and exact p50, p95 and p99."""
    stats_df = describe(
        df, require_any_columns(df, columns or PROFILE_COLUMNS), TAIL_PERCENTILES
    )
    return stats_df.select(
        "column_name", "mean", "p50", "std", "min_value", "p95", "p99", "max_value"
    )


def skew(distribution_df: DataFrame) -> DataFrame:
    """Compare mean and median in a ``distribution`` result, largest mean minus median first."""
    return distribution_df.select(
        "column_name",
        "mean",
        F.col("p50").alias("median"),
        (F.col("mean") - F.col("p50")).alias("mean_minus_median"),
        safe_divide("mean", "p50").alias("mean_to_median_ratio"),
    ).orderBy(F.desc_nulls_last("mean_minus_median"))


def correlation(
    df: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, on rows where both are non-null.

    The coefficient is null if either column is constant on those rows.
    """
    pairs = list(combinations_with_replacement(require_any_columns(df, columns), 2))
    pair_values = [(F.lit(i), F.col(a), F.col(b)) for i, (a, b) in enumerate(pairs)]
    both_non_null = F.isnotnull("a") & F.isnotnull("b")
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Spark's ``corr`` raises an error on a constant column when ANSI mode is on.
    coefficient = safe_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    all_pairs_df = df.sparkSession.range(len(pairs), numPartitions=1).toDF("pair")
    correlations_df = (
        df.select(explode_rows(["pair", "a", "b"], pair_values))
        .filter(both_non_null)
        .unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            F.count("a").alias("pair_count"),
            F.when(has_variance, coefficient).alias("r"),
        )
    )
    pair_names = F.get(literal_array(pairs, "array<string>"), F.col("pair").cast("int"))
    ordered_pairs = F.explode(
        F.array_distinct(F.array(pair_names, F.reverse(pair_names)))
    )
    name_a = F.col("names")[0]
    name_b = F.col("names")[1]
    r = F.col("r")
    return correlations_df.withColumn("names", ordered_pairs).select(
        name_a.alias("column_a"),
        name_b.alias("column_b"),
        "pair_count",
        F.when((name_a == name_b) | (F.abs(r) > 1), F.signum(r))
        .otherwise(r)
        .alias("correlation"),
    )


def group_profile(
    df: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    measures: Sequence[str] = GROUP_MEASURES,
) -> DataFrame:
    """Compute each measure's ``_mean``, exact ``_median`` and ``_count`` per group.

    Null keys form their own groups. Groups are sorted by the first measure's mean, descending.
    """
    keys, measures = require_any_columns(df, keys), require_any_columns(df, measures)
    stat_cols = {"mean": "mean", "median": "median", "count": "value_count"}
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == measure, F.col(stat_col))).alias(
            f"{measure}_{suffix}"
        )
        for measure in measures
        for suffix, stat_col in stat_cols.items()
    ]
    profile_df = (
        describe(df, measures, {"median": 0.5}, keys).groupBy(*keys).agg(*pivot_exprs)
    )
    return profile_df.orderBy(*_ranking_order(f"{measures[0]}_mean", keys))


def top_groups(
    profile_df: DataFrame,
    top_n: int = 20,
    order_by: str = "total_iops_mean",
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """Return the ``top_n`` highest rows of a ``group_profile``, with a 1-based ``group_rank``."""
    sort_order = _ranking_order(order_by, get_existing_columns(profile_df, keys))
    # The unpartitioned window is safe because it is applied after the limit.
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return (
        profile_df.orderBy(*sort_order)
        .limit(top_n)
        .select(rank.alias("group_rank"), "*")
    )


def require_any_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``. Raises ``ValueError`` if none do."""
    existing_cols = get_existing_columns(df, columns)
    if not existing_cols:
        raise ValueError(f"The table has none of the columns {list(columns)}")
    return existing_cols


def _ranking_order(order_by: str, keys: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(order_by), *ascending(keys)]
