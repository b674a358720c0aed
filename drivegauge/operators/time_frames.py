"""Fleet-wide statistics over a trailing time window.

A ``RANGE`` window would run in one task and re-aggregate its whole frame for every row. Instead,
readings are pre-aggregated to one summary per timestamp, and time is divided into 10 ms slots. The
frame that ends at ``t`` then has three parts::

    (t - duration ... end of that slot] + [full slots in between] + [start of t's slot ... t]

Shifting a copy of every summary forward by the window duration puts the first part into ``t``'s own
slot, as exactly the copies later than ``t``. Both ends are thus running totals within one slot.
Applying the same step to slot summaries, bucketed by window duration, gives the middle. Expired
values are never subtracted, and for a five-minute duration no window partition holds more than
60,000 rows, however skewed the timestamps are.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drivegauge.functions.numeric import exceeds, finite_or_null
from drivegauge.functions.utc import MICROS_PER_SECOND, floor_div, floor_to
from drivegauge.operators.joins import salted_join
from drivegauge.operators.timeseries import SPIKE_MULTIPLIER
from drivegauge.schema import ROW_ID, WRITE_LATENCY

_SLOT_DURATION = MICROS_PER_SECOND // 100


def add_recent_latency(
    df: DataFrame,
    seconds: int = 300,
    min_values: int = 5,
    spike_multiplier: float = SPIKE_MULTIPLIER,
    row_key: str = ROW_ID,
) -> DataFrame:
    """Compare each row with trailing fleet-wide write latency, dropping null timestamps.

    The frame starts after ``event_ts - seconds`` and includes every row at ``event_ts``. Adds
    ``value_count``, ``rolling_mean_latency``, ``rolling_std_latency`` and ``latency_spike``.
    """
    timestamped_df = df.filter(F.isnotnull("event_ts"))
    has_min_values = F.col("value_count") >= min_values
    trailing_stats = compute_trailing_stats(
        timestamped_df, WRITE_LATENCY, seconds
    ).select(
        "event_ts",
        "value_count",
        F.when(has_min_values, finite_or_null(F.col("mean"))).alias(
            "rolling_mean_latency"
        ),
        F.when(has_min_values, finite_or_null(F.col("std"))).alias(
            "rolling_std_latency"
        ),
    )
    return salted_join(
        timestamped_df, trailing_stats, ["event_ts"], spread_by=row_key
    ).withColumn(
        "latency_spike",
        exceeds(WRITE_LATENCY, spike_multiplier * F.col("rolling_mean_latency")),
    )


def compute_trailing_stats(
    timestamped_df: DataFrame, metric: str, seconds: int
) -> DataFrame:
    """Return trailing ``value_count``, ``mean`` and sample ``std`` per distinct ``event_ts``."""
    if seconds < 1:
        raise ValueError(f"The span must be at least one second, not {seconds}")
    window_micros = seconds * MICROS_PER_SECOND
    event_micros = F.unix_micros("event_ts")
    slot_summaries = _add_shifted_copies(
        _summarise(timestamped_df, metric, floor_to(event_micros, _SLOT_DURATION)),
        window_micros,
    )
    middle_summaries = _merge_bucket_summaries(
        slot_summaries, window_micros, with_own=False
    ).withColumn("role", F.lit("middle"))
    timestamp_summaries = _add_shifted_copies(
        _summarise(timestamped_df, metric, event_micros), window_micros
    )
    count = F.col("count")
    return _merge_bucket_summaries(
        timestamp_summaries.unionByName(middle_summaries), _SLOT_DURATION, with_own=True
    ).select(
        F.timestamp_micros("at").alias("event_ts"),
        count.alias("value_count"),
        "mean",
        F.when(count > 1, F.sqrt(F.col("m2") / (count - 1))).alias("std"),
    )


def _summarise(timestamped_df: DataFrame, metric: str, time_key: Column) -> DataFrame:
    """Return count, mean and sum of squared deviations per ``time_key``, exact for equal values."""
    has_variance = F.min(metric) < F.max(metric)
    return timestamped_df.groupBy(time_key.alias("at")).agg(
        F.count(metric).alias("count"),
        F.when(has_variance, F.avg(metric)).otherwise(F.min(metric)).alias("mean"),
        F.when(has_variance, F.var_pop(metric) * F.count(metric))
        .otherwise(0.0)
        .alias("m2"),
    )


def _add_shifted_copies(summaries: DataFrame, window_micros: int) -> DataFrame:
    exploded_df = summaries.withColumn("role", F.explode(F.lit(["original", "moved"])))
    shift = F.when(F.col("role") == "moved", window_micros).otherwise(0)
    return exploded_df.withColumn("at", F.col("at") + shift)


def _merge_bucket_summaries(
    summaries: DataFrame, bucket_micros: int, with_own: bool
) -> DataFrame:
    """Return one merged summary per original row, within its time bucket of ``bucket_micros``.

    Merges the shifted copies after the row with the unshifted summaries before it. If ``with_own``
    is true, unshifted summaries at the row's own timestamp are included too.
    """
    time_key = F.col("at")
    is_shifted = F.col("role") == "moved"
    bucket_window = Window.partitionBy("stretch")
    summaries = summaries.withColumn("stretch", floor_div(time_key, bucket_micros))
    summaries = _add_cumulative_stats(
        summaries,
        "new",
        ~is_shifted,
        bucket_window.orderBy(time_key),
        with_peers=with_own,
    )
    summaries = _add_cumulative_stats(
        summaries,
        "old",
        is_shifted,
        bucket_window.orderBy(time_key.desc()),
        with_peers=False,
    )

    # Merge the two summaries with Chan's parallel variance formula.
    count = F.col("new_count") + F.col("old_count")
    old_weight = F.try_divide("old_count", count)
    delta = F.zeroifnull(F.col("old_mean") - F.col("new_mean"))
    mean = F.coalesce("new_mean", "old_mean") + delta * old_weight
    m2 = (
        F.col("new_m2")
        + F.col("old_m2")
        + delta * delta * F.col("new_count") * old_weight
    )
    original_df = summaries.filter(F.col("role") == "original")
    return original_df.select(
        time_key, count.alias("count"), mean.alias("mean"), m2.alias("m2")
    )


def _add_cumulative_stats(
    summaries: DataFrame,
    prefix: str,
    predicate: Column,
    window: WindowSpec,
    with_peers: bool,
) -> DataFrame:
    """Add cumulative count, mean and M2 over the preceding summaries that match ``predicate``.

    If ``with_peers`` is true, summaries at the current timestamp are included too. Sums are
    centered on the first matching mean to avoid catastrophic cancellation when the variance is
    small relative to the mean.
    """
    frame = window.rangeBetween(Window.unboundedPreceding, 0 if with_peers else -1)
    mean = F.when(predicate, F.col("mean"))
    offset = mean - F.col("pivot")
    moment_terms = {
        "total": F.when(predicate, F.col("count")),
        "first": F.col("count") * offset,
        "second": F.col("m2") + F.col("count") * offset * offset,
    }
    mean_offset = F.try_divide("first", "total")
    return (
        summaries.withColumn("pivot", F.first(mean, ignorenulls=True).over(window))
        .withColumns(
            {name: F.sum(term).over(frame) for name, term in moment_terms.items()}
        )
        .withColumns(
            {
                f"{prefix}_count": F.zeroifnull("total"),
                f"{prefix}_mean": F.col("pivot") + mean_offset,
                f"{prefix}_m2": F.greatest(
                    F.col("second") - F.col("first") * mean_offset, F.lit(0.0)
                ),
            }
        )
        .drop("pivot", *moment_terms)
    )
