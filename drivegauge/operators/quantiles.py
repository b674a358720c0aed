"""Exact percentiles and moments per group, for any number of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.functions.numeric import finite_or_null, holds
from drivegauge.operators import joins
from drivegauge.operators.binning import (
    SERIES,
    VALUE,
    coarse_cell,
    count_bins,
    fine_cell,
    unpivot_values,
)
from drivegauge.sources.scratch import materialize

# Maximum number of values sorted together. Larger bins are split first.
SORT_LIMIT = 1 << 18
# Bins per split, kept low enough for map-side aggregation to be effective.
_FANOUT = 4096

_MOMENTS = ("value_count", "mean", "std", "min_value", "max_value")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Mapping[str, float],
    by: Sequence[str] = (),
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute summary statistics for the finite values of each column within each group.

    Returns ``by``, ``column_name``, ``value_count``, ``mean``, sample ``std``, ``min_value``,
    ``max_value`` and one column per entry of ``percentiles``, which maps output names to fractions.
    Percentiles use linear interpolation. A column with no values still gets a row, with nulls.

    ``df`` is scanned twice, so it should be materialized or a cheap projection of a stored table.
    The first pass finds the target bin containing each requested rank. The second pass keeps only
    the values in target bins, which are then sorted, or re-binned while a target is too large.
    """
    if not percentiles or not all(
        0 <= fraction <= 1 for fraction in percentiles.values()
    ):
        raise ValueError(f"Expected one or more fractions in 0..1, not {percentiles}")
    group_keys = [*by, SERIES]
    values = padded_values = unpivot_values(df, columns, by)
    if not by:
        # Add a null per column so that every column gets a result row even if the input is empty.
        series_ids = df.sparkSession.range(len(columns), numPartitions=1)
        padded_values = values.union(
            series_ids.select(F.col("id").cast("int"), F.lit(None))
        )

    targets = _initial_targets(
        padded_values, group_keys, sorted(set(map(float, percentiles.values())))
    )
    targets, candidates, max_bin_size = _match_values_to_targets(
        values, targets, group_keys
    )
    while max_bin_size > sort_limit:
        candidates = materialize(candidates, "candidates")
        refined_targets = _refine_targets(
            candidates, group_keys, min(_FANOUT, sort_limit)
        )
        targets = targets.filter(~_is_unresolved()).unionByName(refined_targets)
        join_keys = [*group_keys, "fraction"]
        targets, candidates, max_bin_size = _match_values_to_targets(
            candidates.select(*join_keys, VALUE), targets, join_keys
        )

    percentile_columns = [
        F.max(F.when(F.col("fraction") == fraction, F.col("percentile"))).alias(name)
        for name, fraction in percentiles.items()
    ]
    return (
        _interpolate(targets, candidates)
        .groupBy(*by, F.get(F.lit(list(columns)), SERIES).alias("column_name"))
        .agg(*(F.max(name).alias(name) for name in _MOMENTS), *percentile_columns)
    )


def box_statistics(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute box plot statistics for ``score`` per group, ignoring null and non-finite scores.

    Whiskers extend to the farthest scores within 1.5 interquartile ranges of the box, and
    ``outlier_count`` counts the scores beyond them.
    """
    value = F.col(score)
    scored_df = df.select(*by, finite_or_null(value).alias(score)).filter(
        value.isNotNull()
    )
    summary_df = describe(
        scored_df, [score], {"q1": 0.25, "median": 0.5, "q3": 0.75}, by
    )
    quartiles_df = materialize(summary_df.select(*by, "q1", "median", "q3"), "boxes")
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    within_lower = value >= F.col("q1") - fence_offset
    within_upper = value <= F.col("q3") + fence_offset
    return (
        joins.lookup_join(scored_df, quartiles_df, by, spread_by=score, how="inner")
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            F.least(F.min(F.when(within_lower, value)), F.max("q1")).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(within_upper, value)), F.max("q3")).alias(
                "whisker_high"
            ),
            F.count_if(~(within_lower & within_upper)).alias("outlier_count"),
        )
    )


def _is_unresolved() -> Column:
    """Return whether a target bin's bounds differ, so they do not yet determine the percentile."""
    return holds(F.col("low") < F.col("high"))


def _initial_targets(
    values: DataFrame, group_keys: list[str], fractions: list[float]
) -> DataFrame:
    """Find the coarse bin containing the requested ``rank`` for each group and fraction.

    ``weight`` is the interpolation weight between the value at that rank and the next.
    """
    position = F.col("fraction") * (F.col("value_count") - 1)
    bins = (
        _add_moments(count_bins(values, group_keys, coarse_cell()), group_keys)
        .withColumn("fraction", F.explode(F.lit(fractions)))
        .withColumns(
            {"rank": F.floor(position), "weight": position - F.floor(position)}
        )
        .withColumn("above", F.lit(None).cast("double"))
    )
    return _select_bin_by_rank(bins, group_keys)


def _add_moments(bins: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add the group's ``_MOMENTS`` to each bin, avoiding a separate pass over the data."""
    group_window = Window.partitionBy(*group_keys)
    size = F.col("size")
    centre = F.col("centre")
    count = F.col("value_count")
    has_variance = F.col("min_value") < F.col("max_value")
    mean = F.sum(size * centre).over(group_window) / count
    m2 = F.sum(F.col("m2") + size * F.pow(centre - F.col("mean"), 2)).over(group_window)
    group_stats = {
        "value_count": F.sum(size).over(group_window),
        "min_value": F.min("low").over(group_window),
        "max_value": F.max("high").over(group_window),
    }
    return (
        bins.withColumns(group_stats)
        .withColumn("mean", F.when(has_variance, mean).otherwise(F.col("min_value")))
        .withColumn(
            "std", F.when(has_variance, F.sqrt(m2 / (count - 1))).when(count > 1, 0.0)
        )
    )


def _refine_targets(
    candidates: DataFrame, group_keys: list[str], fanout: int
) -> DataFrame:
    """Replace each unresolved target with the sub-bin containing its rank."""
    passthrough_columns = [
        *group_keys,
        *_MOMENTS,
        "fraction",
        "rank",
        "weight",
        "above",
    ]
    bin_id = fine_cell(F.col("low"), F.col("high"), F.col("size"), fanout)
    return _select_bin_by_rank(
        count_bins(candidates, passthrough_columns, bin_id), group_keys
    )


def _select_bin_by_rank(bins: DataFrame, group_keys: list[str]) -> DataFrame:
    """Select the bin containing ``rank`` and make ``rank`` relative to the start of that bin.

    ``above`` is set to the first value after the bin, in case interpolation needs it.
    """
    window = Window.partitionBy(*group_keys, "fraction").orderBy("low")
    rank_offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    return bins.withColumns(
        {
            "rank": F.col("rank") - rank_offset,
            "above": F.coalesce(F.lead("low").over(window), "above"),
        }
    ).filter(F.col("rank").between(0, F.col("size") - 1) | (F.col("value_count") == 0))


def _match_values_to_targets(
    values: DataFrame, targets: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Materialize the target bins and join values to the unresolved ones.

    Returns the materialized targets, the values in unresolved bins, and the largest such bin's size.
    """
    materialized_targets = materialize(targets, "targets")
    unresolved = materialized_targets.filter(_is_unresolved())
    max_bin_size, size_bytes = unresolved.agg(
        F.zeroifnull(F.max("size")), joins.size_in_bytes(unresolved)
    ).first()
    joined = joins.lookup_join(
        values,
        unresolved,
        join_keys,
        spread_by=VALUE,
        how="inner",
        table_bytes=size_bytes,
    )
    return (
        materialized_targets,
        joined.filter(F.col(VALUE).between(F.col("low"), F.col("high"))),
        max_bin_size,
    )


def _interpolate(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each target's ``percentile``, interpolated between the value at its rank and the next."""
    rank = F.col("rank").try_cast("int")
    weight = F.col("weight")
    sorted_values = F.sort_array(F.collect_list(VALUE))
    unresolved = candidates.groupBy(*targets.columns).agg(sorted_values.alias("sorted"))
    # Resolved targets have no sorted array because all their values equal ``low``.
    lower = F.coalesce(F.get("sorted", rank), "low")
    upper = F.when(
        F.col("rank") + 1 < F.col("size"), F.coalesce(F.get("sorted", rank + 1), "low")
    ).otherwise(F.col("above"))
    return unresolved.unionByName(
        targets.filter(~_is_unresolved()), allowMissingColumns=True
    ).withColumn(
        "percentile",
        F.when(weight > 0, lower + (upper - lower) * weight).otherwise(lower),
    )
