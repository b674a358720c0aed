"""Exact global order statistics, returned as Python numbers for use as fitted model parameters."""

from collections.abc import Sequence
from contextlib import ExitStack

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.reshape import literal_array
from drivegauge.operators.binning import (
    SERIES,
    VALUE,
    coarse_cell,
    count_bins,
    fine_cell,
    unpivot_values,
)
from drivegauge.sources.scratch import temporary

# Approximate maximum number of bins returned by one split, regardless of table size.
BIN_BUDGET = 1 << 17


class Histogram:
    """Histograms of several columns. Only bin aggregates, not rows, are collected to the driver."""

    def __init__(
        self, df: DataFrame, columns: Sequence[str], bin_budget: int = BIN_BUDGET
    ):
        self._columns = list(columns)
        self._bin_budget = bin_budget
        self._values = (
            unpivot_values(df, columns)
            .where(F.col(VALUE).isNotNull())
            .withColumn("coarse", coarse_cell())
        )
        self._bins = self._in_order(
            count_bins(self._values, [SERIES, "coarse"], F.lit(0))
        )

    def bins(self, col_name: str) -> pd.DataFrame:
        """Return a column's bins in ascending order. Index labels are valid until the next split."""
        return self._bins[self._bins[SERIES] == self._columns.index(col_name)]

    def split(
        self, bin_labels: Sequence[int], exit_stack: ExitStack | None = None
    ) -> None:
        """Split the given bins into finer bins, in one pass over the values.

        Only pass ``exit_stack`` if later splits stay within these bins. If more splits are possible,
        the matching values are materialized until the stack closes, to avoid rescanning the table.
        """
        selected_bins = self._bins.loc[
            bin_labels, [SERIES, "coarse", "low", "high", "size"]
        ]
        fanout = max(self._bin_budget // len(selected_bins), 2)
        parent_bins_df = self._values.sparkSession.createDataFrame(
            pa.Table.from_pandas(
                selected_bins.assign(parent=selected_bins.index), preserve_index=False
            )
        )
        low, high = F.col("low"), F.col("high")
        # Safe to broadcast: callers select a few bins per column, regardless of row count.
        matched_df = (
            self._values.where(self._within_reach(selected_bins))
            .join(F.broadcast(parent_bins_df), [SERIES, "coarse"])
            .where(F.col(VALUE).between(low, high))
        )
        if exit_stack and selected_bins["size"].max() > fanout:
            matched_df = exit_stack.enter_context(temporary(matched_df, "candidates"))
            self._values = matched_df.select(SERIES, VALUE, "coarse")
        fine_bin = fine_cell(low, high, F.col("size"), fanout)
        child_bins_df = count_bins(
            matched_df, [SERIES, "coarse", "parent"], fine_bin
        ).drop("parent")
        self._bins = self._in_order(child_bins_df, self._bins.drop(index=bin_labels))

    def _within_reach(self, selected_bins: pd.DataFrame) -> Column:
        """Build a range filter over each column's selected bins to prune values before the join."""
        by_series = selected_bins.groupby(SERIES)
        bound_arrays = [
            literal_array([bounds.get(i) for i in range(len(self._columns))], "double")
            for bounds in (by_series["low"].min(), by_series["high"].max())
        ]
        return F.col(VALUE).between(
            *(F.get(bound_array, SERIES) for bound_array in bound_arrays)
        )

    @staticmethod
    def _in_order(
        bin_counts_df: DataFrame, *existing_bins: pd.DataFrame
    ) -> pd.DataFrame:
        bins = pd.concat([bin_counts_df.toArrow().to_pandas(), *existing_bins])
        return bins.sort_values([SERIES, "low"], ignore_index=True)


def exact_percentile(
    df: DataFrame, columns: Sequence[str], fraction: float, bin_budget: int = BIN_BUDGET
) -> dict[str, float]:
    """Return each column's linearly interpolated percentile, omitting those with no finite values.

    ``df`` is scanned at most twice, so it should be a materialized table or a cheap projection of one.
    """
    if not columns:
        return {}
    histogram = Histogram(df, columns, bin_budget)
    with ExitStack() as exit_stack:
        while True:
            percentiles, bins_to_split = {}, set()
            for name in columns:
                bins = histogram.bins(name)
                if bins.empty:
                    continue
                cumulative_counts = bins["size"].cumsum()
                rank, weight = divmod(fraction * (cumulative_counts.iloc[-1] - 1), 1)
                rank_bins = bins.iloc[
                    cumulative_counts.searchsorted(
                        [rank, rank + (weight > 0)], side="right"
                    )
                ]
                bins_to_split.update(
                    rank_bins.index[rank_bins["low"] < rank_bins["high"]]
                )
                lower, upper = rank_bins["low"]
                percentiles[name] = float(lower + (upper - lower) * weight)
            if not bins_to_split:
                return percentiles
            histogram.split(sorted(bins_to_split), exit_stack)
