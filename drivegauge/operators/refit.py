"""Iterative sigma clipping: refit a z-score baseline without outliers until it converges.

One saturated counter can inflate the standard deviation so much that no real anomaly exceeds three
sigma. Refitting takes dozens of iterations, and a full scan for each would be too expensive, so
they run on a histogram whose bins store exact moments. When a clipping threshold falls inside a
bin, that bin is split and the iterations are rerun. This gives the exact result in a few scans.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.reshape import explode_rows
from drivegauge.operators.histogram import BIN_BUDGET, Histogram


class _ClippingResult(NamedTuple):
    """The inlier range after sigma clipping. It is exact only if ``undecided`` is empty."""

    lowest: float
    highest: float
    steps: int
    converged: bool
    undecided: set[int]


def refit_without_outliers(
    df: DataFrame,
    columns: Sequence[str],
    sigmas: float = 3.0,
    max_steps: int = 30,
    bin_budget: int = BIN_BUDGET,
) -> DataFrame:
    """Compute each column's mean and sample standard deviation after iterative sigma clipping.

    Each iteration permanently removes values more than ``sigmas`` standard deviations from the mean
    of the remaining values. Returns ``column_name``, ``value_count``, ``kept_count``, ``rounds``
    (iterations that removed values), ``mean``, ``std`` and ``converged`` (whether another iteration
    would remove nothing).
    """
    histogram = Histogram(df, columns, bin_budget)
    while True:
        results = {
            name: _sigma_clip_bins(histogram.bins(name), sigmas, max_steps)
            for name in columns
        }
        bins_to_split = set().union(*(result.undecided for result in results.values()))
        if not bins_to_split:
            break
        histogram.split(sorted(bins_to_split))
    output_columns = [
        "column_name",
        "value_count",
        "kept_count",
        "rounds",
        "mean",
        "std",
        "converged",
    ]
    return df.agg(
        explode_rows(
            output_columns, [_describe_inliers(*item) for item in results.items()]
        )
    )


def _sigma_clip_bins(
    bins: pd.DataFrame, sigmas: float, max_steps: int
) -> _ClippingResult:
    """Sigma-clip whole bins. A bin spanning a threshold is provisionally classified by its centre."""
    low, high, size, centre, m2 = (
        bins[["low", "high", "size", "centre", "m2"]].to_numpy().T
    )
    is_inlier = np.ones(len(bins), dtype=bool)
    spans_threshold = np.zeros(len(bins), dtype=bool)
    steps, converged = 0, True
    while is_inlier.any() and low[is_inlier].min() < high[is_inlier].max():
        mean = np.average(centre[is_inlier], weights=size[is_inlier])
        sum_squares = (
            m2[is_inlier].sum() + size[is_inlier] @ (centre[is_inlier] - mean) ** 2
        )
        threshold = sigmas * math.sqrt(sum_squares / (size[is_inlier].sum() - 1))
        spans_threshold |= (
            is_inlier & (mean - low > threshold) & (mean - high <= threshold)
        )
        spans_threshold |= (
            is_inlier & (high - mean > threshold) & (low - mean <= threshold)
        )
        is_outlier = is_inlier & (np.abs(centre - mean) > threshold)
        converged = not is_outlier.any()
        if converged or steps == max_steps:
            break
        is_inlier &= ~is_outlier
        steps, converged = steps + 1, True
    inlier_min = low[is_inlier].min(initial=math.inf)
    inlier_max = high[is_inlier].max(initial=-math.inf)
    return _ClippingResult(
        float(inlier_min),
        float(inlier_max),
        steps,
        converged,
        _with_neighbours(bins, spans_threshold),
    )


def _with_neighbours(bins: pd.DataFrame, spans_threshold: np.ndarray) -> set[int]:
    """Return splittable bins at or near a threshold, since refinement may shift the threshold."""
    near_threshold = (
        pd.Series(spans_threshold, bins.index)
        .rolling(9, center=True, min_periods=1)
        .max()
        > 0
    )
    return set(bins.index[near_threshold & (bins["low"] < bins["high"])])


def _describe_inliers(name: str, result: _ClippingResult) -> tuple[str | Column, ...]:
    inliers = F.when(F.col(name).between(result.lowest, result.highest), F.col(name))
    std = F.when(F.min(inliers) < F.max(inliers), F.stddev_samp(inliers)).when(
        F.count(inliers) > 1, 0.0
    )
    steps = F.lit(result.steps)
    converged = F.lit(result.converged)
    return name, F.count(name), F.count(inliers), steps, F.avg(inliers), std, converged
