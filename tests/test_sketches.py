"""Check that sketch estimates are within their stated error bounds of the exact values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from drivegauge.operators import sketches
from drivegauge.operators.features import add_static_features
from drivegauge.operators.profiling import GROUP_KEYS, GROUP_MEASURES
from drivegauge.queries import inputs, profiling, quality
from drivegauge.schema import METRICS
from tests.support import to_pandas


def assert_rank_within(
    estimate: float, series: pd.Series, quantile: float, rank_error: float
) -> None:
    sorted_values = np.sort(series.dropna())
    if len(sorted_values) == 0:
        assert pd.isna(estimate)
        return
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_distribution_handles_edge_case_readings(spark, awkward_dir):
    readings = to_pandas(inputs.readings(spark, awkward_dir))
    estimated = to_pandas(
        profiling.approx_distribution(spark, awkward_dir), "column_name"
    )
    assert sorted(estimated.index) == sorted(METRICS)
    for name, row in estimated.iterrows():
        expected = readings[name].agg(["count", "mean", "min", "max"])
        actual = row[["value_count", "mean", "min_value", "max_value"]]
        assert list(actual) == pytest.approx(list(expected))
        for percentile in (50, 95, 99):
            assert_rank_within(
                row[f"p{percentile}"], readings[name], percentile / 100, 0.001
            )


def test_rank_error_bound_holds_after_merging_many_sketches(spark):
    heavy_tailed_col = F.pow(F.hash("id") % 100_000, 3)
    df = spark.range(400_000, numPartitions=40).select(heavy_tailed_col.alias("x"))
    row = sketches.approximate_distribution(df, ["x"]).first()
    series = to_pandas(df)["x"]
    for percentile in (50, 95, 99):
        assert_rank_within(row[f"p{percentile}"], series, percentile / 100, 0.001)


def test_approx_group_medians(spark, awkward_dir):
    fill_values = dict.fromkeys(GROUP_KEYS, "(null)")
    readings = to_pandas(
        add_static_features(inputs.readings(spark, awkward_dir)).fillna(fill_values)
    )
    profile_df = profiling.approx_group_profile(spark, awkward_dir)
    estimated = to_pandas(profile_df.fillna(fill_values), [*GROUP_KEYS])
    groups = readings.groupby([*GROUP_KEYS])
    assert len(estimated) == len(groups)
    for key, group_pdf in groups:
        for name in GROUP_MEASURES:
            assert estimated.at[key, f"{name}_count"] == group_pdf[name].count()
            assert_rank_within(
                estimated.at[key, f"{name}_median"], group_pdf[name], 0.5, 0.01
            )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_daily_distinct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    typed_pdf = to_pandas(quality.coerce_types(spark, data_dir))
    days = [
        ("unknown" if pd.isna(ts) else ts.date().isoformat())
        for ts in typed_pdf["event_ts"]
    ]
    periods = {"all": typed_pdf} | dict(
        list(typed_pdf.groupby(pd.Series(days, dtype=object)))
    )
    estimated = to_pandas(profiling.approx_daily_distincts(spark, data_dir), "period")
    assert sorted(estimated.index) == sorted(periods)
    for period, period_pdf in periods.items():
        key_count = len(period_pdf.drop_duplicates(["device_id", "event_ts"]))
        expected = [
            period_pdf["device_id"].nunique(),
            period_pdf["run_id"].nunique(),
            key_count,
        ]
        row_count, *estimates = estimated.loc[period]
        assert row_count == len(period_pdf)
        assert estimates == pytest.approx(expected, rel=0.02, abs=1)
