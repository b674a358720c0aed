"""Compare exact percentiles, box plot statistics and the sigma-clipped baseline with NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from drivegauge.operators import joins
from drivegauge.operators.features import add_total_iops
from drivegauge.operators.histogram import exact_percentile
from drivegauge.operators.quantiles import box_statistics, describe
from drivegauge.operators.refit import refit_without_outliers
from drivegauge.queries import causes, inputs
from tests.support import to_pandas

ROWS = 3000
FRACTIONS = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}


@pytest.fixture(scope="module")
def shapes() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "normal": rng.normal(0, 1, ROWS),
            "tight": 1e6 + rng.normal(0, 1e-3, ROWS),
            "heavy_tail": rng.standard_cauchy(ROWS),
            "mostly_equal": np.where(
                rng.random(ROWS) < 0.9, 7.25, rng.normal(7.25, 0.01, ROWS)
            ),
            "two_values": np.repeat([-1.0, 1e9], ROWS // 2),
            "gappy": np.where(rng.random(ROWS) < 0.5, np.nan, rng.integers(0, 9, ROWS)),
            "constant": 0.1,
            "single": [4.0] + [np.nan] * (ROWS - 1),
            "nothing": np.nan,
        }
    )


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(4)


@pytest.mark.parametrize(
    ("fraction", "budget"), [(0.5, 10**6), (0.5, 64), (0.9, 64), (0, 64), (1, 64)]
)
def test_global_percentiles_match_pandas(spark, shapes, fraction, budget):
    actual = exact_percentile(
        to_spark_df(spark, shapes), list(shapes), fraction, budget
    )
    assert actual == pytest.approx(
        shapes.quantile(fraction).dropna().to_dict(), rel=1e-13
    )


def test_percentiles_handle_full_double_range(spark):
    extremes = [-1.7e308, -1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-310, 1e295, 1.7e308]
    df = to_spark_df(spark, pd.DataFrame({"x": [*extremes, np.inf, -np.inf]}))
    assert [exact_percentile(df, ["x"], i / 8)["x"] for i in range(9)] == extremes


@pytest.mark.parametrize(
    ("sort_limit", "broadcast_bytes"), [(10**6, 10**8), (30, 10**8), (300, 0)]
)
def test_grouped_describe_matches_pandas(
    spark, shapes, monkeypatch, sort_limit, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(4)
    group_keys = rng.choice(["hot", None, "", "rare"], ROWS, p=[0.7, 0.2, 0.099, 0.001])
    pdf = shapes.assign(group=group_keys)
    stats_df = describe(
        to_spark_df(spark, pdf), list(shapes), FRACTIONS, ["group"], sort_limit
    )
    actual = to_pandas(stats_df.fillna({"group": "none"}), ["group", "column_name"])

    melted_pdf = pdf.fillna({"group": "none"}).melt("group", var_name="column_name")
    grouped = melted_pdf.groupby(["group", "column_name"])["value"]
    assert list(actual["value_count"]) == list(grouped.count())
    np.testing.assert_allclose(actual["mean"], grouped.mean(), rtol=1e-9)
    np.testing.assert_allclose(actual["std"], grouped.std(), rtol=1e-6)
    for name, fraction in FRACTIONS.items():
        np.testing.assert_allclose(actual[name], grouped.quantile(fraction), rtol=1e-13)


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    scores = [0, 100, 100, 100, 7, 1, 2, 3, 4, 50, None]
    pdf = pd.DataFrame({"group": list("aaaabcccccd"), "x": scores})
    box_stats = to_pandas(
        box_statistics(to_spark_df(spark, pdf), ["group"], "x"), "group"
    )
    assert box_stats.to_dict("split")["data"] == [
        [4, 75, 100, 100, 75, 100, 1],
        [1, 7, 7, 7, 7, 7, 0],
        [5, 2, 3, 4, 1, 4, 1],
    ]


def compute_sigma_clipped_stats(series: pd.Series, max_steps: int = 30) -> list:
    inliers, steps = series.dropna(), 0
    while True:
        is_outlier = ((inliers - inliers.mean()).abs() > 3 * inliers.std()) & (
            inliers.nunique() > 1
        )
        if not is_outlier.any() or steps == max_steps:
            return [
                series.count(),
                len(inliers),
                steps,
                inliers.mean(),
                inliers.std(),
                not is_outlier.any(),
            ]
        inliers, steps = inliers[~is_outlier], steps + 1


def assert_clipped_stats_match(
    actual: pd.DataFrame, input_pdf: pd.DataFrame, max_steps: int = 30
) -> None:
    for name, row in actual.iterrows():
        expected_stats = np.array(
            compute_sigma_clipped_stats(input_pdf[name], max_steps), float
        )
        actual_stats = row.to_numpy(float)
        np.testing.assert_allclose(
            actual_stats, expected_stats, rtol=1e-6, atol=1e-12, err_msg=name
        )


@pytest.mark.parametrize(
    ("max_steps", "budget"), [(30, 10**6), (30, 2000), (2, 10**6), (0, 10**6)]
)
def test_refit_matches_reference_sigma_clipping(spark, shapes, max_steps, budget):
    refit_df = refit_without_outliers(
        to_spark_df(spark, shapes), list(shapes), 3, max_steps, budget
    )
    actual = to_pandas(refit_df, "column_name")
    assert sorted(actual.index) == sorted(shapes)
    assert_clipped_stats_match(actual, shapes, max_steps)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_fleet_baseline_refit_matches_reference_sigma_clipping(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = to_pandas(causes.zscore_iterative_refit(spark, data_dir), "column_name")
    assert len(actual) == 5
    assert_clipped_stats_match(
        actual, to_pandas(add_total_iops(inputs.readings(spark, data_dir)))
    )
