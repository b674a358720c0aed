"""Test order-dependent operators against brute force, using small blocks to exercise boundaries."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivegauge.operators import timeseries
from drivegauge.operators.blocks import BLOCK, IS_CONTEXT, partition_ordered_blocks
from drivegauge.operators.episodes import (
    reporting_gaps,
    slow_write_episodes,
    stuck_sensors,
    tier_history,
)
from drivegauge.operators.rolling import (
    DEVICE_BY_TIME,
    FLEET_BY_ARRIVAL,
    FLEET_BY_TIME,
    WindowFrame,
)
from drivegauge.operators.root_cause import label_root_causes
from drivegauge.operators.time_frames import add_recent_latency
from drivegauge.queries import causes, fleet, inputs
from drivegauge.schema import WRITE_LATENCY
from tests.support import (
    assert_same_rows,
    at,
    to_pandas,
    records,
    run_sql,
    make_typed_df,
    values,
)


def latencies(spark, series, step=1):
    rows = [
        {"event_ts": at(step * i), WRITE_LATENCY: value}
        for i, value in enumerate(series)
    ]
    return make_typed_df(spark, [row | {"device_id": "a"} for row in rows])


def slope(window: np.ndarray) -> float:
    x_centered = np.arange(len(window)) - (len(window) - 1) / 2
    return np.nansum(x_centered * (window - np.nanmean(window))) / (x_centered**2).sum()


@pytest.mark.parametrize(
    "chosen",
    [
        FLEET_BY_TIME,
        FLEET_BY_ARRIVAL,
        DEVICE_BY_TIME,
        WindowFrame(rows=150, min_values=2),
    ],
)
def test_rolling_features_with_small_blocks_match_pandas(spark, awkward_dir, chosen):
    readings_df = inputs.readings(spark, awkward_dir)
    small_block_frame = replace(chosen, block_rows=40)
    features_df = timeseries.add_time_series_features(
        readings_df.repartition(5), small_block_frame
    )
    actual = to_pandas(features_df, "row_id")

    sorted_pdf = (
        to_pandas(readings_df)
        .sort_values([*chosen.order_by, "row_id"])
        .set_index("row_id")
    )
    groups = sorted_pdf.groupby(
        [*chosen.partition_by] or np.zeros(len(sorted_pdf)), dropna=False
    )
    aggregations = {
        "rolling_mean_latency": "mean",
        "rolling_std_latency": "std",
        "latency_trend": slope,
    }
    for column, agg_func in aggregations.items():
        expected = groups[WRITE_LATENCY].transform(
            lambda series: series.rolling(chosen.rows, chosen.min_values).agg(agg_func)
        )
        np.testing.assert_allclose(
            actual[column], expected.sort_index(), rtol=1e-7, atol=1e-5
        )


def test_block_sizes_are_balanced_with_skewed_keys(spark):
    skewed_df = spark.range(200_000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("key"),
    )
    block_sizes = to_pandas(
        partition_ordered_blocks(
            skewed_df, ["key", "row_id"], context_rows=29, block_rows=10_000
        )
        .groupBy(BLOCK)
        .agg(
            F.count_if(~F.col(IS_CONTEXT)).alias("own"),
            F.count_if(IS_CONTEXT).alias("context"),
        ),
        BLOCK,
    )
    assert list(block_sizes.index) == list(range(len(block_sizes)))
    assert block_sizes["own"].sum() == 200_000
    assert block_sizes["own"].max() < 12_000
    assert block_sizes["context"].iloc[1:].min() >= 29
    assert block_sizes["context"].sum() < 0.05 * 200_000


def test_null_occupies_a_window_row_and_reduces_slope(spark):
    features_df = timeseries.add_time_series_features(
        latencies(spark, [10, 20, None, 40, 50, 60])
    )
    *warmup_rows, last_row = records(features_df, "row_id")
    assert [row["rolling_mean_latency"] for row in warmup_rows] == [None] * 5
    assert [row["latency_trend_flag"] for row in warmup_rows] == [False] * 5
    assert last_row["rolling_mean_latency"] == 36
    assert last_row["rolling_std_latency"] == pytest.approx(20.736441)
    assert last_row["latency_trend"] == pytest.approx(172 / 17.5)
    assert last_row["latency_trend_flag"]


def test_spike_and_trend_thresholds_are_configurable(spark):
    df = latencies(spark, [10, 10, 10, 10, 100])
    default_df = timeseries.add_time_series_features(df)
    lenient_df = timeseries.add_time_series_features(
        df, trend_threshold=50, spike_multiplier=4
    )
    for flag in ("latency_spike", "latency_trend_flag"):
        assert values(default_df, flag) == [False] * 4 + [True]
        assert values(lenient_df, flag) == [False] * 5


def test_constant_series_has_zero_stddev_and_no_sigma_spikes(spark):
    spikes_df = timeseries.detect_sigma_spikes(latencies(spark, [0.1] * 40))
    assert values(spikes_df, "spread") == [None] * 9 + [0.0] * 31
    assert not any(values(spikes_df, "time_spike"))


def test_windows_fall_back_to_arrival_order_without_timestamp_column(spark):
    df = latencies(spark, [1, 2, 3, 4, 5], step=-1).drop("event_ts")
    means = values(timeseries.add_rolling_features(df), "rolling_mean_latency")
    assert means == [None] * 4 + [3.0]


def test_invalid_inputs_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="min_values"):
        WindowFrame(rows=3, min_values=5)
    with pytest.raises(ValueError, match="add_time_series_features"):
        timeseries.summarize_flags(latencies(spark, [1]))
    with pytest.raises(ValueError, match="row_id"):
        timeseries.add_rolling_features(latencies(spark, [1]).drop("row_id"))


@pytest.mark.parametrize("seconds", [1, 60, 300])
def test_time_window_stddev_is_numerically_stable_for_large_values(spark, seconds):
    rng = random.Random(seconds)
    times = np.array(
        [rng.randrange(400) * seconds * 12_500 + rng.randrange(2) for _ in range(600)]
    )
    series = np.array([1e9 + rng.randrange(8) / 4 for _ in times])
    rows = [
        {"event_ts": at(t / 1e6), WRITE_LATENCY: value}
        for t, value in zip(times, series)
    ]
    actual = to_pandas(
        add_recent_latency(make_typed_df(spark, rows), seconds), "row_id"
    )

    windows = [series[(times > t - seconds * 1_000_000) & (times <= t)] for t in times]
    assert list(actual["value_count"]) == [len(window) for window in windows]
    expected = [
        window.std(ddof=1) if len(window) >= 5 else np.nan for window in windows
    ]
    np.testing.assert_allclose(actual["rolling_std_latency"], expected, rtol=1e-6)


def test_outlier_outside_time_window_does_not_affect_statistics(spark):
    rolling_df = add_recent_latency(latencies(spark, [1e15] + [0.1] * 40, step=10))
    assert values(rolling_df, "rolling_std_latency")[30:] == [0.0] * 11
    assert values(rolling_df, "rolling_mean_latency")[30:] == [0.1] * 11


def test_episodes_do_not_depend_on_block_boundaries(spark, awkward_dir):
    labelled_df = label_root_causes(inputs.readings(spark, awkward_dir))
    expected = run_sql(causes.SLOW_WRITE_EPISODES_SQL, awkward_dir)
    assert_same_rows(slow_write_episodes(labelled_df, block_rows=11), expected)


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (tier_history, fleet.DEVICE_TIER_HISTORY_SQL),
        (reporting_gaps, fleet.REPORTING_GAPS_SQL),
    ],
    ids=["tiers", "gaps"],
)
def test_device_history_does_not_depend_on_block_boundaries(
    spark, awkward_dir, operator, statement
):
    expected = run_sql(statement, awkward_dir)
    assert expected.num_rows > 100
    assert_same_rows(
        operator(inputs.readings(spark, awkward_dir), block_rows=11), expected
    )


def test_detects_stuck_sensor_across_block_boundaries(spark):
    series = [1] + [7.5] * 4 + [2] + [7.5] * 3 + [None] + [7.5] * 2 + [0] * 9
    stuck_df = stuck_sensors(latencies(spark, series), block_rows=3)
    assert stuck_df.select("first_row_id", "row_count", WRITE_LATENCY).collect() == [
        (6, 5, 7.5)
    ]
    assert stuck_sensors(latencies(spark, [7.5] * 9, step=0)).count() == 0


def test_duplicate_readings_do_not_trigger_stuck_sensor_detection(spark):
    def collect_episode_counts(offsets):
        rows = [
            {"device_id": "a", "event_ts": at(time), WRITE_LATENCY: 7.5}
            for time in offsets
        ]
        stuck_df = stuck_sensors(make_typed_df(spark, rows), block_rows=3)
        return stuck_df.select("row_count", "instant_count").collect()

    assert collect_episode_counts([0, 0, 0, 0, 1]) == []
    assert collect_episode_counts([0, 0, 0, 0, 1, 2, 3, 3, 4]) == [(9, 5)]


def test_episode_can_span_multiple_blocks(spark):
    labelled_df = label_root_causes(
        latencies(spark, [10] + [90] * 200 + [None, 95, 80, 81], step=300)
    )
    episodes = records(slow_write_episodes(labelled_df, block_rows=7), "first_row_id")
    summary = [
        (row["first_row_id"], row["row_count"], row["peak_latency"]) for row in episodes
    ]
    assert summary == [(1, 201, 95.0), (204, 1, 81.0)]
