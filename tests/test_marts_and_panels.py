"""Compare data marts and dashboard panels with pandas results on the same enriched rows."""

import numpy as np
import pandas as pd
import pytest

from drivegauge.operators import star
from drivegauge.operators.detectors import COMPARED_FLAGS
from drivegauge.plans.enrichment import enrich
from drivegauge.queries import (
    causes,
    dashboards,
    detection,
    features,
    inputs,
    warehouse,
)
from drivegauge.schema import DEVICE_ATTRIBUTES, WRITE_LATENCY
from tests.support import to_pandas

DEVICE_KEYS = ["device_id", *DEVICE_ATTRIBUTES]
NULL = "(null)"
# Marts round to four decimal places, so allow half a unit in the last place.
MART_TOLERANCE = 0.5e-4 + 1e-9


@pytest.fixture(scope="module")
def enriched(spark, awkward_dir):
    return enrich(inputs.readings(spark, awkward_dir))


@pytest.fixture(scope="module")
def rows(enriched):
    pdf = to_pandas(enriched, "row_id").fillna(dict.fromkeys(DEVICE_KEYS, NULL))
    return pdf.assign(
        hour_bucket=pdf["event_ts"].dt.floor("h"), anomaly_rate=pdf["detected_anomaly"]
    )


@pytest.fixture(scope="module")
def overview(spark, awkward_dir):
    return warehouse.mart_device_overview(spark, awkward_dir)


def assert_table_close(
    actual, expected: pd.DataFrame, tolerance: float = 1e-12
) -> None:
    filled_df = actual.fillna(
        NULL, [key for key in DEVICE_KEYS if key in actual.columns]
    )
    pd.testing.assert_frame_equal(
        to_pandas(filled_df, list(expected.index.names)),
        expected.sort_index(),
        check_dtype=False,
        rtol=1e-9,
        atol=tolerance,
    )


def box(scores: pd.Series) -> pd.Series:
    q1, median, q3 = scores.quantile([0.25, 0.5, 0.75])
    whisker_low = min(scores[scores >= q1 - 1.5 * (q3 - q1)].min(), q1)
    whisker_high = max(scores[scores <= q3 + 1.5 * (q3 - q1)].max(), q3)
    names = [
        "row_count",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outlier_count",
    ]
    outlier_count = (~scores.between(whisker_low, whisker_high)).sum()
    return pd.Series(
        [len(scores), q1, median, q3, whisker_low, whisker_high, outlier_count], names
    )


@pytest.mark.parametrize(
    "part",
    [
        features.feature_table,
        causes.zscore_baseline,
        causes.rule_anomalies,
        causes.root_cause_labels,
        detection.detect_anomalies,
    ],
)
def test_enrichment_matches_standalone_queries(spark, awkward_dir, rows, part):
    standalone_df = part(spark, awkward_dir)
    assert_table_close(standalone_df, rows[standalone_df.columns[1:]])


def test_fact_device_metrics(spark, awkward_dir, rows):
    valid_rows = rows[(rows["device_id"] != NULL) & rows["event_ts"].notna()]
    assert_table_close(
        warehouse.fact_device_metrics(spark, awkward_dir),
        valid_rows[[*star.FACT_COLUMNS[1:]]],
    )


def test_device_overview(overview, rows):
    by_device = rows.groupby(DEVICE_KEYS)
    means = by_device[[*star.OVERVIEW_METRICS, "anomaly_score", "anomaly_rate"]].mean()
    assert_table_close(
        overview, means.assign(row_count=by_device["run_id"].count()), MART_TOLERANCE
    )
    actual_means = to_pandas(overview)[means.columns]
    pd.testing.assert_frame_equal(actual_means, actual_means.round(4), check_exact=True)


def test_anomaly_timeline(spark, awkward_dir, rows):
    flag_aggs = {flag: (flag, "sum") for flag in star.TIMELINE_FLAGS}
    hourly = rows.groupby("hour_bucket").agg(
        total_rows=("run_id", "count"), **flag_aggs
    )
    hourly["anomaly_rate"] = hourly["detected_anomaly"] / hourly["total_rows"].replace(
        0, np.nan
    )
    assert_table_close(
        warehouse.mart_anomaly_timeline(spark, awkward_dir), hourly, MART_TOLERANCE
    )


def test_root_cause_mart(spark, awkward_dir, rows):
    mean_aggs = {
        name: (name, "mean")
        for name in ("confidence_score", "anomaly_rate", "anomaly_score")
    }
    expected = rows.groupby("root_cause_label").agg(
        row_count=("run_id", "count"), **mean_aggs
    )
    assert_table_close(
        warehouse.mart_root_cause(spark, awkward_dir), expected, MART_TOLERANCE
    )


def test_hourly_anomaly_rate_counts_detections_with_null_run_id(spark):
    readings_df = spark.sql("""
        SELECT timestamp_seconds(seconds) AS event_ts, run_id, true AS detected_anomaly
        FROM VALUES (0, 'r'), (1, NULL), (3600, NULL) AS t(seconds, run_id)""")
    timeline_df = star.mart_anomaly_timeline(readings_df)
    assert timeline_df.select("total_rows", "anomaly_rate").collect() == [
        (1, 2.0),
        (0, None),
    ]


def test_tables_are_empty_when_key_column_is_missing(enriched):
    assert star.dim_time(enriched.drop("event_ts")).count() == 0
    assert star.mart_anomaly_timeline(enriched.drop("event_ts")).count() == 0
    assert star.mart_root_cause(enriched.drop("root_cause_label")).count() == 0


def test_device_health(spark, awkward_dir, rows):
    model_stats = rows.groupby("device_name").agg(
        anomaly_rate=("anomaly_rate", "mean"),
        row_count=("run_id", "count"),
        mean_latency=(WRITE_LATENCY, "mean"),
    )
    bands = pd.cut(
        model_stats["anomaly_rate"],
        [-1, 0.05, 0.15, 1],
        labels=["low", "medium", "high"],
    )
    expected = model_stats.assign(band=bands.astype(object)).rename(
        {NULL: "(no device name)"}
    )
    assert_table_close(dashboards.device_health(spark, awkward_dir), expected)


def test_latency_vs_iops(spark, awkward_dir, rows):
    means = rows.groupby("device_name")[
        ["total_iops", WRITE_LATENCY, "anomaly_rate"]
    ].mean()
    assert_table_close(dashboards.latency_vs_iops(spark, awkward_dir), means.dropna())


def test_breakdowns_weight_devices_equally(spark, awkward_dir, overview):
    devices = to_pandas(overview).assign(
        anomaly_rate_pct=lambda pdf: 100 * pdf["anomaly_rate"]
    )
    soc_means = devices.groupby("soc_model")[
        [WRITE_LATENCY, "total_iops", "anomaly_rate"]
    ].mean()
    tier_means = devices.groupby("storage_tier")[
        [WRITE_LATENCY, "anomaly_rate_pct"]
    ].mean()
    assert_table_close(dashboards.soc_breakdown(spark, awkward_dir), soc_means)
    assert_table_close(dashboards.tier_breakdown(spark, awkward_dir), tier_means)


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (dashboards.hourly_score_box, "hour_bucket"),
        (dashboards.cause_score_box, "root_cause_label"),
    ],
)
def test_score_box_plots(spark, awkward_dir, rows, query, key):
    assert_table_close(
        query(spark, awkward_dir),
        rows.groupby(key)["anomaly_score"].apply(box).unstack(),
    )


def test_detector_agreement(spark, awkward_dir, rows):
    predictions = rows.rename(
        columns={flag: name for name, flag in COMPARED_FLAGS.items()}
    )
    expected = predictions.groupby(
        ["rule_based", "isolation_forest", "multivariate_z"]
    ).agg(
        row_count=(WRITE_LATENCY, "size"),
        slow_rows=(WRITE_LATENCY, lambda ms: (ms > 80).sum()),
    )
    assert_table_close(detection.detector_agreement(spark, awkward_dir), expected)
