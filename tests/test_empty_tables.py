"""On empty input, fixed-size reports keep their rows and all other queries return no rows."""

import pytest

from drivegauge.queries import (
    causes,
    cleaning,
    dashboards,
    detection,
    faults,
    features,
    profiling,
    quality,
    streams,
    warehouse,
)


@pytest.mark.parametrize(
    ("query", "rows", "measures"),
    [
        (quality.coercion_report, 14, (0, 0, 0)),
        (quality.column_null_pct, 20, (0, None)),
        (quality.duplicate_counts, 1, (0, 0, 0, 0)),
        (quality.rule_violations, 11, (0,)),
        (quality.timestamp_checks, 1, (0, 0, None, 0, 0)),
        (profiling.data_profile_job, 14, (None,) * 7),
        (profiling.metric_correlation, 49, (0, None)),
        (profiling.approx_distribution, 14, (0,) + (None,) * 6),
        (features.ts_summary, 3, (0, None)),
        (causes.rule_anomaly_rate, 1, (0, 0, None)),
        (causes.confidence_describe, 1, (0,) + (None,) * 7),
        (causes.zscore_iterative_refit, 5, (0, 0, 0, None, None, True)),
        (detection.zscore_fit, 13, (0, None, None)),
    ],
)
def test_reports_return_fixed_rows_for_empty_input(
    spark, empty_dir, query, rows, measures
):
    assert [row[-len(measures) :] for row in query(spark, empty_dir).collect()] == [
        measures
    ] * rows


@pytest.mark.parametrize(
    "query",
    [
        cleaning.csv_export_reload,
        cleaning.csv_ingest_job,
        features.rolling_five_minutes,
        causes.slow_write_episodes,
        detection.median_impute,
        profiling.top_groups,
        dashboards.cause_zscore_box,
        faults.corrupt_dataset_job,
        warehouse.refresh_hourly_timeline,
        streams.stream_device_spikes,
    ],
)
def test_other_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
