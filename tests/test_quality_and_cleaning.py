from datetime import datetime

import pytest
from pyspark.sql import functions as F

from drivegauge.operators import joins
from drivegauge.operators.cleaning import (
    clean,
    deduplicate_readings,
    rejected_rows,
    deduplicate_stored_readings,
)
from drivegauge.operators.coercion import coerce
from drivegauge.operators.quality import QualityReport
from drivegauge.operators.quality_rules import QualityRules
from drivegauge.queries import inputs
from drivegauge.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    at,
    make_raw_df,
    records,
    count_shuffled_rows_with_column,
    values,
)

MIDNIGHT = "2024-01-01T00:00:00+00:00"


@pytest.fixture
def eight_rows(spark):
    # Synthetic rows with deliberate data quality issues.
    rows = [
        (0, "a", MIDNIGHT, "M1", "1TB", "50", "30"),
        (1, "a", "2024-01-01T01:00:00+01:00", "M1", "1TB", "5e1", "30.0"),
        (2, "a", "2024-01-01T00:00:05+00:00", "M9", "1TB", "200", "90"),
        (3, "b", MIDNIGHT, None, "", "error", None),
        (4, "b", MIDNIGHT, "M2", "256GB", "10", "20"),
        (5, None, "not_a_timestamp", "A15", "128GB", "10", "-10"),
        (6, "c", "1999-12-31T23:59:59+00:00", "", "999GB", "100", "-10"),
        (7, None, "2100-01-01T00:00:00+00:00", "A16", "512GB", None, "80"),
    ]
    columns = "device_id event_ts soc_model storage_tier cpu_usage_pct latency_write_p99_ms".split()
    return create_local_dataframe(
        spark, rows, ", ".join(["row_id long", *(f"{c} string" for c in columns)])
    )


def measures(report: QualityReport) -> dict:
    return {
        (subject, measure): value for subject, measure, value in report.flat().collect()
    }


def test_quality_report_matches_hand_computed_metrics(eight_rows):
    metrics = measures(QualityReport(eight_rows, as_of=datetime(2025, 1, 1)))
    table_metrics = {
        measure: value
        for (subject, measure), value in metrics.items()
        if subject == "table"
    }
    assert table_metrics == {
        "total_rows": 8,
        "missing_cols": 14,
        "extra_cols": 0,
        "device_id_null_pct": 25,
        "row_null_pct_mean": 14.58,
        "exact_duplicates": 1,
        "key_duplicates": 2,
        "near_duplicates": 1,
        "parsed_pct": 87.5,
        "future_ts": 1,
        "old_ts": 1,
        "completeness": 85.42,
        "validity": 81.25,
        "uniqueness": 87.5,
        "consistency": 68.75,
        "overall_dq_score": 80.73,
    }
    cpu_metrics = {
        measure: value
        for (subject, measure), value in metrics.items()
        if "cpu" in subject
    }
    assert cpu_metrics == {
        "null_before": 1,
        "null_after": 2,
        "bad_token_count": 1,
        "null_pct": 25,
        "violations": 1,
    }


def test_report_skips_missing_column_checks_and_includes_extra_columns(eight_rows):
    df = eight_rows.select(
        "cpu_usage_pct", F.lit(None).cast("string").alias("lab.note")
    )
    report = QualityReport(df)
    metrics = measures(report)
    assert report.extra_columns == ["lab.note"]
    assert "event_ts" in report.missing_columns
    assert ("table", "parsed_pct") not in metrics
    assert (
        metrics["table", "key_duplicates"] == metrics["table", "near_duplicates"] == 0
    )
    assert metrics["table", "completeness"] == 37.5
    assert metrics["table", "consistency"] == 100


def test_report_sections_without_applicable_columns_are_empty(eight_rows):
    report = QualityReport(eight_rows.select("device_id"))
    assert report.coercion().count() == report.violations().count() == 0


def test_only_non_empty_overrides_replace_default_rules(eight_rows):
    rules = QualityRules(
        expected_columns=["device_id", "serial"],
        numeric_columns=["cpu_usage_pct"],
        ranges={"cpu_usage_pct": (20, None)},
        storage_tiers={"999GB"},
        soc_models=set(),
    )
    metrics = measures(QualityReport(eight_rows, rules))
    violations = {
        name: count
        for (name, measure), count in metrics.items()
        if measure == "violations"
    }
    assert violations == {"cpu_usage_pct": 2, "storage_tier": 7, "soc_model": 3}
    assert (metrics["table", "missing_cols"], metrics["table", "extra_cols"]) == (1, 5)
    assert ("latency_write_p99_ms", "null_after") not in metrics


def test_completeness_is_null_for_empty_table(eight_rows):
    assert dict(QualityReport(eight_rows.limit(0)).scores().collect()) == {
        "completeness": None,
        "validity": 100,
        "uniqueness": 100,
        "consistency": 100,
        "overall_dq_score": None,
    }


def test_clean_returns_expected_rows(eight_rows):
    assert sorted(clean(eight_rows).drop("event_ts").collect()) == [
        (0, "a", "M1", "1TB", 50, 30),
        (2, "a", "M9", "1TB", 100, 90),
        (6, "c", "unknown", "999GB", 100, 0),
        (7, None, "A16", "512GB", None, 80),
    ]


def test_rejected_rows_preserve_raw_values(eight_rows):
    rejected_df = rejected_rows(eight_rows).select(
        "row_id", "cpu_usage_pct", "reason", "first_row_id"
    )
    assert sorted(rejected_df.collect()) == [
        (1, "5e1", "duplicate_key", 0),
        (3, "error", "no_latency", None),
        (4, "10", "duplicate_key", 3),
        (5, "10", "no_timestamp", None),
    ]


def test_clean_deduplicates_on_available_key_columns(eight_rows):
    assert values(clean(eight_rows.drop("event_ts")), "row_id") == [0, 5, 6]
    assert clean(eight_rows.drop("event_ts", "device_id")).count() == 7


def test_clean_accounts_for_every_row_and_is_idempotent(spark, awkward_dir):
    raw_df = inputs.read_raw_feed(spark, awkward_dir)
    cleaned_df = clean(raw_df)
    output_ids = values(cleaned_df, "row_id") + values(rejected_rows(raw_df), "row_id")
    assert sorted(output_ids) == [row["row_id"] for row in records(raw_df, "row_id")]
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_stored_feed_deduplication_shuffles_only_duplicate_key_rows(spark):
    feed_df = make_raw_df(
        spark, [{"event_ts": at(n % 490).isoformat()} for n in range(500)]
    )
    deduplicated_df = deduplicate_stored_readings(feed_df)
    assert values(deduplicated_df, "row_id") == list(range(490))
    assert 10 <= count_shuffled_rows_with_column(deduplicated_df, "read_iops") <= 20


@pytest.mark.parametrize("bitmap_words", [1, 1 << 20])
@pytest.mark.parametrize(
    "absent", [[], ["device_id"], ["event_ts"], ["device_id", "event_ts"]]
)
def test_stored_feed_deduplication_matches_standard_deduplication(
    spark, awkward_dir, monkeypatch, absent, bitmap_words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
    raw_df = inputs.read_raw_feed(spark, awkward_dir).drop(*absent)
    feed_df = raw_df.union(raw_df.filter("row_id % 50 = 0"))
    assert_same_rows(
        deduplicate_stored_readings(feed_df), deduplicate_readings(coerce(feed_df))
    )
