import pytest
from pyspark.sql import functions as F

from drivegauge.operators import joins
from drivegauge.operators.cleaning import clean
from drivegauge.operators.detectors import FittedDetectors
from drivegauge.operators.root_cause import label_root_causes
from drivegauge.operators.timeseries import build_features, rebuild_affected_features
from drivegauge.plans.backfill import LabelledReadings
from drivegauge.plans.batch import run_batch_job
from drivegauge.schema import METRICS, WRITE_LATENCY
from drivegauge.sources.models import NotFittedError
from drivegauge.sources.scratch import materialize
from drivegauge.sources.tables import write_table
from tests.support import (
    assert_same_rows,
    at,
    to_pandas,
    make_raw_df,
    count_shuffled_rows_with_column,
)


def make_reading(row_id, device_id, minute, **overrides):
    metrics = {name: str((row_id * 37 + i * 11) % 97) for i, name in enumerate(METRICS)}
    event_ts = at(60 * minute).isoformat()
    return {
        "row_id": row_id,
        "device_id": device_id,
        "event_ts": event_ts,
        **metrics,
        **overrides,
    }


NULL_LATENCY = {WRITE_LATENCY: None}
INPUT_BATCHES = {
    "raw": [
        *(make_reading(n, "a", 20 * n) for n in range(300)),
        make_reading(300, "lost", 5, **NULL_LATENCY),
    ],
    "late": [
        *[make_reading(0, "b", -90)] * 2,
        make_reading(1, "a", 40),
        make_reading(2, "lost", 5),
        make_reading(3, "b", 2000),
        make_reading(4, "lost late", 5000, **NULL_LATENCY),
        make_reading(5, "b", 9000),
    ],
    "later": [
        make_reading(0, "c", 2000),
        make_reading(1, "lost late", 5000),
        make_reading(2, "c", 1900),
    ],
}


def test_backfills_match_full_recompute_with_original_models(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_table(make_raw_df(spark, INPUT_BATCHES["raw"]), tmp_path / "feed")
    run_batch_job(spark, tmp_path / "feed", output_dir)
    labelled_readings = LabelledReadings(spark, output_dir)
    for batch_name in ("late", "later", "late"):
        labelled_readings.backfill(
            make_raw_df(spark, INPUT_BATCHES[batch_name]), batch_name
        )
    assert labelled_readings.changes.increments() == 2

    global_row_id = F.array_position(
        F.lit(list(INPUT_BATCHES)), F.col("source")
    ) * 1000 + F.col("row_id")
    all_rows = [
        row | {"row_id": 1000 * batch_number + row["row_id"]}
        for batch_number, batch_rows in enumerate(INPUT_BATCHES.values(), start=1)
        for row in batch_rows
    ]
    features_df = build_features(materialize(clean(make_raw_df(spark, all_rows))))
    scored_df = FittedDetectors.load(spark, output_dir / "models").transform(
        features_df, own_medians=False
    )
    result_df = materialize(
        labelled_readings.read().withColumn("row_id", global_row_id)
    )
    assert_same_rows(
        result_df.drop("source", "change_type"), label_root_causes(scored_df)
    )

    result_pdf = to_pandas(result_df, ["event_ts", "row_id"])
    is_late = result_pdf["source"] != "raw"
    has_late_row_in_window = is_late.rolling(30, min_periods=1).max() > 0
    assert (result_pdf["change_type"] == "inserted").equals(is_late)
    assert (result_pdf["change_type"] == "unchanged").equals(~has_late_row_in_window)


def test_read_avoids_shuffling_stored_rows_when_updates_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    write_table(make_raw_df(spark, INPUT_BATCHES["raw"]), tmp_path / "feed")
    run_batch_job(spark, tmp_path / "feed", tmp_path / "out")
    labelled_readings = LabelledReadings(spark, tmp_path / "out")
    labelled_readings.backfill(make_raw_df(spark, INPUT_BATCHES["late"]), "late")
    expected_df = materialize(labelled_readings.read())
    change_counts = dict(expected_df.groupBy("change_type").count().collect())
    assert change_counts == {"inserted": 3, "updated": 58, "unchanged": 242}

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert (
        count_shuffled_rows_with_column(labelled_readings.read(), "anomaly_score") == 0
    )
    assert_same_rows(labelled_readings.read(), expected_df)

    # With a saturated bitmap and no ID broadcast, only the 20 affected hours (3 rows each)
    # may be shuffled.
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert (
        count_shuffled_rows_with_column(labelled_readings.read(), "anomaly_score") <= 60
    )
    assert_same_rows(labelled_readings.read(), expected_df)


def test_rebuilt_static_features_are_not_shuffled(spark):
    cleaned_df = materialize(clean(make_raw_df(spark, INPUT_BATCHES["raw"])))
    rebuilt_df = rebuild_affected_features(cleaned_df, F.col("row_id") == 100)
    assert count_shuffled_rows_with_column(rebuilt_df, "write_amplification") == 0
    assert_same_rows(
        rebuilt_df, build_features(cleaned_df).where("row_id BETWEEN 100 AND 129")
    )


def test_backfill_requires_fitted_models(spark, tmp_path):
    with pytest.raises(NotFittedError):
        LabelledReadings(spark, tmp_path)
