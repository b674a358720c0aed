"""Streaming results are unaffected by micro-batch boundaries, restarts or mid-batch crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from drivegauge.operators.detectors import DETECTOR_COLUMNS, Detectors
from drivegauge.operators.features import add_static_features
from drivegauge.queries import inputs, quality, streams
from drivegauge.sources import increments
from drivegauge.sources.models import NotFittedError
from drivegauge.streaming.alerts import SlowWriteAlerts
from drivegauge.streaming.ingest import CleanIngest
from drivegauge.streaming.monitors import CauseTimeline
from drivegauge.streaming.replay import replay
from drivegauge.streaming.scoring import STREAM_FEATURES, AnomalyScoring
from drivegauge.streaming.spikes import DeviceSpikes
from tests.support import assert_same_rows, run_sql

SQL_BY_STREAM = {
    CleanIngest: streams.STREAM_CLEAN_INGEST_SQL,
    CauseTimeline: streams.STREAM_HOURLY_TIMELINE_SQL,
    SlowWriteAlerts: streams.STREAM_ROOT_CAUSE_ALERTS_SQL,
    DeviceSpikes: streams.STREAM_DEVICE_SPIKES_SQL,
}


@pytest.mark.parametrize("job_class", SQL_BY_STREAM)
def test_output_is_exactly_once_after_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, job_class
):
    feed_df = inputs.read_raw_feed(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    extra_args = (
        [inputs.path(awkward_dir, "test_runs")] if job_class is SlowWriteAlerts else []
    )
    original_write_table = increments.write_table
    monkeypatch.setattr("drivegauge.streaming.spikes.SNAPSHOT_EVERY", 1)

    def run_job():
        job = job_class(spark, tmp_path / "out", *extra_args)
        job.start(landing_dir).awaitTermination()
        return job.read()

    def crash_before_writing(*args, **kwargs):
        raise OSError("power cut")

    def crash_after_writing(*args, **kwargs):
        original_write_table(*args, **kwargs)
        raise OSError("power cut")

    feed_df.filter("row_id < -5000").write.parquet(str(landing_dir / "first"))
    run_job()
    feed_df.filter("row_id BETWEEN -5000 AND 9000").write.parquet(
        str(landing_dir / "second")
    )
    for failing_write in (crash_before_writing, crash_after_writing):
        with monkeypatch.context() as patch:
            patch.setattr(increments, "write_table", failing_write)
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_job()
    feed_df.filter("row_id > 9000").write.parquet(str(landing_dir / "third"))
    assert_same_rows(run_job(), run_sql(SQL_BY_STREAM[job_class], awkward_dir))


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    feed_df = inputs.read_raw_feed(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CauseTimeline(spark, tmp_path / "out")
    query = job.start(landing_dir, every="100 milliseconds", max_files_per_batch=2)
    try:
        for part in range(2):
            part_df = feed_df.filter(F.pmod("row_id", F.lit(2)) == part)
            part_df.repartition(3).write.parquet(str(landing_dir / str(part)))
            query.processAllAvailable()
        # The call above can return early if its file listing began just before the files arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read(), run_sql(streams.STREAM_HOURLY_TIMELINE_SQL, awkward_dir)
    )


def test_device_history_persists_across_snapshots(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("drivegauge.streaming.spikes.SNAPSHOT_EVERY", 2)
    job = DeviceSpikes(spark, tmp_path / "out")
    spikes_df = replay(inputs.read_raw_feed(spark, awkward_dir), job, deliveries=7)
    assert job.table.increments() == 7
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/landing-*"))
    assert_same_rows(spikes_df, run_sql(streams.STREAM_DEVICE_SPIKES_SQL, awkward_dir))


def test_streaming_scores_match_batch_scores(spark, awkward_dir):
    training_df = add_static_features(inputs.readings(spark, awkward_dir))
    model = Detectors.of(STREAM_FEATURES).fit(training_df)
    scoring_df = add_static_features(quality.coerce_types(spark, awkward_dir))
    expected_df = model.transform(scoring_df, own_medians=False).select(
        "row_id", *DETECTOR_COLUMNS
    )
    assert_same_rows(streams.stream_anomaly_scoring(spark, awkward_dir), expected_df)


def test_scoring_stream_requires_fitted_models(spark, tmp_path):
    with pytest.raises(NotFittedError):
        AnomalyScoring(spark, tmp_path / "out", tmp_path / "models").start(tmp_path)
