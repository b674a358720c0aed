"""Results are unchanged when part of the shuffle output is lost and recomputed."""

import pytest

from drivegauge.operators import joins
from drivegauge.operators.cleaning import clean, rejected_rows
from drivegauge.operators.episodes import tier_history
from drivegauge.operators.faults import corrupt
from drivegauge.operators.time_frames import add_recent_latency
from drivegauge.operators.timeseries import add_time_series_features
from drivegauge.queries import inputs
from drivegauge.session import session_settings
from drivegauge.sources.scratch import materialize
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def salted_shuffle_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 20)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_shuffle_ids(tracker) -> set[int]:
    return {int(key) for key in tracker.shuffleStatuses().keys().mkString(" ").split()}


@pytest.mark.parametrize(
    "operator",
    [
        clean,
        rejected_rows,
        add_time_series_features,
        add_recent_latency,
        tier_history,
        corrupt,
    ],
)
def test_results_are_unchanged_after_map_task_recomputation(
    spark, awkward_dir, operator
):
    readings_df = materialize(
        inputs.readings(spark, awkward_dir).repartition(4, "row_id")
    )
    result_df = operator(readings_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    existing_ids = get_shuffle_ids(tracker)
    expected = result_df.toArrow()

    # Simulate executor loss by unregistering map output, as Spark does when an executor dies.
    output_counts = {
        sid: tracker.getNumAvailableOutputs(sid)
        for sid in get_shuffle_ids(tracker) - existing_ids
    }
    for sid in output_counts:
        tracker.unregisterMapOutput(sid, 0, spark_env.blockManager().shuffleServerId())
    affected_ids = [
        sid
        for sid, count in output_counts.items()
        if tracker.getNumAvailableOutputs(sid) < count
    ]

    assert affected_ids
    assert_same_rows(result_df.toArrow(), expected)
    assert all(
        tracker.getNumAvailableOutputs(sid) == output_counts[sid]
        for sid in affected_ids
    )
