import pytest

from drivegauge.operators import root_cause, rules
from drivegauge.sources.tables import create_local_dataframe

SIGNAL_SCHEMA = "latency_write_p99_ms double, io_wait_pct double, cpu_usage_pct double, memory_usage_pct double"


def test_labels_use_first_matching_signal_and_exclusive_thresholds(spark):
    cases = {
        (80, 21, 86, 86): ("normal", 0.75, "other_or_normal"),
        (81, 21, 86, 86): ("disk_bottleneck", 1.0, "disk"),
        (81, 20, 86, 86): ("cpu_bottleneck", 0.75, "compute"),
        (81, 20, 85, 86): ("memory_pressure", 0.5, "other_or_normal"),
        (81, 9, 39, 86): ("memory_pressure", 0.5, "suspicious"),
        (81, None, None, None): ("suspicious_unknown", 0.25, "other_or_normal"),
        (None, 21, 10, 10): ("normal", 0.25, "other_or_normal"),
    }
    labelled_df = root_cause.label_root_causes(
        create_local_dataframe(spark, [*cases], SIGNAL_SCHEMA)
    )
    output_columns = ["root_cause_label", "confidence_score", "root_cause"]
    assert rules.add_combined_signals(labelled_df).select(output_columns).collect() == [
        *cases.values()
    ]


def test_unknown_threshold_name_raises(spark):
    with pytest.raises(ValueError, match="cpu_pct"):
        root_cause.label_root_causes(
            create_local_dataframe(spark, [], SIGNAL_SCHEMA), {"cpu_pct": 50}
        )


@pytest.mark.parametrize(
    "summary",
    [root_cause.cause_summary, root_cause.describe_confidence, rules.anomaly_rate],
)
def test_summaries_raise_when_prerequisite_step_is_missing(spark, summary):
    with pytest.raises(ValueError, match="first"):
        summary(create_local_dataframe(spark, [], SIGNAL_SCHEMA))
