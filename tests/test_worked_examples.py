"""Test queries on small inputs against hand-computed values, without importing library constants."""

import math
from datetime import date

import pytest

from drivegauge.queries import causes, dashboards, fleet, profiling, quality, warehouse
from drivegauge.sources.tables import create_local_dataframe
from tests.support import at, make_raw_df, make_typed_df

LATENCY = "latency_write_p99_ms"
CPU = "cpu_usage_pct"
IO_WAIT = "io_wait_pct"
# Boundary values for write latency, CPU, I/O wait and memory: at and just past each threshold.
LOADS = [
    (80, 95, 30, 90),
    (100, 85, 20, 85),
    (100.1, 85.1, 20.1, 0),
    (80.1, 95.1, 0, 0),
    (80.1, 39.9, 9.9, 85.1),
    (80.1, 40, 9.9, 90.1),
    (80.1, 39.9, 10, 0),
    (60, None, 30.1, None),
]
RUNS = [
    ("r1", "1.0", "X", "thermal", at(2), at(5), "completed"),
    ("idle", *[None] * 5, "running"),
]
RUN_SCHEMA = (
    "run_id string, firmware_version string, ssd_model string, test_type string, "
    "started_at timestamp, ended_at timestamp, status string"
)


def save(data_dir, **tables):
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def collect_by_key(df, key_len=1):
    return {
        row[0] if key_len == 1 else row[:key_len]: row[key_len:] for row in df.collect()
    }


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    rows = [
        dict(zip((LATENCY, CPU, IO_WAIT, "memory_usage_pct"), metrics))
        | {"event_ts": at(i), "run_id": "r1" if i < 7 else "stray"}
        for i, metrics in enumerate(LOADS)
    ]
    runs_df = create_local_dataframe(spark, RUNS, RUN_SCHEMA)
    return save(
        tmp_path_factory.mktemp("loads"),
        telemetry_typed=make_typed_df(spark, rows),
        test_runs=runs_df,
    )


def test_rule_anomalies(spark, loads):
    rows = causes.rule_anomalies(spark, loads).orderBy("row_id").collect()
    assert [
        ("".join("01"[flag] for flag in row[1:9]), row.root_cause) for row in rows
    ] == [
        ("00000000", "other_or_normal"),
        ("00000000", "other_or_normal"),
        ("10001101", "disk"),
        ("01000101", "compute"),
        ("00000011", "suspicious"),
        ("00000000", "other_or_normal"),
        ("00000000", "other_or_normal"),
        ("00100001", "other_or_normal"),
    ]


def test_rule_hit_report(spark, loads):
    hits = collect_by_key(causes.rule_hit_report(spark, loads))
    assert len(hits) == 8
    assert hits["compute_issue"] == (8, 2, 0, 25)
    assert hits["rule_io_contention"] == (8, 1, 1, 12.5)
    assert hits["time_spike"] == (8, 0, 0, 0)


def test_cause_label_counts(spark, loads):
    assert collect_by_key(
        causes.cause_label_counts(spark, loads).drop("label_column")
    ) == {
        **dict.fromkeys(
            ["disk", "compute", "suspicious", "disk_bottleneck", "cpu_bottleneck"], (1,)
        ),
        **dict.fromkeys(["normal", "memory_pressure", "suspicious_unknown"], (2,)),
        "other_or_normal": (5,),
    }


def test_confidence_describe(spark, loads):
    # The rows have 3, 1, 3, 2, 2, 2, 1 and 1 signals.
    stats = collect_by_key(causes.confidence_describe(spark, loads))
    assert stats["all"] == (8, 0.469, 0.209, 0.25, 0.25, 0.5, 0.562, 0.75)
    assert stats["memory_pressure"] == (2, 0.5, 0, 0.5, 0.5, 0.5, 0.5, 0.5)
    assert stats["disk_bottleneck"][:3] == (1, 0.75, None)


def test_root_cause_overrides(spark, loads):
    assert collect_by_key(causes.root_cause_overrides(spark, loads), 2) == {
        ("normal", "disk_bottleneck"): (1, 0.75),
        ("normal", "normal"): (1, 0.25),
        ("disk_bottleneck", "disk_bottleneck"): (1, 0.75),
        ("cpu_bottleneck", "cpu_bottleneck"): (1, 0.5),
        ("memory_pressure", "suspicious_unknown"): (1, 0.25),
        ("memory_pressure", "memory_pressure"): (1, 0.5),
        ("suspicious_unknown", "suspicious_unknown"): (2, 0.25),
    }


def test_firmware_root_causes(spark, loads):
    actual = collect_by_key(causes.firmware_root_causes(spark, loads), 3)
    assert len(actual) == 6
    assert actual["1.0", "X", "suspicious_unknown"] == pytest.approx(
        (2, 1, 200 / 7, 90.05)
    )
    assert actual[None, None, "normal"] == (1, 1, 100, 60)


def test_run_coverage(spark, loads):
    assert collect_by_key(fleet.run_coverage(spark, loads)) == {
        "r1": ("completed", True, 7, 2, 1),
        "idle": ("running", True, 0, 0, 0),
        "stray": (None, False, 1, 0, 0),
    }


def test_skew_and_correlation(spark, tmp_path):
    columns = {LATENCY: [1, 2, 3, 10], CPU: [1, 3, 2, math.nan], IO_WAIT: [0, 0, 0, 0]}
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    data_dir = save(tmp_path, telemetry_typed=make_typed_df(spark, rows))
    skew = collect_by_key(profiling.metric_skew(spark, data_dir))
    assert len(skew) == 14
    assert (skew[LATENCY], skew[IO_WAIT]) == ((4, 2.5, 1.5, 1.6), (0, 0, 0, None))
    assert skew["burstiness"] == skew["throughput_per_iop"] == (None,) * 4
    correlation = collect_by_key(profiling.metric_correlation(spark, data_dir), 2)
    assert len(correlation) == 49
    assert correlation[LATENCY, CPU] == pytest.approx((3, 0.5))
    assert (correlation[IO_WAIT, LATENCY], correlation["total_iops", CPU]) == (
        (4, None),
        (0, None),
    )


def test_top_groups_break_ties_by_code_point_with_nulls_last(spark, tmp_path):
    tied_keys = [
        ("Z", "b", "a"),
        ("a", "a", "b"),
        ("a", "b", "a"),
        ("a", "b", None),
        (None, "a", "a"),
    ]
    groups = [(("none",) * 3, None), *((key, 50) for key in tied_keys[::-1])]
    groups += [((f"model {n}", "a", "a"), n) for n in range(16)]
    rows = [
        dict(
            zip(("device_name", "soc_model", "storage_tier"), key),
            read_iops=iops,
            write_iops=0,
        )
        for key, iops in groups
    ]
    top_df = profiling.top_groups(
        spark, save(tmp_path, telemetry_typed=make_typed_df(spark, rows))
    )
    keys_by_rank = {rank: row[:3] for rank, row in collect_by_key(top_df).items()}
    assert keys_by_rank == dict(
        enumerate(
            [*tied_keys, *((f"model {n}", "a", "a") for n in range(15, 0, -1))], 1
        )
    )


def test_spikes_by_hour_and_by_day(spark, tmp_path):
    # Only the fifth reading has enough history, and it sets both the spike and trend flags.
    readings = zip(
        [0, 1, 2, 3600, 3601], [10, 10, 10, 10, 60], ["M1", "M2", "M2", "M2", "M2"]
    )
    rows = [
        {"device_id": "a", "event_ts": at(t), LATENCY: ms, "soc_model": soc}
        for t, ms, soc in readings
    ]
    data_dir = save(
        tmp_path, telemetry_typed=make_typed_df(spark, [*rows, {LATENCY: 500}])
    )
    cells = collect_by_key(dashboards.flag_heatmap(spark, data_dir), 2)
    expected = [(3, 0, 0), (2, 0.5, 0.5), *[(0, None, None)] * 22]
    assert cells == {("normal", hour): cell for hour, cell in enumerate(expected)}
    assert dashboards.latency_spike_grid(spark, data_dir).collect() == [
        ("normal", 0, 0.5, *[None] * 22)
    ]
    assert warehouse.star_daily_rollup(spark, data_dir).collect() == [
        (date(2024, 12, 1), "M1", None, "Sunday", 5, 1, 0, 1, 20)
    ]


def test_null_rates_and_dq_scores_by_run(spark, tmp_path):
    base_row = {"run_id": "r1", "soc_model": "M1", "storage_tier": ""}
    rows = [
        base_row | {"row_id": 0, CPU: "101"},
        base_row | {"row_id": 9999, CPU: "1.01e2"},
        {"row_id": 10_000, CPU: "made-up junk"},
    ]
    runs_df = create_local_dataframe(spark, RUNS, RUN_SCHEMA)
    data_dir = save(tmp_path, telemetry_raw=make_raw_df(spark, rows), test_runs=runs_df)
    null_stats = collect_by_key(quality.null_map(spark, data_dir), 2)
    assert len(null_stats) == 40
    assert (
        null_stats[0, "storage_tier"],
        null_stats[0, IO_WAIT],
        null_stats[1, CPU],
    ) == ((2, 0, 0), (2, 2, 1), (1, 1, 1))
    scores = collect_by_key(quality.dq_score_by_run(spark, data_dir))
    assert scores["r1"] == pytest.approx(
        ("1.0", "thermal", 2, 20, 800 / 9, 50, 50, 470 / 9)
    )
    assert scores[None] == (None, None, 1, 0, 100, 100, 0, 50)


def test_dq_scores_by_file(spark, tmp_path):
    content = (
        f"{CPU},soc_model,note\n100,M1,x\n100.5,M9,N/A\n100,M1,x\n100,M1\n1,2,3,4\n"
    )
    files_df = create_local_dataframe(
        spark, [("a.csv", content), ("b.csv", "")], "file_name string, content string"
    )
    scores = collect_by_key(
        quality.dq_score_by_file(spark, save(tmp_path, telemetry_files=files_df))
    )
    assert scores == {
        "a.csv": pytest.approx((4, 3, 1, 250 / 3, 75, 75, 87.5, 1925 / 24))
    }
