"""Check the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from drivegauge.operators.blocks import BLOCK, partition_ordered_blocks
from drivegauge.operators.faults import corrupt
from drivegauge.queries import (
    causes,
    cleaning,
    faults,
    features,
    inputs,
    profiling,
    quality,
    warehouse,
)
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        re.sub(r"#\d+L?", "", name)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in scan.split(",")
    }


def damaged_bench_readings(spark, data_dir):
    return corrupt(inputs.read_bench_metrics(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.coerce_types, 0),
        (features.static_features, 0),
        (causes.rule_anomalies, 0),
        (faults.inject_scenarios, 0),
        (faults.inject_bad_values, 0),
        (cleaning.clean_telemetry, 1),
        (features.feature_table, 1),
        (features.ts_features_per_device, 1),
        (faults.corrupt_dataset_job, 0),
        (damaged_bench_readings, 1),
        (warehouse.dim_device, 1),
        (causes.slow_write_episodes, 2),
    ],
)
def test_row_level_queries_use_one_parallel_scan_without_python_udfs(
    spark, awkward_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (quality.timestamp_checks, {"event_ts"}),
        (warehouse.dim_time, {"event_ts"}),
        (features.latency_trend, {"row_id", "event_ts", "latency_write_p99_ms"}),
        (features.rolling_five_minutes, {"row_id", "event_ts", "latency_write_p99_ms"}),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, query, columns):
    assert get_scanned_columns(get_physical_plan(query(spark, awkward_dir))) == columns


def test_partial_deduplication_runs_before_shuffle(spark, awkward_dir):
    map_side_plan = get_physical_plan(
        cleaning.clean_telemetry(spark, awkward_dir)
    ).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", map_side_plan)


def test_timestamp_filter_is_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(features.sigma_spikes(spark, awkward_dir))
    assert "PushedFilters: [IsNotNull(event_ts)]" in plan


def test_ordered_block_ranges_do_not_overlap(spark):
    df = spark.range(300_000).select(F.xxhash64("id").alias("row_id"))
    blocks_df = partition_ordered_blocks(df, ["row_id"], block_rows=300)
    ranges = sorted(
        blocks_df.groupBy(BLOCK).agg(F.min("row_id"), F.max("row_id")).collect()
    )
    assert len(ranges) == pytest.approx(1000, abs=10)
    assert all(prev[2] < curr[1] for prev, curr in zip(ranges, ranges[1:]))


def test_daily_hll_sketches_use_two_stage_aggregation(spark, awkward_dir):
    plan = get_physical_plan(profiling.approx_daily_distincts(spark, awkward_dir))
    shuffles = re.findall(
        r"hashpartitioning\((.*?), \d+\).*\n.*partial_(hll_\w+)", plan
    )
    assert {
        (re.sub(r"#\d+L?", "", keys).count(","), agg_name)
        for keys, agg_name in shuffles
    } == {
        (1, "hll_sketch_agg"),
        (0, "hll_union_agg"),
    }


def test_quality_report_reuses_typed_table_without_reparsing(spark, awkward_dir):
    assert "RLIKE" in get_physical_plan(quality.coerce_types(spark, awkward_dir))
    assert "RLIKE" not in get_physical_plan(
        quality.quality_report_job(spark, awkward_dir)
    )


def test_duplicate_count_does_not_shuffle_telemetry_columns(spark, awkward_dir):
    [keys] = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_physical_plan(quality.dq_score(spark, awkward_dir)),
    )
    assert "device_name" not in keys and keys.count(",") == 5
