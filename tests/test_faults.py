import pandas as pd
import pytest
from pyspark.sql import functions as F

from drivegauge.operators import faults as damage
from drivegauge.operators.coercion import coerce
from drivegauge.operators.sampling import RowSampler
from drivegauge.operators.scenarios import SCENARIOS, inject_scenarios
from drivegauge.queries import faults, inputs
from drivegauge.schema import METRICS, TELEMETRY_COLUMNS
from tests.support import assert_same_rows, to_pandas, records, values

ROWS = 1200
SCENARIO_ROWS = {
    "disk_bottleneck": 72,
    "cpu_bottleneck": 72,
    "memory_pressure": 60,
    "suspicious_unknown": 48,
    "none": 948,
}


@pytest.fixture(scope="module")
def sound(spark, awkward_dir):
    return to_pandas(inputs.read_bench_metrics(spark, awkward_dir), "row_id")


def test_samples_have_exact_size_and_uniform_distribution(spark):
    df = spark.range(-500_000, 2_500_000, 3).toDF("row_id")
    sizes = [0, 1, 2, 60_000, 500_000, 999_999, 1_000_000, 5_000_000]
    predicates = RowSampler(df, seed=5).draw((f"size {size}", size) for size in sizes)
    assert list(df.agg(*map(F.count_if, predicates)).first()) == [
        min(size, 10**6) for size in sizes
    ]
    assert df.where(predicates[3]).agg(F.avg("row_id")).first()[0] == pytest.approx(
        10**6, rel=0.02
    )
    assert df.where(predicates[3] & predicates[4]).count() == pytest.approx(
        30_000, rel=0.03
    )


def test_scenarios_overwrite_only_their_target_metrics(spark, awkward_dir, sound):
    injected = to_pandas(faults.inject_scenarios(spark, awkward_dir), "row_id")
    assert injected["scenario"].value_counts().to_dict() == SCENARIO_ROWS
    ranges = {scenario.name: scenario.ranges for scenario in SCENARIOS} | {"none": {}}
    for name, group in injected.groupby("scenario"):
        for metric, (low, high) in ranges[name].items():
            assert group[metric].between(low, high).all()
            assert group[metric].mean() == pytest.approx(
                (low + high) / 2, abs=(high - low) / 5
            )
        unchanged = group.drop(columns=["scenario", *ranges[name]])
        pd.testing.assert_frame_equal(unchanged, sound.reindex_like(unchanged))


def test_scenarios_get_one_row_each_until_input_is_exhausted(spark):
    injected_df = inject_scenarios(spark.range(3).toDF("row_id"))
    assert sorted(values(injected_df, "scenario")) == sorted(list(SCENARIO_ROWS)[:3])


def test_injects_exact_null_fraction_per_column(spark, awkward_dir, sound):
    with_nulls = to_pandas(faults.inject_nulls(spark, awkward_dir), "row_id")
    assert with_nulls.isna().sum().to_dict() == dict.fromkeys(sound.columns, 72)
    assert len(with_nulls.isna().T.drop_duplicates()) == len(sound.columns)
    pd.testing.assert_frame_equal(with_nulls.fillna(sound), sound)


def test_injects_only_configured_bad_values_and_preserves_other_cells(
    spark, awkward_dir, sound
):
    corrupted_df = faults.inject_bad_values(spark, awkward_dir)
    raw = to_pandas(corrupted_df, "row_id")
    typed = to_pandas(coerce(corrupted_df), "row_id")
    last_fault_by_column = {fault.column: fault for fault in damage.VALUE_FAULTS}
    for column in raw.columns:
        is_changed = (
            typed[column] != sound[column] if column in sound else raw[column].notna()
        )
        injected_counts = raw[column][is_changed].value_counts().to_dict()
        if fault := last_fault_by_column.get(column):
            [value] = injected_counts.keys() & set(fault.choices)
            assert injected_counts.pop(value) == round(fault.share * ROWS)
        if column in METRICS and column in sound:
            [(token, count)] = injected_counts.items()
            assert token in damage.NON_NUMERIC_TOKENS
            assert count == 36 or (fault and 30 <= count < 36)
        else:
            assert not injected_counts


def test_duplicates_are_exact_and_positions_are_randomly_permuted(
    spark, awkward_dir, sound
):
    shuffled = to_pandas(faults.duplicate_and_shuffle(spark, awkward_dir), "position")
    assert list(shuffled.index) == list(range(ROWS + 36))
    assert sorted(shuffled["row_id"][~shuffled["is_copy"]]) == list(sound.index)
    assert shuffled["row_id"][shuffled["is_copy"]].nunique() == 36
    position = shuffled.index.to_series()
    assert shuffled[["row_id", "is_copy"]].corrwith(position).abs().max() < 0.1
    readings = shuffled.drop(columns="is_copy").set_index("row_id")
    pd.testing.assert_frame_equal(readings, sound.loc[readings.index])


@pytest.mark.parametrize(("rows", "copies"), [(0, 0), (1, 0), (50, 2), (150, 4)])
def test_duplicate_count_rounds_half_to_even(spark, rows, copies):
    assert (
        damage.duplicate_and_shuffle(spark.range(rows).toDF("row_id")).count()
        == rows + copies
    )


def test_corrupted_dataset_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    exported = records(faults.corrupt_dataset_job(spark, awkward_dir), "position")
    repartitioned_df = inputs.read_bench_metrics(spark, awkward_dir).repartition(
        5, "read_iops"
    )
    assert list(exported[0]) == ["position", "row_id", "is_copy", *TELEMETRY_COLUMNS]
    assert records(damage.corrupt(repartitioned_df, seed=42), "position") == exported
    assert records(damage.corrupt(repartitioned_df, seed=43), "position") != exported
    distinct_rows = {
        tuple(row[column] for column in ("row_id", *TELEMETRY_COLUMNS))
        for row in exported
    }
    assert len(distinct_rows) == ROWS


def test_injected_scenarios_are_labelled_and_detected_above_baseline_rate(
    spark, awkward_dir
):
    recall = to_pandas(faults.scenario_recall(spark, awkward_dir), "scenario")
    assert recall["row_count"].to_dict() == SCENARIO_ROWS
    assert recall["label_matches"].to_dict() == SCENARIO_ROWS | {"none": 0}
    assert recall["if_flagged"].sum() == ROWS // 10
    assert (
        recall["detected_rate"].drop("none").min()
        > 3 * recall.at["none", "detected_rate"]
    )


def test_corrupt_matches_individual_steps_and_samples_in_one_pass(
    spark, awkward_dir, monkeypatch
):
    clean_df = inputs.read_bench_metrics(spark, awkward_dir)
    expected_df = inject_scenarios(clean_df).drop("scenario")
    for step in (
        damage.inject_nulls,
        damage.inject_bad_values,
        damage.duplicate_and_shuffle,
    ):
        expected_df = step(expected_df)

    sampling_passes = []
    original_method = RowSampler._last_tickets

    def record_sampling_pass(sampler, requests):
        sampling_passes.append(bool(requests))
        return original_method(sampler, requests)

    monkeypatch.setattr(RowSampler, "_last_tickets", record_sampling_pass)
    assert_same_rows(damage.corrupt(clean_df), expected_df)
    assert sum(sampling_passes) == 1
