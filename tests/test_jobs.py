import csv
import gzip
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from drivegauge import cli
from drivegauge.operators import panels, star
from drivegauge.operators.cleaning import clean
from drivegauge.operators.detectors import Detectors, detect_anomalies
from drivegauge.operators.quality import QualityReport
from drivegauge.operators.root_cause import label_root_causes
from drivegauge.operators.timeseries import build_features
from drivegauge.plans import batch
from drivegauge.plans.analysis import run_analysis
from drivegauge.plans.dashboard import (
    load_published,
    publish_for_dashboard,
    run_dashboard,
)
from drivegauge.plans.datasets import run_cleaning, run_corrupt_dataset
from drivegauge.plans.enrichment import enrich
from drivegauge.plans.reports import run_profile
from drivegauge.plans.stages import Stage, run_stages
from drivegauge.plans.warehouse import run_star_schema
from drivegauge.queries import dashboards, inputs, jobs, quality
from drivegauge.session import session_settings
from drivegauge.sources.feed import read_feed
from drivegauge.sources.tables import read_csv, read_table, save_and_reload, write_table
from tests.support import (
    NO_SUCCESS_MARKER_CONF,
    assert_same_rows,
    to_pandas,
    make_raw_df,
    records,
    count_shuffled_rows_with_column,
    values,
)


def run_reference_pipeline(raw_df, **detector_options):
    """Compute the batch job's expected output by chaining its operators directly."""
    return label_root_causes(
        detect_anomalies(
            build_features(clean(raw_df)), Detectors.of(**detector_options)
        )
    )


@pytest.fixture(scope="module")
def source(awkward_dir):
    return inputs.path(awkward_dir, "telemetry_raw")


@pytest.fixture(scope="module")
def analysed(spark, source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("analysis")
    return output_dir, run_analysis(spark, source, output_dir, as_of=inputs.AS_OF)


def test_batch_job_overwrites_previous_run_and_reports_metrics(
    spark, source, sample_dir, tmp_path
):
    batch.run_batch_job(spark, inputs.path(sample_dir, "telemetry_raw"), tmp_path)
    result = batch.run_batch_job(
        spark, source, tmp_path, contamination=0.2, z_threshold=2
    )

    raw_df = read_table(spark, source)
    expected_df = run_reference_pipeline(raw_df, contamination=0.2, z_threshold=2)
    assert_same_rows(result.labelled, expected_df)
    assert result.final_rows == expected_df.count()
    assert (
        result.dq_score
        == dict(QualityReport(raw_df).scores().collect())["overall_dq_score"]
    )
    row_count = result.final_rows
    expected_counts = {
        "cleaned": row_count,
        "labelled": row_count,
        "dq_scores": 5,
        "stage_metrics": 5,
    }
    assert {
        name: read_csv(spark, result.output_paths[name]).count()
        for name in expected_counts
    } == expected_counts


def test_batch_job_writes_compact_stages_and_gzip_matches_plain_csv(
    spark, source, tmp_path
):
    def read_sorted_lines(directory, pattern, decompress=bytes):
        parts = (
            decompress(part.read_bytes()).splitlines()
            for part in directory.glob(pattern)
        )
        return sorted(line for part in parts for line in part)

    compressed_dir = tmp_path / "packed"
    plain_dir = tmp_path / "plain"
    result = batch.run_batch_job(spark, source, compressed_dir)
    features_df = read_table(
        spark, batch.get_stage_table_path(compressed_dir, "features")
    )
    assert not {"write_amplification", "io_mix", "burstiness"} & set(
        features_df.columns
    )
    footers = map(pq.read_metadata, (compressed_dir / "stages").rglob("*.parquet"))
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }

    cli.run(spark, cli.parse(["batch", source, str(plain_dir), "--plain-csv"]))
    for name in ("cleaned", "labelled"):
        exported_lines = read_sorted_lines(
            compressed_dir / name, "*.csv.gz", gzip.decompress
        )
        assert len(exported_lines) > result.final_rows
        assert exported_lines == read_sorted_lines(plain_dir / name, "*.csv")


def test_static_features_are_excluded_from_rolling_window_shuffle(spark, awkward_dir):
    features_df = build_features(inputs.readings(spark, awkward_dir))
    assert count_shuffled_rows_with_column(features_df, "total_iops") >= 2400
    assert count_shuffled_rows_with_column(features_df, "write_amplification") == 0


def test_failed_job_resumes_after_last_completed_stage(
    spark, source, tmp_path, monkeypatch
):
    def failing_features(df, frame):
        return df.withColumn(
            "total_iops", F.raise_error("lost the cluster").cast("double")
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patch.setattr(batch, "build_features", failing_features)
        batch.run_batch_job(spark, source, tmp_path)
    cleaned_files = sorted((tmp_path / "cleaned").iterdir())

    result = batch.run_batch_job(spark, source, tmp_path, resume=True)
    assert [record.attempt for record in result.stages] == [1, 1, 2, 2, 2]
    assert sorted((tmp_path / "cleaned").iterdir()) == cleaned_files
    assert_same_rows(result.labelled, run_reference_pipeline(read_table(spark, source)))


def test_restarted_job_audit_records_attempts_and_row_counts(spark, sample_dir):
    raw_df = inputs.read_raw_feed(spark, sample_dir)
    cleaned_count = clean(raw_df).count()
    audit_df = jobs.batch_job_restart(spark, sample_dir).orderBy("stage_no")
    assert audit_df.drop("seconds").collect() == [
        ("validate_data", 1, 1, raw_df.count()),
        ("clean_data", 2, 1, cleaned_count),
        ("feature_engineering", 3, 2, cleaned_count),
        ("anomaly_detection", 4, 2, cleaned_count),
        ("root_cause", 5, 2, cleaned_count),
    ]
    assert min(values(audit_df, "seconds", "stage_no")) > 0


def test_resume_skips_only_completed_stages_of_same_run(spark, tmp_path):
    def write_stage(name):
        return save_and_reload(spark.range(3), tmp_path / name).count()

    stages = [
        Stage(name, [str(tmp_path / name)], partial(write_stage, name))
        for name in "abc"
    ]

    def run_and_get_attempts(settings=None, **options):
        return [
            r.attempt
            for r in run_stages(spark, stages, tmp_path, settings or {}, **options)
        ]

    assert run_and_get_attempts() == [1, 1, 1]
    assert run_and_get_attempts(resume=True) == [1, 1, 1]
    no_marker_writer = spark.range(1).write.options(**NO_SUCCESS_MARKER_CONF)
    no_marker_writer.parquet(str(tmp_path / "b"), mode="overwrite")
    assert run_and_get_attempts(resume=True) == [1, 3, 3]
    with pytest.raises(ValueError, match="Cannot resume"):
        run_and_get_attempts({"contamination": 0.2}, resume=True)
    assert run_and_get_attempts(stop_after="a") == [1]
    assert run_and_get_attempts(resume=True) == [1, 2, 2]
    for progress_file in ("attempt.json", "c.json"):
        (tmp_path / "_progress" / progress_file).write_text("")
    assert run_and_get_attempts(resume=True) == [1, 2, 3]


def test_batch_job_reports_on_all_invalid_feed_and_rebuilds_truncated_model(
    spark, tmp_path
):
    source = tmp_path / "feed"
    output_dir = tmp_path / "out"
    write_table(make_raw_df(spark, [{"event_ts": "made-up junk"}] * 2), source)
    result = batch.run_batch_job(spark, source, output_dir)
    assert (result.final_rows, result.dq_score, result.labelled.collect()) == (
        0,
        37.5,
        [],
    )

    (output_dir / "models/forest/settings.json").write_text('{"features": [')
    resumed = batch.run_batch_job(spark, source, output_dir, resume=True)
    assert [record.attempt for record in resumed.stages] == [1, 1, 1, 2, 2]


def test_fault_drill_is_reproducible_from_saved_corrupted_table(
    spark, awkward_dir, tmp_path
):
    result = batch.run_fault_drill(
        spark, inputs.path(awkward_dir, "bench_metrics"), tmp_path
    )
    assert read_csv(spark, result.output_paths["undamaged"]).count() == 1200
    assert 0.79 < result.final_rows / 1200 < 0.86
    assert len(set(values(result.labelled, "row_id"))) == result.final_rows
    rekeyed_df = result.labelled.drop("row_id").withColumnRenamed("position", "row_id")
    assert_same_rows(
        rekeyed_df,
        run_reference_pipeline(read_feed(spark, result.output_paths["damaged"])),
    )


def test_corrupted_dataset_export_overwrites_previous_output(
    spark, awkward_dir, tmp_path
):
    input_path = inputs.path(awkward_dir, "bench_metrics")
    for seed in (1, 2):
        result = run_corrupt_dataset(spark, input_path, tmp_path, seed)
    assert result.row_count == read_csv(spark, tmp_path).count() == 1236


def test_cleaned_and_rejected_rows_reconcile_with_input(spark, source, tmp_path):
    result = run_cleaning(spark, source, tmp_path)
    row_ids = values(result.readings, "row_id") + values(result.rejects, "row_id")
    assert sorted(row_ids) == values(read_table(spark, source), "row_id")


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    for file_index, filename in enumerate(["a.csv", "b c.csv", "d.csv"]):
        with (tmp_path / filename).open("w", newline="") as csv_file:
            positions = range(100 * file_index**2, 100 * (file_index + 1) ** 2)
            csv.writer(csv_file).writerows(
                [["device_id"], *([position] for position in positions)]
            )
    feed_df = read_feed(spark, tmp_path)
    assert records(feed_df, "row_id") == [
        {"row_id": n, "device_id": str(n)} for n in range(900)
    ]


def test_row_ids_are_sequential_across_file_splits(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1)
    df.write.option("parquet.block.size", 20_000).parquet(str(tmp_path / "feed"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        feed_df = read_feed(spark, tmp_path / "feed")
    assert feed_df.where("row_id = id").count() == 50_000


def test_analysis_enriches_every_row_and_saves_each_step(spark, awkward_dir, analysed):
    analysis_dir, analysis = analysed
    assert_same_rows(
        analysis.enriched, enrich(quality.coerce_types(spark, awkward_dir))
    )
    assert_same_rows(analysis.quality, quality.quality_report_job(spark, awkward_dir))
    expected_counts = {
        "features": 2400,
        "rule_flags": 2400,
        "distribution": 14,
        "quality_report": 89,
    }
    assert {
        name: read_table(spark, analysis_dir / name).count() for name in expected_counts
    } == expected_counts
    for name in star.build_marts(analysis.enriched):
        assert_same_rows(read_table(spark, analysis_dir / name), analysis.star[name])


def test_dashboard_builds_panels_from_published_tables(spark, analysed, tmp_path):
    analysis_dir, analysis = analysed
    panel_tables = run_dashboard(spark, analysis_dir, tmp_path)
    assert sorted(panel_tables) == sorted(path.name for path in tmp_path.iterdir())
    assert_same_rows(
        panel_tables["device_health"], panels.device_health(analysis.enriched)
    )
    assert_same_rows(
        panel_tables["cause_score_box"], panels.cause_box(analysis.enriched)
    )

    timeline = records(analysis.star["mart_anomaly_timeline"], "hour_bucket")
    panel_rows = records(
        panel_tables["mart_panels"].where("panel = 'timeline'"), "item"
    )
    assert [
        (row["item"], row["row_count"], row["anomaly_rate_pct"]) for row in panel_rows
    ] == [
        (
            f"{hour['hour_bucket']:%Y-%m-%d %H}:00",
            hour["total_rows"],
            100 * hour["anomaly_rate"],
        )
        for hour in timeline
    ]


def test_dashboard_query_counts_all_readings_with_run_id(spark, sample_dir):
    readings_df = inputs.readings(spark, sample_dir).dropna(subset="run_id")
    totals_df = (
        dashboards.dashboard_job(spark, sample_dir).groupBy("panel").sum("row_count")
    )
    timestamped_df = readings_df.dropna(subset="event_ts")
    assert dict(totals_df.collect()) == {
        "root_cause": readings_df.count(),
        "timeline": timestamped_df.count(),
    }


def test_loading_published_csv_restores_column_types(spark, analysed, tmp_path):
    analysis_dir, analysis = analysed
    publish_for_dashboard(analysis.enriched, tmp_path, "csv")
    from_csv = load_published(spark, tmp_path)
    from_parquet = load_published(spark, analysis_dir)
    assert from_csv.enriched.dtypes == from_parquet.enriched.dtypes
    assert from_csv.overview.dtypes == from_parquet.overview.dtypes
    assert_same_rows(from_csv.timeline, from_parquet.timeline)

    # The unparseable timestamps are synthetic test values.
    invalid_enriched_df = analysis.enriched.withColumn("event_ts", F.lit("soon"))
    write_table(invalid_enriched_df, tmp_path / "enriched", "csv")
    invalid_timeline_df = from_parquet.timeline.withColumn("hour_bucket", F.lit("noon"))
    write_table(invalid_timeline_df, tmp_path / "mart_anomaly_timeline", "csv")
    reloaded = load_published(spark, tmp_path)
    assert reloaded.enriched.select("event_ts").distinct().collect() == [(None,)]
    with pytest.raises(PySparkException, match="Unreadable hour_bucket: noon"):
        panels.timeline_panel(reloaded.timeline).collect()


def test_analysis_and_dashboard_support_csv_end_to_end(spark, sample_dir, tmp_path):
    feed = to_pandas(inputs.read_raw_feed(spark, sample_dir), "row_id").assign(
        **{"lab.note": "ok"}
    )
    feed.to_csv(tmp_path / "feed.csv", index=False)
    analysis = run_analysis(
        spark, tmp_path / "feed.csv", tmp_path / "out", file_format="csv"
    )
    assert values(analysis.enriched, "row_id") == list(range(len(feed)))
    assert list((tmp_path / "out/mart_root_cause").glob("*.csv"))
    panel_tables = run_dashboard(spark, tmp_path / "out", tmp_path / "panels")
    assert_same_rows(
        panel_tables["hourly_score_box"], panels.hourly_box(analysis.enriched)
    )


def test_saved_fact_rows_join_to_exactly_one_row_per_dimension(spark, source, tmp_path):
    run_star_schema(spark, source, tmp_path)
    tables = run_star_schema(spark, source, tmp_path)
    fact_df = tables["fact_device_metrics"]
    joined_df = fact_df.join(tables["dim_device"], "device_id").join(
        tables["dim_time"], "event_ts"
    )
    assert (
        joined_df.where("date = event_date").count()
        == fact_df.select("row_id").distinct().count()
    )
    for part_file in (tmp_path / "fact_device_metrics").rglob("*.parquet"):
        sort_keys = pq.read_table(part_file).select(["device_id", "event_ts", "row_id"])
        assert sort_keys == sort_keys.sort_by(
            [(name, "ascending") for name in sort_keys.column_names]
        )


def test_profile_skips_requested_columns_missing_from_input(
    spark, awkward_dir, tmp_path
):
    source_without_cpu = inputs.path(awkward_dir, "bench_metrics")
    run_profile(
        spark,
        source_without_cpu,
        tmp_path,
        ["utilization_pct", "cpu_usage_pct", "burstiness"],
    )
    distribution_df = read_csv(spark, tmp_path / "distribution")
    assert values(distribution_df, "column_name", "column_name") == [
        "burstiness",
        "utilization_pct",
    ]


@pytest.mark.parametrize(
    "job", ["batch", "drill", "analyze", "dashboard", "star", "ingest", "profile"]
)
def test_missing_input_fails_before_writing_output(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        cli.run(
            spark, cli.parse([job, str(tmp_path / "nowhere"), str(tmp_path / "out")])
        )
    assert not list(tmp_path.iterdir())


def test_cli_runs_corrupt_batch_and_score_end_to_end(spark, awkward_dir, tmp_path):
    def run_cli(*args):
        return cli.run(spark, cli.parse([str(arg) for arg in args]))

    corrupted_dir = tmp_path / "dirty"
    models_dir = tmp_path / "batch/models"
    corrupt_summary = run_cli(
        "corrupt", inputs.path(awkward_dir, "bench_metrics"), corrupted_dir, "--seed", 3
    )
    batch_summary = run_cli(
        "batch", corrupted_dir, tmp_path / "batch", "--contamination", 0.3
    )
    score_summary = run_cli(
        "score", corrupted_dir, tmp_path / "scores", "--models", models_dir
    )
    assert batch_summary["stages"][0]["row_count"] == corrupt_summary["final_rows"]
    assert all(Path(path).exists() for path in batch_summary["output_paths"].values())
    assert score_summary["final_rows"] == batch_summary["final_rows"]
    flagged_count = read_table(spark, tmp_path / "scores").where("if_anomaly").count()
    assert flagged_count == pytest.approx(0.3 * batch_summary["final_rows"], abs=1)
