"""Queries that run the end-to-end batch jobs with their default settings."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.plans.analysis import run_analysis
from drivegauge.plans.backfill import LabelledReadings
from drivegauge.plans.batch import run_batch_job, run_fault_drill
from drivegauge.queries import inputs
from drivegauge.schema import POSITION, ROW_ID
from drivegauge.sources.scratch import new_scratch_path


def telemetry_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the raw feed, detect anomalies, label root causes and write the result."""
    source_path = inputs.path(data_dir, "telemetry_raw")
    return run_batch_job(spark, source_path, new_scratch_path(spark, "batch")).labelled


def batch_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job through the cleaning stage, resume it, and return the stage audit."""
    source_path = inputs.path(data_dir, "telemetry_raw")
    output_path = new_scratch_path(spark, "batch")
    run_batch_job(spark, source_path, output_path, stop_after="clean_data")
    result = run_batch_job(spark, source_path, output_path, resume=True)
    return spark.read.parquet(result.output_paths["stage_audit"])


def late_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, then backfill the late-arriving data twice to simulate a retry."""
    output_path = new_scratch_path(spark, "batch")
    run_batch_job(spark, inputs.path(data_dir, "telemetry_raw"), output_path)
    labelled_table = LabelledReadings(spark, output_path)
    late_df = inputs.read_late_delivery(spark, data_dir)
    labelled_table.backfill(late_df, "late")
    labelled_table.backfill(late_df, "late")
    return labelled_table.read()


def fault_drill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into the bench readings, run the batch job, and return the saved result."""
    source_path = inputs.path(data_dir, "bench_metrics")
    labelled_df = run_fault_drill(
        spark, source_path, new_scratch_path(spark, "drill")
    ).labelled
    return labelled_df.select(
        ROW_ID, POSITION, *labelled_df.drop(ROW_ID, POSITION).columns
    )


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, profile and enrich the raw feed without cleaning it, and return the saved rows."""
    source_path = inputs.path(data_dir, "telemetry_raw")
    output_path = new_scratch_path(spark, "analysis")
    return run_analysis(spark, source_path, output_path, as_of=inputs.AS_OF).enriched
