"""Queries that inject faults into clean benchmark readings. The default seed makes them deterministic."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import faults, scenarios
from drivegauge.operators.coercion import coerce
from drivegauge.operators.detectors import DETECTOR_COLUMNS
from drivegauge.operators.root_cause import LABEL_COLUMN
from drivegauge.plans.datasets import run_corrupt_dataset
from drivegauge.plans.enrichment import enrich
from drivegauge.queries import inputs
from drivegauge.schema import reorder_feed_columns
from drivegauge.sources.scratch import new_scratch_path


def inject_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject four types of slow-write incident into 21% of the rows, labelled in ``scenario``."""
    return reorder_feed_columns(
        scenarios.inject_scenarios(inputs.read_bench_metrics(spark, data_dir))
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set 6% of the values in each column to null."""
    return faults.inject_nulls(inputs.read_bench_metrics(spark, data_dir))


def inject_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject wrong types, out-of-range numbers, invalid categories and malformed timestamps as strings."""
    return faults.inject_bad_values(inputs.read_bench_metrics(spark, data_dir))


def duplicate_and_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate 3% of the rows and assign every row a random position."""
    return faults.duplicate_and_shuffle(inputs.read_bench_metrics(spark, data_dir))


def corrupt_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a test dataset with all fault types injected, and return its rows."""
    source = inputs.path(data_dir, "bench_metrics")
    return run_corrupt_dataset(spark, source, new_scratch_path(spark, "damaged")).rows


def scenario_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many injected incidents the detectors flag and the root-cause rules label correctly."""
    injected_df = coerce(inject_scenarios(spark, data_dir))
    return scenarios.compute_scenario_recall(
        enrich(injected_df, ["scenario", LABEL_COLUMN, *DETECTOR_COLUMNS])
    )
