"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators.coercion import coerce
from drivegauge.schema import RAW_SCHEMA, TYPED_SCHEMA, UPLOAD_SCHEMA
from drivegauge.sources import files

# The end of the reporting period. Later timestamps are caused by clock errors.
AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


def path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return files.join(data_dir, f"{table}.parquet")


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``telemetry_raw``: the main feed as received, with unparsed string values."""
    return spark.read.schema(RAW_SCHEMA).parquet(path(data_dir, "telemetry_raw"))


def read_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``telemetry_late``: late-arriving data with the same schema as the main feed."""
    return spark.read.schema(RAW_SCHEMA).parquet(path(data_dir, "telemetry_late"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``telemetry_typed``: typed, uncleaned readings with NaN and infinities set to null."""
    return coerce(
        spark.read.schema(TYPED_SCHEMA).parquet(path(data_dir, "telemetry_typed"))
    )


def read_bench_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``bench_metrics``: uncorrupted readings without CPU, memory or I/O wait metrics."""
    return spark.read.parquet(path(data_dir, "bench_metrics"))


def read_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``telemetry_files``: the name and content of each uploaded CSV file."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path(data_dir, "telemetry_files"))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``test_runs``: one row of metadata per test run."""
    return spark.read.parquet(path(data_dir, "test_runs"))
