"""Jobs that ingest, clean or inject faults into a dataset."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators.cleaning import clean, rejected_rows
from drivegauge.operators.coercion import coerce
from drivegauge.operators.faults import corrupt
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.scratch import materialize
from drivegauge.sources.tables import (
    read_table,
    require_path,
    save_and_reload,
    write_table,
)
from drivegauge.sources.uploads import UploadFolder, UploadTable


@dataclass(frozen=True)
class IngestResult:
    """Saved ingestion output: typed ``readings`` and quarantined ``overlong_lines``."""

    readings: DataFrame
    overlong_lines: DataFrame


@dataclass(frozen=True)
class CleaningResult:
    """Saved cleaning output: cleaned ``readings``, and ``rejects`` with their raw values."""

    readings: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class CorruptedDataset:
    """An exported test dataset and its row count."""

    rows: DataFrame
    row_count: int


def run_csv_ingest(spark: SparkSession, source: str, output: str) -> IngestResult:
    """Ingest CSV uploads with differing headers into a single typed table.

    ``source`` is a folder of CSV files, or a Parquet table with ``file_name`` and ``content`` columns.
    """
    require_path(spark, source)
    if str(source).endswith(".parquet") or files.count_matching(
        spark, source, "*.parquet"
    ):
        uploads = UploadTable(read_table(spark, source))
    else:
        uploads = UploadFolder(spark, source)
    write_tasks = (
        partial(save_and_reload, uploads.readings(), files.join(output, "readings")),
        partial(
            save_and_reload,
            uploads.overlong_lines(),
            files.join(output, "overlong_lines"),
        ),
    )
    return IngestResult(*run_concurrently(spark, *write_tasks))


def run_cleaning(spark: SparkSession, source: str, output: str) -> CleaningResult:
    """Clean a feed, and save each rejected row with its rejection reason for auditing."""
    raw_df = read_feed(spark, source)
    write_tasks = (
        lambda: save_and_reload(clean(raw_df), files.join(output, "readings")),
        lambda: save_and_reload(rejected_rows(raw_df), files.join(output, "rejects")),
    )
    return CleaningResult(*run_concurrently(spark, *write_tasks))


def run_corrupt_dataset(
    spark: SparkSession, source: str, output: str, seed: int = 42
) -> CorruptedDataset:
    """Inject reproducible faults into a valid table and export it as CSV, overwriting ``output``."""
    # CSV cannot distinguish empty strings from nulls, so return a separately materialized copy.
    corrupted_df = materialize(
        corrupt(coerce(read_feed(spark, source)), seed), "damaged"
    )
    write_table(corrupted_df, output, "csv")
    return CorruptedDataset(corrupted_df, corrupted_df.count())
