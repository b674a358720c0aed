"""Queries for ingesting, cleaning and exporting readings."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators.cleaning import clean, rejected_rows
from drivegauge.operators.coercion import coerce
from drivegauge.plans.datasets import run_csv_ingest
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.schema import READING_KEY, ROW_ID, TYPED_SCHEMA
from drivegauge.sources.scratch import new_scratch_path
from drivegauge.sources.tables import read_csv, save_and_reload, write_table


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed by device and time, drop invalid rows, clamp values and fill nulls."""
    return clean(inputs.read_raw_feed(spark, data_dir))


CLEAN_TELEMETRY_SQL = f"SELECT * FROM {sql.cleaned(sql.TYPED_FEED)}"


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rows dropped by cleaning in raw form, and return their keys and rejection reasons."""
    rejected_df = rejected_rows(inputs.read_raw_feed(spark, data_dir))
    saved_df = save_and_reload(rejected_df, new_scratch_path(spark, "rejects"))
    return coerce(saved_df.select(ROW_ID, *READING_KEY, "reason", "first_row_id"))


CLEANING_REJECTS_SQL = f"""
    SELECT row_id, device_id, event_ts,
        CASE
            WHEN event_ts IS NULL THEN 'no_timestamp'
            WHEN lowest < row_id THEN 'duplicate_key'
            WHEN latency_write_p99_ms IS NULL THEN 'no_latency'
        END AS reason,
        if(reason = 'duplicate_key', lowest, NULL) AS first_row_id
    FROM (
        SELECT *, min(row_id) OVER (PARTITION BY device_id, event_ts) AS lowest
        FROM {sql.TYPED_FEED})
    WHERE reason IS NOT NULL"""


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV uploads into one typed table with each row's source file and line number."""
    source = inputs.path(data_dir, "telemetry_files")
    return run_csv_ingest(spark, source, new_scratch_path(spark, "csv-ingest")).readings


CSV_INGEST_JOB_SQL = (
    f"SELECT file_name, line_no, {sql.ALL_COLUMNS} FROM {sql.UPLOADED_READINGS}"
)


def csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as CSV twice to the same directory, then read the result back."""
    readings = inputs.readings(spark, data_dir)
    output_dir = new_scratch_path(spark, "csv-export")
    write_table(readings, output_dir, "csv")
    write_table(readings, output_dir, "csv")
    return read_csv(spark, output_dir, TYPED_SCHEMA)


_TEXT_WITHOUT_NULL_TOKENS = ", ".join(
    f"if({name} IN {sql.NULL_TOKENS}, NULL, {name}) AS {name}"
    for name in ("run_id", "device_id", "device_name", "storage_tier", "soc_model")
)
CSV_EXPORT_RELOAD_SQL = (
    f"SELECT * REPLACE ({_TEXT_WITHOUT_NULL_TOKENS}) FROM {sql.READINGS}"
)
