"""Streaming alerts for slow writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from drivegauge.operators.coercion import coerce
from drivegauge.operators.root_cause import (
    CONFIDENCE_COLUMN,
    LABEL_COLUMN,
    SLOW_WRITE_THRESHOLD_MS,
    label_root_causes,
)
from drivegauge.operators.runs import join_run_details_to_readings
from drivegauge.schema import READING_KEY, ROW_ID, WRITE_LATENCY
from drivegauge.sources.increments import AppendTable
from drivegauge.sources.tables import read_table
from drivegauge.streaming.job import StreamJob, make_idempotent_batch_writer

RUN_DETAIL_COLUMNS = ("firmware_version", "ssd_model", "test_type")


class SlowWriteAlerts(StreamJob):
    """Appends an alert for each slow write, with its root cause and test run details.

    The table at ``runs`` is reloaded for every micro-batch to pick up newly started runs.
    """

    def __init__(self, spark: SparkSession, output: str, runs: str):
        super().__init__(spark, output)
        self.runs = runs
        self.table = AppendTable(spark, self.table_path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        slow_writes_df = label_root_causes(
            coerce(stream_df).filter(F.col(WRITE_LATENCY) > SLOW_WRITE_THRESHOLD_MS)
        )
        alerts_df = slow_writes_df.select(
            ROW_ID,
            "run_id",
            *READING_KEY,
            WRITE_LATENCY,
            LABEL_COLUMN,
            CONFIDENCE_COLUMN
        )
        return alerts_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(self.table, self._append)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, alerts_df: DataFrame) -> None:
        runs_df = read_table(self.spark, self.runs)
        self.table.write(
            join_run_details_to_readings(alerts_df, runs_df, RUN_DETAIL_COLUMNS)
        )
