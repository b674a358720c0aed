"""Streaming ingestion and cleaning of raw telemetry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from drivegauge.plans.late_data import CleanedReadings
from drivegauge.streaming.job import StreamJob, make_idempotent_batch_writer


class CleanIngest(StreamJob):
    """Incrementally maintains a table equivalent to running ``clean`` on all input so far.

    Duplicate keys can arrive at any time, so a state store could never evict them. Instead, each
    micro-batch is deduplicated against the output table, looking up its keys in the affected hours.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.cleaned = CleanedReadings(spark, self.table_path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        merge_batch = partial(self.cleaned.merge, source="stream")
        return stream_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(self.cleaned.table, merge_batch)
        )

    def read(self) -> DataFrame:
        return self.cleaned.read().drop("source")
