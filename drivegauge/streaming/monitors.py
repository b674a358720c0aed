"""Streaming aggregations with one state row per day or hour. Each batch upserts changed rows."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from drivegauge.functions import utc
from drivegauge.operators.coercion import coerce
from drivegauge.operators.quality import running_scores_by
from drivegauge.operators.root_cause import aggregate_causes_by_hour, label_root_causes
from drivegauge.schema import UPLOAD_SCHEMA
from drivegauge.sources.increments import UpsertTable
from drivegauge.sources.uploads import UploadTable
from drivegauge.streaming.job import StreamJob, make_idempotent_batch_writer


class _Monitor(StreamJob):
    # Use few shuffle partitions: the state is tiny, and every batch commits a state store for each.
    stream_settings = {"spark.sql.shuffle.partitions": "4"}
    key: str

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = UpsertTable(spark, self.table_path, self.key)

    @abstractmethod
    def totals(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the input stream by ``key``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        update_writer = self.totals(stream_df).writeStream.outputMode("update")
        return update_writer.foreachBatch(make_idempotent_batch_writer(self.table))

    def read(self) -> DataFrame:
        return self.table.read()


class QualityMonitor(_Monitor):
    """Tracks daily fault counts and quality scores of CSV uploads (file name and content rows)."""

    input_schema = UPLOAD_SCHEMA
    key = "event_date"

    def totals(self, stream_df: DataFrame) -> DataFrame:
        readings_df = UploadTable(stream_df).readings()
        return running_scores_by(
            readings_df.withColumn(self.key, utc.to_date("event_ts")), [self.key]
        )


class CauseTimeline(_Monitor):
    """Counts slow writes by hour and root cause. Late readings update their event-time hour."""

    key = "hour_bucket"

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_causes_by_hour(label_root_causes(coerce(stream_df)))
