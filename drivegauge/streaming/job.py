"""Shared file source, checkpointing and table sink logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from drivegauge.schema import RAW_SCHEMA
from drivegauge.session import session_settings
from drivegauge.sources import files
from drivegauge.sources.increments import AppendTable


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a landing folder in arrival order.

    The table and checkpoint are stored under ``output``. A restarted job resumes from that
    checkpoint with exactly-once semantics. No job uses a watermark because device clocks are
    unreliable: a single reading dated 2088 would cause all subsequent rows to be treated as late.
    """

    input_schema: ClassVar[StructType] = RAW_SCHEMA
    stream_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)
        self.table_path = files.join(output, "table")

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process available files and stop, or poll at interval ``every``, e.g. ``"5 minutes"``."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(reader.parquet(str(landing_dir))).trigger(**trigger)
        # A streaming query copies the session config at startup, so the overrides stay in effect.
        with session_settings(self.spark, self.stream_settings):
            return writer.start(checkpointLocation=files.join(self.output, "progress"))

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer configured with the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""


def make_idempotent_batch_writer(
    table: AppendTable, write_fn: Callable[[DataFrame], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that writes batch ``n`` as increment ``n`` of ``table``.

    Spark may replay the last batch after a restart; the write is skipped if its increment is
    already committed. ``write_fn`` must add exactly one increment and defaults to ``table.write``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        num_committed = table.increments()
        if batch_id == num_committed:
            (write_fn or table.write)(batch_df)
        elif batch_id == num_committed - 1:
            # Force evaluation: stateful operators only commit state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"Batch {batch_id} does not follow the increments of {table.path}"
            )

    return process_batch
